import random

from plume.llm.line_dedup import drop_repeated_lines
from tests.llm.helpers import documents, prose


def brute_force(rows, min_words):
    """Delete each line of every run of enough words that already occurred further up."""
    seen, result = {}, {}
    texts = [(i, t.split("\n")) for i, t in sorted(rows)]
    for i, lines in texts:
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                seen.setdefault(tuple(lines[a:b]), (i, a))
    for i, lines in texts:
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= min_words and seen[tuple(lines[a:b])] < (i, a):
                    gone.update(range(a, b))
        result[i] = sorted(gone)
    return result


def test_matches_brute_force(spark):
    rng = random.Random(4)
    pool = [prose(rng, n) for n in (1, 2, 3, 4, 5, 6, 8)] + [""]
    rows = []
    for i in range(25):
        lines = [rng.choice(pool) if rng.random() < 0.8 else prose(rng, 3) for _ in range(rng.randint(1, 14))]
        if i % 5 == 4:
            start = rng.randrange(len(rows[-1][1].split("\n")))
            lines[2:2] = rows[-1][1].split("\n")[start:]
        rows.append((i, "\n".join(lines)))
    want = brute_force(rows, 12)
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows), 12).collect()}
    assert {i: r.deleted_lines for i, r in got.items()} == want
    assert any(want.values())
    for i, text in rows:
        assert got[i].text == "\n".join(x for k, x in enumerate(text.split("\n")) if k not in want[i])


def test_odd_rows(spark):
    passage = prose(random.Random(5), 60)
    rows = [(1, passage), (2, passage), (3, None), (4, ""), (5, f"own\n{passage}\nwords"), (6, "own"), (6, "own"), (None, None)]
    got = drop_repeated_lines(documents(spark, rows))
    assert set(got.columns) == {*documents(spark, rows).columns, "deleted_lines"}
    assert sorted((r.doc_id or 0, r.text, r.deleted_lines) for r in got.collect() if r.text is not None) == [
        (1, passage, []),
        (2, "", [0]),
        (4, "", []),
        (5, "own\nwords", [1]),
        (6, "own", []),
        (6, "own", []),
    ]
    assert got.count() == len(rows)
    assert drop_repeated_lines(documents(spark, [])).count() == 0
    assert drop_repeated_lines(documents(spark, [(1, "a"), (2, "b")])).where("size(deleted_lines) > 0").count() == 0
