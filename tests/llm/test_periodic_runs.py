import random

import pyarrow as pa

from plume.llm.periodic_runs import collapse, collapse_runs
from tests.llm.helpers import documents


def runs_of(words):
    """Every run by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, q, end) for (start, end), q in found.items())


def without_repeats(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(a + q <= i < b for a, q, b in runs))


def test_matches_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        texts = []
        for _ in range(4):
            words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 40))
            for _ in range(2):
                words += (rng.choices("abcd", k=rng.randint(1, 12)) * 9)[: rng.randint(0, 80)]
            texts.append(words)
        runs, left = collapse(pa.array([rng.choice(["", " \n"]) + "\t".join(t) + rng.choice(["", " "]) for t in texts]))
        for words, found, text in zip(texts, runs.to_pylist(), left.to_pylist(), strict=True):
            want = runs_of(words)
            assert [(r["start"], r["period"], r["start"] + r["length"]) for r in found] == want
            assert text == without_repeats(words, want)


def test_table_with_odd_rows(spark):
    loop = " ".join(f"w{i % 5000}" for i in range(40_000))
    rows = [(1, "a a a a a a"), (1, "a a a a a a"), (2, None), (3, " \n"), (None, loop), (4, "a a a a a")]
    table = documents(spark, rows).withColumnRenamed("score", "runs")
    found = collapse_runs(table)
    assert found.columns == [c for c in table.columns if c != "runs"] + ["runs", "collapsed"]
    got = {(r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed) for r in found.collect()}
    once = " ".join(f"w{i}" for i in range(5000))
    assert got == {(1, ((0, 6, 1),), "a"), (2, (), ""), (3, (), ""), (None, ((0, 40_000, 5000),), once), (4, (), "a a a a a")}
    assert found.count() == len(rows)
    assert collapse_runs(table.limit(0)).count() == 0
