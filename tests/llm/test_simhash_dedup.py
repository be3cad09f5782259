import random

import numpy as np
import xxhash

from plume.llm.components import connected_components
from plume.llm.simhash_dedup import drop_near_duplicates, fingerprint, gray_rank, links, near_duplicates
from tests.llm.helpers import documents, prose


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, most):
    """Smallest index reachable through pairs at most ``most`` bits apart."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_follow_their_definition():
    rng = random.Random(1)
    texts = [prose(rng, n) for n in (0, 1, 2, 3, 4, 50, 70_000)] + ["A b\x1cC  É\n\té \x85", "  "]
    for text in texts:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_gray_rank_inverts_the_gray_code():
    n = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(n ^ (n >> np.uint64(1))) == n).all()


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 30])):
            values.add(base)
            for _ in range(rng.randint(1, 3)):
                base ^= 1 << rng.randrange(64)
    values = sorted(values, key=lambda v: v - (1 << 64) if v >> 63 else v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = {signed[i]: signed[k] for i, k in enumerate(groups_of(values, 2))}
    for bucket in (100_000, 3):  # the smaller bound sends large groups through the finer blocks
        monkeypatch.setattr("plume.llm.simhash_dedup.BUCKET", bucket)
        found = {r.node: r.component for r in connected_components(links(table, 2)).collect()}
        assert {v: found.get(v, v) for v in signed} == want


def test_long_chains_are_one_component(spark):
    pairs = [(i, i + 1) for i in range(200)] + [(500, 500), (-3, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: -3 for i in [*range(201), -3]}


def test_documents_with_odd_rows(spark):
    text = prose(random.Random(3), 400)
    rows = [(7, text), (3, text.upper()), (4, None), (2, ""), (8, "one"), (8, "one"), (None, text), (9, text + " end")]
    got = near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: (r.fingerprint, r.component_id) for r in got}
    assert by_id[4] == by_id[2] == ("0" * 16, 2)
    assert by_id[None] == by_id[7] == by_id[3] == (f"{plain_fingerprint(text):016x}", 3)
    assert by_id[8][1] == 8
    kept = drop_near_duplicates(documents(spark, rows))
    assert {r.doc_id for r in kept.collect()} >= {3, 2, 8} and 7 not in {r.doc_id for r in kept.collect()}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_component_stays(spark):
    rng = random.Random(4)
    one, two, three = (prose(rng, 300) for _ in range(3))
    rows = [(5, one)] * 4 + [(3, two), (5, two), (None, two)] + [(None, three)] * 2
    kept = drop_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, 5), (two, 3), (three, None)])
