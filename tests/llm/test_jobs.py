"""The corpus jobs with their own settings, against plain computations on small tables."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from plume.llm import jobs
from plume.session import new_work_path
from tests.llm.helpers import documents, prose


@pytest.fixture
def folder(spark):
    """Writes a table into a new data folder and returns the folder."""
    path = new_work_path(spark, "t-jobs")

    def write(name, table):
        table.write.parquet(f"{path}/{name}.parquet")
        return path

    return write


def test_nearest_embeddings(spark, folder):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(1, 301)]
    rows += [(350, None), (400, [math.nan] * 8), (401, rows[0][1]), (450, rows[49][1])]
    got = jobs.nearest_embeddings(spark, folder("embeddings", spark.createDataFrame(rows, "vec_id long, embedding array<double>"))).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i not in (350, 400)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == want and len(got) == len(want)


def test_newest_of_equal_texts_stays(spark, folder):
    got = jobs.exact_copies(spark, folder("documents", documents(spark, [(1, "A b"), (5, "a B"), (3, "c")]))).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(1, 5, 2, False), (5, 5, 2, True), (3, 3, 1, True)}


def test_source_mix(spark, folder):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randint(0, 30)), rng.choice(["a", "b", "c", None])) for i in range(2000)]
    got = jobs.source_mix(spark, folder("documents", documents(spark, rows))).collect()
    size = {i: len(text.split()) for i, text, _ in rows}
    total = Counter()
    for i, _, source in rows:
        total[source] += size[i]
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3], strict=True))
    target, left, open_sources = {}, 1.5 * sum(total.values()), set(total)
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * total[s]}
        if not full:
            break
        target |= {s: 2 * total[s] for s in full}
        left -= sum(2 * total[s] for s in full)
        open_sources -= full
    target |= share
    taken = defaultdict(int)
    for r in got:
        source = rows[r.doc_id][2]
        assert (r.size, r.source_size) == (size[r.doc_id], total[source]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source])
        taken[source] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 30 for s in total)


def test_url_rules(spark, folder):
    cases = {
        "http://a.org/x": "org/",
        "http://b.example.org/es/1": "example.org/es/",
        "http://example.org/en/19": "example.org/en/1",
        "http://a.com/fr/": "com/fr/",
        "http://a.com/de/x": "com/de/",
        "http://a.com/en/": None,
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in jobs.url_verdicts(spark, folder("pages", pages)).collect()}
    assert [got[i].rule for i in range(6)] == list(cases.values())
    assert [got[i].verdict for i in range(5)] == ["allow", "block", "block", "allow", "block"]


def test_held_out_documents(spark):
    got = spark.range(200).withColumn("held", jobs.held_out("id")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)
