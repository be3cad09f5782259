import math
import random

import numpy as np
import pandas as pd
import pytest

from plume.llm import topk_search
from plume.llm.topk_search import top_k


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CELL_CANDIDATES", 150)
    monkeypatch.setattr(topk_search, "CELL_QUERIES", 20)
    monkeypatch.setattr(topk_search, "BLOCK", 8)
    rng = random.Random(10)
    centres = [[rng.randint(-60, 60) for _ in range(6)] for _ in range(9)]
    rows = [(i, [float(x + rng.randint(-9, 9)) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (2005, [3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: v for i, v in rows + odd[4:]}
    want = {}
    for i in [i for i in whole if i % 10 == 0]:
        scores = [(-sum(int(a * b) for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i]
        want[i] = [(rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:5], 1)]
    got = {}
    for r in top_k(table.where("vec_id % 10 = 0"), table, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert got == want


def test_few_candidates_large_numbers_and_no_rows(spark):
    big = 3_000_000_000.0
    rows = [(1, [big, 1.0]), (2, [1.0, big]), (2, [1.0, big])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_k(table, table, 5).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 6_000_000_000), (2, 1, 1, 6_000_000_000)]
    assert top_k(table.limit(0), table, 5).count() == top_k(table, table.limit(0), 5).count() == 0
    assert [tuple(r) for r in top_k(table.where("vec_id = 1"), table, 0).collect()] == []


def test_pruning_skips_blocks():
    class Counted(np.ndarray):
        reads = 0

        def __getitem__(self, at):
            if isinstance(at, slice) and at.start is not None:
                Counted.reads += 1
            return super().__getitem__(at)

    far = [[100.0 if d == i % 8 else 0.0 for d in range(8)] for i in range(800)]
    frame = pd.DataFrame({"id": range(800), "vector": far})
    original = topk_search._matrix
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(topk_search, "_matrix", lambda v, w: original(v, w).view(Counted))
        topk_search.search_cell(frame.head(1), frame, 5)
    assert Counted.reads < 8  # of 13 blocks
