import hashlib
from collections import defaultdict

import pytest

from plume.llm.exact_dedup import exact_duplicates
from tests.llm.helpers import documents

ROWS = [(1, "Same text"), (5, "sAME TEXT"), (3, "other"), (4, None), (9, ""), (6, "É"), (7, "é"), (8, "x" * 100_000), (10, " ")]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_groups_match_brute_force(spark, keep, best):
    rows = ROWS + [(100 + i, "hot") for i in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    want = {}
    for text, ids in groups.items():
        for i in ids:
            want[i] = (best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
    got = exact_duplicates(documents(spark, rows).repartition(40), keep).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_null_ids_repeated_rows_and_no_rows(spark):
    got = exact_duplicates(documents(spark, [(None, "a"), (2, "a"), (2, "a"), (None, "b")])).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (2, 3, False), (2, 3, True), (2, 3, True)]
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_runs_without_python(spark):
    plan = exact_duplicates(documents(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_merges_sort_and_do_not_shuffle_again(spark):
    def shuffles(partitions):
        table = documents(spark, ROWS * 50).repartition(partitions)
        plan = exact_duplicates(table)._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" in plan and "HashAggregate" not in plan
        return plan.count("Exchange hashpartitioning"), plan.count("SortAggregate")

    few, many = shuffles(3), shuffles(40)
    assert few[0] == many[0]  # more rounds
    assert few[1] < many[1]  # without more shuffles
