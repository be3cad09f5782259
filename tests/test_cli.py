import os

from plume.__main__ import main
from plume.session import new_work_path


def test_run_writes_the_result(spark, sf001):
    out = new_work_path(spark, "t-cli")
    assert main(["run", "trending_topics", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 50
    assert os.path.isdir(out)
