"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plume.session import new_work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy text work at least one partition per core.

    A scan of few large files can yield fewer partitions than the cluster
    has cores.  Only then are rows spread round-robin; a large input
    already has far more partitions than cores and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a new folder under the shared work folder and return its path."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage: later jobs read the written table, and a lost
    executor costs a re-read of its files rather than a recomputation of
    everything upstream.
    """
    return df.sparkSession.read.parquet(write_table(df, name))
