"""Post CSV files: RFC 4180 with a header, read with a declared schema.

Writers keep white space as it is and double embedded quotes; readers
parse quoted fields across line breaks.  Spark reads such a file in one
task, so writers spread rows over many files; ``read_large_posts_csv``
reads files that came in one piece with many tasks.  Timestamps are written in ISO-8601 with microseconds and an
explicit UTC offset, so a round trip is exact in any session time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plume.schema import HOURLY_POST_SCHEMA, POST_SCHEMA
from plume.session import new_work_path
from plume.tables import materialize

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}
WRITE_OPTIONS = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ_OPTIONS = {**_COMMON, "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_posts_csv(df: DataFrame, path: str, partition_by: str | None = None, files: int | None = None) -> str:
    """Write posts as headered CSV; fails if ``path`` exists.

    ``partition_by`` writes one directory per value (``hour=N``); rows are
    first clustered by that column, so each task writes few files.
    ``files`` repartitions to that many output files first.
    """
    out = df
    if files is not None:
        out = out.repartition(files, partition_by) if partition_by else out.repartition(files)
    writer = out.write.options(**WRITE_OPTIONS).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
    return path


def read_posts_csv(
    spark: SparkSession, path: str, schema: StructType = POST_SCHEMA, drop_malformed: bool = False
) -> DataFrame:
    """Read post CSV with a declared schema (never inferred).

    With ``drop_malformed`` rows whose fields do not parse are dropped.
    Spark judges malformed rows only on the columns a query reads, so the
    parsed rows are first written once, with every column, as Parquet in
    the shared work folder; every later query, a bare ``count()``
    included, sees the same rows.
    """
    mode = "DROPMALFORMED" if drop_malformed else "PERMISSIVE"
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("mode", mode).csv(path)
    if not drop_malformed:
        return df
    parsed = new_work_path(spark, "parsed-csv")
    df.write.parquet(parsed)
    return spark.read.parquet(parsed)


def read_hourly_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory written by hour, recovering ``hour`` from the ``hour=N`` folder names."""
    return read_posts_csv(spark, path, HOURLY_POST_SCHEMA)


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its number in its block, whether its quotes are odd in number, and how many such lines precede it."""
    block, line, odd_before = None, 0, 0
    for batch in batches:
        file, start = batch.column("file"), batch.column("block")
        changes = [0]
        if len(batch) > 1:
            moved = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1]))
            changes += (np.flatnonzero(moved.to_numpy(zero_copy_only=False)) + 1).tolist()
        for a, b in zip(changes, [*changes[1:], len(batch)], strict=True):
            if a == b:
                continue
            here = (file[a].as_py(), start[a].as_py())
            if here != block:
                block, line, odd_before = here, 0, 0
            part = batch.slice(a, b - a)
            odd = pc.count_substring(part.column("value"), '"').to_numpy(zero_copy_only=False) % 2
            before = odd_before + np.cumsum(odd) - odd
            columns = [*part.columns, pa.array(np.arange(line, line + b - a)), pa.array(odd == 1), pa.array(before.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "value", "line", "odd", "odd_before"])
            line, odd_before = line + b - a, odd_before + int(odd.sum())


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headered CSV files as text (``record``), each file read by many tasks.

    Lines are read in blocks.  A line break lies inside a quoted field
    exactly when an odd number of quotes precedes it in the file, so lines
    with an odd number of quotes open and close the records of several
    lines.  Each task counts those lines in its block; the counts of the
    earlier blocks, one row per block, are added afterwards.  Only records
    of several lines are shuffled.  The numbered lines are written once,
    so that all steps see the same blocks.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    numbered = materialize(
        lines.mapInArrow(_number_lines, "file string, block long, value string, line long, odd boolean, odd_before long"), "csv-lines"
    )
    counts = numbered.groupBy("file", "block").agg(F.count_if("odd").alias("n"))
    earlier = F.expr("coalesce(sum(n) over (partition by file order by block rows between unbounded preceding and 1 preceding), 0)")
    placed = (
        numbered.where("not (block = 0 and line = 0)")
        .join(counts.select("file", "block", earlier.alias("earlier")), ["file", "block"])
        .withColumn("odd_before", F.col("odd_before") + F.col("earlier"))
    )
    alone = ~F.col("odd") & (F.col("odd_before") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (
        placed.where(~alone)
        .groupBy("file", F.floor(F.col("odd_before") / 2).alias("number"))
        .agg(F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("record"))
    )
    records = placed.where(alone).select(F.col("value").alias("record")).unionByName(joined.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_large_posts_csv(
    spark: SparkSession, path: str, schema: StructType = POST_SCHEMA, drop_malformed: bool = False
) -> DataFrame:
    """``read_posts_csv`` for files too large for one task each: same rows, in any order.

    The header must be one line, and quotes must be balanced, as RFC 4180
    asks.  Compressed files cannot be split and are still numbered by one
    task each.
    """
    bad = "__malformed"
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"} | {"columnNameOfCorruptRecord": bad}
    wide = StructType([*schema.fields, StructField(bad, StringType(), True)])
    parsed = csv_records(spark, path).select(F.explode(F.array(F.from_csv("record", wide.simpleString(), options))).alias("row"))
    if drop_malformed:
        parsed = parsed.where(F.col(f"row.{bad}").isNull())
    return parsed.select(*[F.col("row")[f.name].alias(f.name) for f in schema.fields])
