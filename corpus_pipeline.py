"""From raw documents to packed training sequences: the corpus stages in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm import jobs
from plume.llm.best_fit_packing import pack_documents
from plume.llm.line_dedup import drop_repeated_lines
from plume.llm.mixing import mix_sources
from plume.llm.simhash_dedup import drop_near_duplicates
from plume.llm.toxicity import drop_toxic_documents, fit_toxicity
from plume.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones scores below one half."""
    labels = jobs.table(spark, sf_dir, "labels")
    return drop_toxic_documents(docs, fit_toxicity(docs, labels))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs)
    size = F.when(F.size("deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, most=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    mixed = mix_sources(docs, jobs.SOURCE_WEIGHTS, share=1.5, max_epochs=2.0).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place for every remaining document's tokens in as few sequences as possible."""
    return pack_documents(docs, jobs.tokenizer_path(), jobs.END_ID, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
