"""The corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.best_fit_packing import pack_documents
from plume.llm.exact_dedup import exact_duplicates
from plume.llm.line_dedup import drop_repeated_lines
from plume.llm.mixing import mix_sources
from plume.llm.packed_output import pack_token_ids
from plume.llm.periodic_runs import collapse_runs
from plume.llm.personal_data import KINDS, find_personal_data, listed
from plume.llm.simhash_dedup import near_duplicates
from plume.llm.token_alignment import COUNTS, align_tokens, rate_links
from plume.llm.topk_search import top_k, usable
from plume.llm.toxicity import fit_toxicity, score_toxicity
from plume.llm.url_filter import judge_urls
from plume.session import configure
from plume.tables import read_table

SEQUENCE_LENGTH = 4096
#: Closes every document; the tokenizer below never gives it to running text.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: The two tokenizers whose tokens are aligned.
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"

SOURCE_WEIGHTS = [3.0, 1.0, 2.0]

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table read in batches of few rows for Python workers, since single texts can be long."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return read_table(spark, data_dir, name)


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fixed-length binary id rows with segment lengths and positions, ready to train on."""
    return pack_token_ids(table(spark, data_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_LENGTH)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every 50th vector."""
    vectors = table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("embedding"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def repeated_line_runs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of line runs that repeat across the corpus, and which lines went."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", F.size("deleted_lines").alias("n_deleted"), "deleted_lines")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, the newest one of equal texts."""
    return exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document's tokens in as few sequences as possible."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), END_ID, SEQUENCE_LENGTH)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from every document."""
    mixed = mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' URLs are accepted, by rules first and by character models otherwise."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, most=2)


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by checksum, whose labels the toxicity model never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the offending passages of every document, learned from the labelled ones."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, disguised ones included, and where."""
    spans = F.col("found")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = listed(F.filter(spans, lambda s: ~s["disguised"]))
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), out="found")
    return found.select("doc_id", *map(number, KINDS), F.sha2(plain, 256).alias("base_sha256"), listed(spans).alias("spans"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual its pairings are in the corpus."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(documents, *map(tokenizer_path, ALIGNED))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = rate_links(aligned.select("doc_id", *COUNTS, digest, "links"))
    return rated.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Each document's runs, the longest one in full, and digests of all runs and of the text without repeats."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(documents.select("doc_id", "text")).withColumn("longest", longest)
    length, period = -F.col("longest.minus"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
