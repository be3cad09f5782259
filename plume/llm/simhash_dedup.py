"""Near duplicates by SimHash, linked through an index over fingerprints in Gray order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.llm.components import connected_components, union
from plume.tables import materialize

SEED = 42
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16
#: Children of an index node, and queries that descend the index together.
FAN_OUT = 8
QUERIES = 4096
#: Fingerprints that share two blocks and are still indexed together; more of them must share four shorter blocks.
BUCKET = 100_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64 bits that are set in over half of the XXH64 values of the text's shingles.

    A shingle is ``shingle`` consecutive words after lower-casing A-Z,
    joined by spaces; fewer words are one shingle, and none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = starts[: max(1, len(words) - shingle + 1)].tolist()
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(first), COUNTED):
        pairs = zip(first[i : i + COUNTED], last[i : i + COUNTED], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every whole text; null counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    narrow = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(read, "doc_id long, fingerprint long")


def _buckets(distinct: DataFrame, blocks: int, shared: int) -> DataFrame:
    """``distinct`` once for each choice of ``shared`` of ``blocks`` blocks of bits, with those bits as ``bits``.

    Fingerprints that differ in at most ``blocks - shared`` bits have the
    same bits in some choice.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(zip(edges, edges[1:], strict=False), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choice = F.explode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("mask")
    return distinct.select("fingerprint", choice).withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in Gray order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over sorted groups of fingerprints; each node keeps the bits that all below it share.

    A node's children keep only what they share beyond the node itself, so
    a descent adds up differing bits once, and leaves a whole group as soon
    as the sum exceeds the allowed distance.
    """

    def __init__(self, values: np.ndarray, bucket: np.ndarray):
        """``bucket`` numbers from 0 the groups that are searched apart; its equal values lie together."""
        self.values, self.bucket = values, bucket
        ones, zeros = values, ~values
        shared = [ones | zeros]
        patterns = [values]
        self.children: list[np.ndarray] = []
        while len(values) and len(bucket) > bucket[-1] + 1:
            begins = np.flatnonzero(np.diff(bucket, prepend=-1))
            place = np.arange(len(bucket)) - begins[bucket]
            starts = np.flatnonzero(place % FAN_OUT == 0)
            self.children.append(np.append(starts, len(bucket)))
            ones, zeros, bucket = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts), bucket[starts]
            shared.append(ones | zeros)
            patterns.append(ones)
        self.shared, self.patterns = shared, patterns

    def near(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's position and a position in its group whose values differ in at most ``most`` bits."""
        query, node = queries, self.bucket[queries]
        top = len(self.shared) - 1
        apart = np.bitwise_count((self.values[query] ^ self.patterns[top][node]) & self.shared[top][node]).astype(np.int64)
        for level in range(top - 1, -1, -1):
            starts = self.children[level]
            n = starts[node + 1] - starts[node]
            child = np.repeat(starts[node] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            query, apart, known = np.repeat(query, n), np.repeat(apart, n), np.repeat(self.shared[level + 1][node], n)
            more = (self.values[query] ^ self.patterns[level][child]) & self.shared[level][child] & ~known
            apart = apart + np.bitwise_count(more)
            close = apart <= most
            query, node, apart = query[close], child[close], apart[close]
        return query, node


def _linked(buckets: DataFrame, most: int) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that connect all those within ``most`` bits in a common bucket."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        mask, bits, values = (table.column(c).to_numpy().view(np.uint64) for c in ("mask", "bits", "fingerprint"))
        order = np.lexsort((gray_rank(values), bits, mask))
        mask, bits, values = mask[order], bits[order], values[order]
        begins = np.concatenate([[True], (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])])
        bucket = np.cumsum(begins) - 1
        several = np.bincount(bucket)[bucket] > 1
        values = values[several]
        bucket = np.cumsum(np.diff(bucket[several], prepend=-1) > 0) - 1
        index, label = GrayIndex(values, bucket), np.arange(len(values))
        for i in range(0, len(values), QUERIES):
            label = union(label, *index.near(np.arange(i, min(i + QUERIES, len(values))), most))
        moved = label != np.arange(len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[moved].view(np.int64)), pa.array(values[label[moved]].view(np.int64))], ["a", "b"]
        )

    return buckets.select("mask", "bits", "fingerprint").mapInArrow(search, "a long, b long")


def links(distinct: DataFrame, most: int) -> DataFrame:
    """Pairs that connect all distinct fingerprints within ``most`` bits of each other.

    Such fingerprints share at least two of ``most + 2`` blocks of bits, so
    tasks index those that share two.  Where more than ``BUCKET`` do, they
    are found among those that share four of ``most + 4`` blocks instead.
    """
    coarse = _buckets(distinct, most + 2, 2)
    crowded = materialize(coarse.groupBy("mask", "bits").count().where(F.col("count") > BUCKET).drop("count"), "crowded-buckets")
    key = ["mask", "bits"]
    found = _linked(coarse.join(crowded, key, "left_anti").repartition(*key), most)
    if crowded.isEmpty():
        return found
    among = coarse.join(crowded, key, "left_semi").select("fingerprint").distinct()
    return found.union(_linked(_buckets(among, most + 4, 4).repartition(*key), most))


def near_duplicates(
    documents: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Documents are linked when their fingerprints differ in at most ``most``
    bits, and a component holds all that links reach; its id is its smallest
    ``doc_id``.  Null and empty texts have fingerprint 0 and are linked like
    others.  Rows that repeat an id share a component when their texts do.
    A null id never names a component that has another id.  Other columns
    are ignored and no rows give none.

    Equal fingerprints are one entry of the index, however many documents
    have them.
    """
    marked = materialize(fingerprints(documents, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(links(distinct.select("fingerprint"), most))
    named = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    parts = materialize(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(parts, "fingerprint").select("doc_id", hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def hexadecimal(number: Column) -> Column:
    """A long's 64 bits as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``documents`` for each component, that with the smallest id.

    Rows are told apart by a number of their own, so that of rows that
    repeat an id and a text one stays, and rows that share an id but not a
    component don't decide about each other.  A null id stays only where no
    row of its component has another.
    """
    rows = materialize(documents.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows, shingle, most, "__row", text_col).select(F.col("doc_id").alias("__row"), "component_id")
    ids = rows.select("__row", F.col(id_col).alias("__id"))
    order = F.struct(F.col("__id").isNull(), "__id", "__row")
    stays = found.join(ids, "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("__row")).select("__row")
    return rows.join(stays, "__row", "left_semi").drop("__row")
