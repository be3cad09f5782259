"""Fixed-length token sequences for training, packed by best fit and written as binary matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.tokens import encoder, read_definition, slices

#: Tokens one task holds while it packs: 16 MB of ids.
BUFFERED_TOKENS = 4 << 20

SCHEMA = (
    "sequence_id long, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class CapacityTree:
    """Open bins by free space, with a segment tree that finds the tightest one that still fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def add(self, free: int, bin_: int) -> None:
        self.bins.setdefault(free, []).append(bin_)
        self._count(free, 1)

    def _count(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the open bin with the least free space of at least ``size``, and that space."""
        node = size + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.bins[free].pop(), free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Indices of ``sizes`` by bin; no bin holds more than ``length``."""
    tree, bins = CapacityTree(length), []
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        found = tree.take(size)
        if found is None:
            bins.append([k])
            free = length - size
            where = len(bins) - 1
        else:
            where, free = found[0], found[1] - size
            bins[where].append(k)
        if free:
            tree.add(free, where)
    return bins


def pack_token_ids(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's token ids, each closed by ``end_id``, packed into rows of at most ``length`` ids.

    A document longer than ``length`` is cut into pieces and loses
    nothing: ``doc_offsets`` says where in its document each segment
    begins.  Each partition packs what it reads, best fit decreasing, in
    buffers of bounded size; the pieces of bins left underfull go on to
    the next buffer, so only a partition's last bins stay open and no
    token is shuffled.

    ``input_ids`` and ``position_ids`` are little-endian unsigned ids, two
    bytes each where the vocabulary and ``length`` allow it and four
    otherwise, ``length`` of them in every row: rows stacked are the id
    matrix.  Positions restart at 0 with each segment, ``cu_seqlens`` holds
    the cumulative segment lengths from 0 to ``n_tokens``, and what
    follows ``n_tokens`` is padded with ``end_id`` and position 0.

    A null or empty text is ``end_id`` alone.  Repeated rows are packed as
    often as they occur, a null id stays null, other columns are ignored
    and no rows give no sequences.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        width = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1, length) <= 1 << 16 else "<u4"
        first = TaskContext.get().partitionId() << 33
        made = 0

        def rows(bins: list[list[int]], pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal made
            ids = np.full((len(bins), length), end_id, width)
            positions = np.zeros((len(bins), length), width)
            ends, docs, offsets = [], [], []
            for row, members in enumerate(bins):
                at = [0]
                for k in members:
                    tokens = pieces[k][2]
                    ids[row, at[-1] : at[-1] + len(tokens)] = tokens
                    positions[row, at[-1] : at[-1] + len(tokens)] = np.arange(len(tokens))
                    at.append(at[-1] + len(tokens))
                ends.append(at)
                docs.append([pieces[k][0] for k in members])
                offsets.append([pieces[k][1] for k in members])
            made += len(bins)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(range(first + made - len(bins), first + made), pa.int64()),
                    pa.array([at[-1] for at in ends], pa.int32()),
                    pa.array([row.tobytes() for row in ids], pa.binary()),
                    pa.array([row.tobytes() for row in positions], pa.binary()),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array(docs, pa.list_(pa.int64())),
                    pa.array(offsets, pa.list_(pa.int64())),
                ],
                ["sequence_id", "n_tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"],
            )

        def packed(pieces: list[tuple], last: bool) -> Iterator[pa.RecordBatch]:
            sizes = np.fromiter((len(p[2]) for p in pieces), np.int64, len(pieces))
            bins = best_fit_decreasing(sizes, length)
            full = bins if last else [b for b in bins if sizes[b].sum() == length]
            for i in range(0, len(full), 256):
                yield rows(full[i : i + 256], pieces)
            if not last:
                done = {k for b in full for k in b}
                pieces[:] = [p for k, p in enumerate(pieces) if k not in done]

        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encode(part.column("text"))
                for doc, a, b in zip(part.column("id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype(width)
                    for at in range(0, len(own), length):
                        pieces.append((doc, at, own[at : at + length]))
                    held += len(own)
                    if held >= BUFFERED_TOKENS:
                        yield from packed(pieces, last=False)
                        held = sum(len(p[2]) for p in pieces)
                        if held > BUFFERED_TOKENS // 2:
                            yield from packed(pieces, last=True)
                            pieces, held = [], 0
        if pieces:
            yield from packed(pieces, last=True)

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)
