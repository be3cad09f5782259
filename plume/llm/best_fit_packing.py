"""Packing documents into as few fixed-length sequences as possible, improved by swap-based local search."""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plume.llm.tokens import encoder, read_definition, slices
from plume.tables import materialize

#: Pieces packed together; a group costs at most one sequence that isn't full.
GROUP_PIECES = 200_000


def tokenized_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of at most ``length`` ids: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are those of its whole text and then ``end_id``; a
    null text counts as empty.  The checksum is over the piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encode(part.column("text"))
                rows = []
                for doc, a, b in zip(part.column("id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = ids[a:b].tobytes() + end
                    for piece, at in enumerate(range(0, b - a + 1, length)):
                        cut_off = own[4 * at : 4 * (at + length)]
                        rows.append((doc, piece, at, len(cut_off) // 4, zlib.crc32(cut_off)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    narrow = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def first_packing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """The sizes in reading order: each joins the last bin, or opens the next one if it has no room."""
    bins: list[list[int]] = []
    space = 0
    for k, size in enumerate(sizes.tolist()):
        if size > space:
            bins.append([])
            space = length
        bins[-1].append(k)
        space -= size
    return bins


class _Receivers:
    """Bins that can take documents, found by their free space and by what they could give back.

    ``reach[r]`` is the largest document that some bin takes in exchange for
    one document of length ``r``, or for two of ``r`` together.  The different
    lengths in a bin add up to at most ``length``, so they are few.
    """

    def __init__(self, length: int):
        self.length = length
        self.held: dict[int, dict[int, list[int]]] = {}
        self.free: dict[int, int] = {}
        self.bins_with = [{} for _ in range(length + 1)]  # free space -> its bins
        self.count = np.zeros(length + 1, np.int64)
        self.reach = np.full(length + 1, -1)
        self.giving = [[] for _ in range(length + 1)]  # length given back -> heap of (-free, stamp, bin)
        self.stamp: dict[int, int] = {}
        self.stamps = itertools.count()

    def _returns(self, held: dict[int, list[int]]) -> set[int]:
        own = sorted(held)
        pairs = (x + y for i, x in enumerate(own) for y in own[i:] if x != y or len(held[x]) > 1)
        return {*own, *(r for r in pairs if r < self.length)}

    def add(self, b: int, held: dict[int, list[int]]) -> None:
        free = self.length - sum(size * len(docs) for size, docs in held.items())
        self.held[b], self.free[b], self.stamp[b] = held, free, next(self.stamps)
        self.bins_with[free][b] = None
        self.count[free] += 1
        if free:
            for r in self._returns(held):
                heappush(self.giving[r], (-free, self.stamp[b], b))
                self.reach[r] = max(self.reach[r], free + r)

    def remove(self, b: int) -> dict[int, list[int]]:
        held, free = self.held.pop(b), self.free.pop(b)
        del self.stamp[b], self.bins_with[free][b]
        self.count[free] -= 1
        if free:
            for r in self._returns(held):
                if self.reach[r] == free + r:
                    heap = self.giving[r]
                    while heap and self.stamp.get(heap[0][2]) != heap[0][1]:
                        heappop(heap)
                    self.reach[r] = r - heap[0][0] if heap else -1
        return held

    def emptiest(self) -> int | None:
        """The emptiest bin, or none if all are full."""
        free = int(np.flatnonzero(self.count)[-1]) if self.free else 0
        return next(iter(self.bins_with[free])) if free else None

    def fullest_with_room(self, size: int) -> int | None:
        spaces = self.count[size:] > 0
        at = int(spaces.argmax())
        return next(iter(self.bins_with[size + at])) if spaces[at] else None

    def least_return(self, size: int) -> int | None:
        """The least length that some bin gives back for a document of ``size``."""
        possible = self.reach[1:size] >= size
        at = int(possible.argmax()) if size > 1 else 0
        return at + 1 if size > 1 and possible[at] else None


def local_search(sizes: np.ndarray, bins: list[list[int]], length: int) -> list[list[int]]:
    """Empty underfull bins into fuller ones by exchanges that each increase the sum of squared fills.

    The emptiest bin gives: a document moves to the fullest bin with room
    for it, or takes the place of one or of two documents that are smaller
    together, which come back in exchange.  A bin that cannot be emptied is
    set aside and the next one gives.  The search ends once no fewer bins
    are possible, or once no bin can exchange anything.
    """
    fewest = math.ceil(int(sizes.sum()) / length)
    receivers = _Receivers(length)
    for b, members in enumerate(bins):
        held: dict[int, list[int]] = {}
        for k in members:
            held.setdefault(int(sizes[k]), []).append(k)
        receivers.add(b, held)
    count, exchanged = len(bins), True
    while exchanged and count > fewest:
        exchanged, aside = False, []
        while count > fewest and (giver := receivers.emptiest()) is not None:
            held = receivers.remove(giver)
            exchanged |= _give(receivers, held)
            if held:
                aside.append((giver, held))
            else:
                count -= 1
        for b, held in aside:
            receivers.add(b, held)
    return [[k for docs in held.values() for k in docs] for held in receivers.held.values()]


def _give(receivers: _Receivers, held: dict[int, list[int]]) -> bool:
    """Exchange the documents ``held`` for smaller ones or nothing for as long as possible; whether any was."""

    def take(source: dict[int, list[int]], size: int) -> int:
        k = source[size].pop()
        if not source[size]:
            del source[size]
        return k

    exchanged = False
    while held:
        best = (0, 0, 0)  # how much fuller the other bin gets, the document's size, what comes back
        for size in sorted(held, reverse=True):
            if size <= best[0]:
                break
            if receivers.fullest_with_room(size) is not None:
                best = (size, size, 0)
            elif (back := receivers.least_return(size)) is not None:
                best = max(best, (size - back, size, back))
        gain, size, back = best
        if not gain:
            break
        b = receivers.giving[back][0][2] if back else receivers.fullest_with_room(size)
        other = receivers.remove(b)
        returned = []
        if back:
            first = back if back in other else next(x for x in other if back - x in other and (2 * x != back or len(other[x]) > 1))
            returned = [(x, take(other, x)) for x in (first, back - first) if x]
        other.setdefault(size, []).append(take(held, size))
        for x, k in returned:
            held.setdefault(x, []).append(k)
        receivers.add(b, other)
        exchanged = True
    return exchanged


def pack_pieces(pieces: DataFrame, length: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a column ``length``) plus ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Pieces are dealt evenly to groups of at most about ``group_pieces``
    and each group is packed in one task from the lengths alone.  A group
    leaves at most a sequence or so underfull, whatever the input's size.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table.column("length").to_numpy().astype(np.int64)
        bins = local_search(sizes, first_packing(sizes, length), length)
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        first = TaskContext.get().partitionId() << 33
        for number, members in enumerate(bins):
            sequence[members] = first + number
            offset[members] = np.cumsum(sizes[members]) - sizes[members]
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(groups).mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's ids in as few sequences of at most ``length`` ids as possible.

    Only documents with more than ``length`` ids (``end_id`` included) are
    cut.  Texts are tokenized once and only lengths and checksums are
    shuffled.  Null and empty texts take one id; repeated rows are packed
    as often as they occur; other columns are ignored; no rows give none.
    """
    pieces = materialize(tokenized_pieces(documents, tokenizer_path, end_id, length, id_col, text_col), "token-pieces")
    return pack_pieces(pieces, length)
