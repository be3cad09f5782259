"""Which tokens of two tokenizers cover the same text, and how usual each pairing is in the corpus.

Both tokenizers read the same bytes and cut them differently.  Tokens that
overlap belong together, and so do all that chains of overlaps join: these
groups are the finest pieces of text that both vocabularies can spell.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plume.llm.text import extended
from plume.llm.tokens import read_definition, slices
from plume.tables import materialize

#: Text between places that no token of either kind spans; it always begins with a space or a line feed.
_PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Pieces encoded together.
BLOCK = 500
#: The commonest pairings, which every task gets to look up; the others are joined.
COMMON_PAIRS = 1 << 18

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
PAIRS = "array<struct<a: int, b: int, n: int>>"
_PAIR_TYPE = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])

_aligners: dict[tuple[str, bytes], "Aligner"] = {}


def distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order, and how often each occurs; quick where they come in sorted stretches."""
    numbers = np.sort(numbers, kind="stable")
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
    return numbers[first], np.diff(np.append(first, len(numbers)))


def terminal(successor: np.ndarray) -> np.ndarray:
    """Where each chain of successors ends, by doubling the length of all jumps at once."""
    while not np.array_equal(further := successor[successor], successor):
        successor = further
    return successor


class Overlaps:
    """Two cuts of the same bytes: their overlapping tokens and the groups that these form.

    ``a`` and ``b`` hold every overlapping pair from left to right.  Every
    token points to the token that overlaps it and reaches farthest to the
    right, itself if none goes further.  The end of its chain is the last
    token of its group; ``group_a`` and ``group_b`` name groups by its end.
    """

    def __init__(self, a_ends: np.ndarray, b_ends: np.ndarray):
        self.cuts, _ = distinct(np.concatenate([a_ends, b_ends]))
        self.a, self.b = np.searchsorted(a_ends, self.cuts), np.searchsorted(b_ends, self.cuts)
        # The token of the other kind that holds a token's last byte reaches at least as far.
        over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
        own = len(a_ends) + np.arange(len(b_ends))
        successor = np.concatenate([len(a_ends) + over_a, np.where(a_ends[over_b] > b_ends, over_b, own)])
        group = np.concatenate([a_ends, b_ends])[terminal(successor)]
        self.group_a, self.group_b = group[: len(a_ends)], group[len(a_ends) :]


class Aligner:
    def __init__(self, a_definition: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        signs = _byte_of_sign()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = {i: bytes(signs[c] for c in token) for token, i in vocabulary.items()}
        self.b_bytes = dict(enumerate(map(self._piece_bytes, range(self.b.get_piece_size()))))
        ids = max(*self.a_bytes, *self.b_bytes) + 1
        self.written = pa.array([f"{i}{mark}" for i in range(ids) for mark in (",", "|", ";", "")])

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, pieces: list[str]) -> tuple[list[int], list[bytes], list[int], list[bytes], list[bool]]:
        """Ids and bytes of the tokens of A and of B, and whether both keep each piece byte for byte.

        Pieces are encoded as running text behind a letter, which is a token
        of its own there.  One that is not kept gets a stand-in token.
        """
        led = "a" + "".join(pieces)
        a_ids = self.a.encode_batch_fast([led], add_special_tokens=False)[0].ids[1:]
        b_ids = self.b.encode(led)[1:]
        a_bytes, b_bytes = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
        if b"".join(a_bytes) == led[1:].encode() == b"".join(b_bytes):
            return a_ids, a_bytes, b_ids, b_bytes, [True] * len(pieces)
        if len(pieces) == 1:
            return [0], [led[1:].encode()], [0], [led[1:].encode()], [False]
        middle = len(pieces) // 2
        halves = self.encode(pieces[:middle]), self.encode(pieces[middle:])
        return tuple(x + y for x, y in zip(*halves, strict=True))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """For each text its counts, groups and distinct links; nothing where a tokenizer does not keep the text."""
        split = [_PIECE.findall(f" {t}") if t else [] for t in texts.to_pylist()]
        coded = pa.array([p for pieces in split for p in pieces], pa.string()).dictionary_encode()
        used, owner = coded.indices.to_numpy(), np.repeat(np.arange(len(split)), [len(x) for x in split])
        blocks: list[list[str]] = [[]]
        for piece in coded.dictionary.to_pylist():
            blocks[-1].append(piece)
            if len(blocks[-1]) == BLOCK or piece[-1].isspace():  # white space could merge with the next piece's
                blocks.append([])
        encoded = [self.encode(b) for b in blocks if b]
        a_ids, a_bytes, b_ids, b_bytes, kept = [list(chain.from_iterable(e[k] for e in encoded)) for k in range(5)]
        a_ids, b_ids = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        a_ends, b_ends = [np.cumsum(np.fromiter(map(len, x), np.int64, len(x))) for x in (a_bytes, b_bytes)]
        found = Overlaps(a_ends, b_ends)

        ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64))
        link_ends = np.searchsorted(found.cuts, ends, "right")
        closed = [np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, distinct(found.group_b)[0])] + [link_ends]
        counts = np.diff(np.stack(closed), axis=1, prepend=0)

        lost = np.bincount(owner, ~np.array(kept, bool)[used], len(split)) > 0
        used, owner = used[~lost[owner]], owner[~lost[owner]]
        bounds = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
        totals = np.diff(np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(counts[:, used], axis=1)], axis=1)[:, bounds])
        groups = self._written_groups(found, a_ids, b_ids, ends).take(pa.array(used))
        groups = pc.binary_join(pa.ListArray.from_arrays(bounds, groups), ";")

        n = counts[3][used]
        link = np.repeat(link_ends[used] - np.cumsum(n), n) + np.arange(n.sum())
        pairs = a_ids[found.a] * len(self.b_bytes) + b_ids[found.b]
        every = len(self.b_bytes) * (max(self.a_bytes) + 1)
        keys, n = distinct(np.repeat(owner, n) * every + pairs[link])
        columns = [x.astype(np.int32) for x in (*np.divmod(keys % every, len(self.b_bytes)), n)]
        bounds = np.searchsorted(keys, np.arange(len(split) + 1) * every).astype(np.int32)
        links = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(_PAIR_TYPE)))
        return [*map(pa.array, totals), groups, links]

    def _written_groups(self, found: Overlaps, a_ids: np.ndarray, b_ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The groups of each piece of text as ``a1,a2|b1;a3|b2``; ``ends`` are the pieces' last bytes."""
        group = np.concatenate([found.group_a, found.group_b])
        from_b = np.arange(len(group)) >= len(a_ids)
        order = np.argsort(2 * group + from_b, kind="stable")
        group, from_b, ids = group[order], from_b[order], np.concatenate([a_ids, b_ids])[order]
        new_group, new_side = np.append(group[1:] != group[:-1], True)[: len(group)], np.append(from_b[1:] != from_b[:-1], True)
        mark = np.where(new_group, np.where(np.isin(group, ends), 3, 2), np.where(new_side[: len(group)], 1, 0))
        bounds = np.concatenate([[0], np.searchsorted(group, ends, "right")]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(bounds, self.written.take(pa.array(4 * ids + mark))), "")


def _byte_of_sign() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 as it is, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _aligner(a_definition: str, b_model: bytes) -> Aligner:
    key = a_definition, b_model
    if key not in _aligners:
        _aligners[key] = Aligner(*key)
    return _aligners[key]


def align_tokens(documents: DataFrame, a_path: str, b_path: str, text_col: str = "text") -> DataFrame:
    """``documents`` with the alignment of each text between a byte-level BPE (A) and a SentencePiece model (B).

    Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` (overlapping pairs of
    tokens), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group)
    and ``links`` (distinct pairs with their number).  Both read the text
    behind one space, and control strings inside it as plain text.  A null or
    empty text, or one that a tokenizer does not give back byte for byte, has
    zeros and nothing else.  Other columns stay, but for ones of these names.
    """
    added = [*COUNTS, "groups", "links"]
    kept = documents.drop(*added)
    a_definition = read_definition(a_path)
    with open(b_path, "rb") as file:
        b_model = file.read()
    files = documents.sparkSession.sparkContext.broadcast((a_definition, b_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for part in slices(batch, text_col):
                columns = [*part.columns, *aligner(part.column(text_col))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *added])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return kept.mapInArrow(align, extended(kept.schema, f"{counts}, groups string, links {PAIRS}"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how usual its links are in the corpus, in place of ``links``.

    A pair of ids counts once for every link between them in any text.
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` is how
    many of them join an id of B to the id of A that it meets most often,
    ties included.  Rows without links have zeros.

    The commonest pairs, a fixed number of them, make up most links and are
    broadcast.  Links of other pairs are joined, so any number of pairs works.
    """
    rows = materialize(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("__row", F.explode("links").alias("link")).select("__row", "link.*")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = F.max("count").over(Window.partitionBy("b"))
    counts = materialize(counts.withColumn("best", (F.col("count") == best).cast("long")), "token-pairs")
    common = counts.orderBy(F.desc("count"), "a", "b").limit(COMMON_PAIRS)
    looked_up = links.join(F.broadcast(common), ["a", "b"], "left")

    def rated(found: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
        return found.groupBy("__row").agg(*sums)

    rare = looked_up.where(F.col("count").isNull()).select("__row", "a", "b", "n").join(counts, ["a", "b"])
    parts = rated(looked_up.where(F.col("count").isNotNull())).union(rated(rare))
    totals = parts.groupBy("__row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    joined = rows.drop("links", "n_best", "count_sum").join(totals, "__row", "left").drop("__row")
    return joined.fillna(0, ["n_best", "count_sum"])
