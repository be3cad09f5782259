"""Passages in which a text repeats itself over and over, found by internal pattern matching.

A text in a loop repeats a few words or whole paragraphs back to back.  Such
a run is found through blocks of 2, 4, 8, ... words.  Every block asks where
the same words occur next to it: a range successor query in a wavelet tree
over the suffix array.  In a run those places form a progression whose step
is the period, and the run is then as far as words one step apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plume.llm.text import extended
from plume.llm.tokens import slices

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Suffixes:
    """The suffix array of a sequence by prefix doubling, with the ranks of every doubling.

    ``ranks[k][i]`` is the first place in the suffix array of the suffixes
    that begin with the same ``2 ** k`` items as suffix ``i``.
    """

    def __init__(self, items: np.ndarray):
        n = len(items)
        self.order = np.argsort(items, kind="stable")
        found = items[self.order]
        starts = np.concatenate([[True], found[1:] != found[:-1]])[:n]
        rank = np.empty(n, np.int32)
        rank[self.order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        self.ranks = [rank]
        while len(shared := np.flatnonzero(self.sizes(-1)[rank] > 1)):
            beyond = shared + (1 << len(self.ranks) - 1)
            second = np.where(beyond < n, rank[np.minimum(beyond, n - 1)] + 1, 0)
            key = rank[shared].astype(np.int64) * (n + 1) + second
            by_key = np.argsort(key, kind="stable")
            shared, key = shared[by_key], key[by_key]
            old = rank[shared]
            at = np.arange(len(shared))
            slot = old + at - np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), at, 0))
            self.order[slot] = shared
            rank = rank.copy()
            rank[shared] = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), slot, 0))
            self.ranks.append(rank)

    def sizes(self, level: int) -> np.ndarray:
        """How many suffixes share each rank of a doubling."""
        return np.bincount(self.ranks[level], minlength=len(self.order))

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items agree from ``a`` and from ``b`` on, where ``a < b``."""
        b, begin = b.copy(), b
        for k in reversed(range(len(self.ranks))):
            inside = np.flatnonzero(b < len(self.order))
            at = b[inside]
            same = self.ranks[k][at - (begin - a)[inside]] == self.ranks[k][at]
            b[inside[same]] += 1 << k
        return b - begin

    def common_suffix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items agree just before ``a`` and just before ``b``, where ``a < b``."""
        a, begin = a.copy(), a
        for k in reversed(range(len(self.ranks))):
            inside = np.flatnonzero(a >= 1 << k)
            at = a[inside] - (1 << k)
            same = self.ranks[k][at] == self.ranks[k][at + (b - begin)[inside]]
            a[inside[same]] -= 1 << k
        return begin - a


class WaveletTree:
    """Numbers in a fixed order, which tells the next greater number within any range of places."""

    def __init__(self, numbers: np.ndarray):
        self.zeros = []  # for every bit from the highest: how many numbers before each place lack it
        for bit in reversed(range(int(numbers.max(initial=0)).bit_length())):
            has = (numbers >> bit & 1).astype(bool)
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(~has)])))
            numbers = np.concatenate([numbers[~has], numbers[has]])

    def below(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        """How many numbers in places ``low`` to ``high`` (exclusive) are less than ``number``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            left, right = zeros[low], zeros[high]
            one = (number >> bit & 1).astype(bool)
            count += np.where(one, right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number that ``k`` others in places ``low`` to ``high`` (exclusive) are less than."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            left, right = zeros[low], zeros[high]
            one = k >= right - left
            found |= one.astype(np.int64) << bit
            k = np.where(one, k - (right - left), k)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return found


def candidate_periods(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Places and steps at which some block of words occurs twice within its own length.

    A run of at least four periods ``q`` holds an aligned block of ``m``
    words, ``q < m <= 2 * q``, that recurs in the run before or after it.  As
    the block is longer than a period, its nearest occurrence is ``q`` away.
    """
    blocks = []
    for level in range(1, len(suffixes.ranks)):
        at = np.arange(0, len(suffixes.order), 1 << level)
        low = suffixes.ranks[level][at].astype(np.int64)
        high = low + suffixes.sizes(level)[low]
        again = high - low > 1
        blocks.append((at[again], low[again], high[again], np.full(again.sum(), 1 << level)))
    if not sum(len(b[0]) for b in blocks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, low, high, length = map(np.concatenate, zip(*blocks, strict=True))
    # Only suffixes whose first two words occur again can answer.
    by_rank = suffixes.ranks[1][suffixes.order]
    shared = suffixes.sizes(1)[by_rank] > 1
    place = np.concatenate([[0], np.cumsum(shared)])
    tree = WaveletTree(suffixes.order[shared])
    low, high = place[low], place[high]
    own = tree.below(low, high, at)
    places, steps = [], []
    for step in (1, -1):
        k = own + step
        there = np.flatnonzero((k >= 0) & (k < high - low))
        other = tree.smallest(low[there], high[there], k[there])
        distance = np.abs(other - at[there])
        near = distance < length[there]
        places.append(np.minimum(other, at[there])[near])
        steps.append(distance[near])
    return np.concatenate(places), np.concatenate(steps)


def find_runs(items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of a sequence, by start and period."""
    if not len(items):
        return (np.zeros(0, np.int64),) * 3
    suffixes = Suffixes(items)
    at, period = np.unique(np.stack(candidate_periods(suffixes)), axis=1)
    start = at - suffixes.common_suffix(at, at + period)
    end = at + period + suffixes.common_prefix(at, at + period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    order = np.lexsort((period[first], start[first]))
    return start[first][order], end[first][order], period[first][order]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = lists.offsets.to_numpy().astype(np.int64)
    pieces = lists.values.slice(ends[0], ends[-1] - ends[0])
    filled = pc.greater(pc.binary_length(pieces), 0)  # white space at either end leaves an empty piece
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return pieces.filter(filled), before[ends - ends[0]]


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words joined by single spaces without what runs repeat."""
    words, ends = _words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    coded = words.dictionary_encode()
    # Words of different texts never agree, so that no run spans two texts.
    start, end, period = find_runs(owner * (len(coded.dictionary) + 1) + coded.indices.to_numpy())
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[ends]
    text = pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept))), " ")
    found = pa.StructArray.from_arrays([start - ends[owner[start]], end - start, period], fields=list(_RUN_TYPE))
    bounds = np.searchsorted(start, ends).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, found), text


def collapse_runs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``: where texts loop, and what is left with each loop said once.

    A word is anything between ASCII white space, numbered from 0.  A run is
    a longest stretch of at least 6 words in which words one ``period`` apart
    are the same, at least four periods long.  ``collapsed`` leaves out all
    but the first period of every run.  Null and empty texts have no runs and
    an empty ``collapsed``.  Other columns stay, but for ones of these names.

    Texts are handled one after another in batches of a few megabytes; one
    longer text takes memory in proportion to its words times their logarithm.
    """
    kept = documents.drop("runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                found = collapse(part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(search, extended(kept.schema, f"runs {RUNS}, collapsed string"))
