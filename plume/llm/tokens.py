"""Token ids of whole texts, with each distinct word encoded once.

Some tokenizers drop white space and never merge across it, so a text's
ids are the ids of its words in order.  For those, words are looked up in
a bounded per-worker cache, which is several times faster than encoding
running text.  For any other tokenizer whole texts are encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words kept by one worker; later words are encoded again when they recur.
CACHED_WORDS = 1_000_000
#: Text handled at a time, in bytes, and words whose ids are gathered at a time.
SLICE_BYTES = 4 << 20
GATHERED_WORDS = 1 << 19

SEPARATOR = "\0"
_PROBE = ["The cat's", "don't", "x1,y2", "Été", "n°5", "..."]

_encoders: dict[str, "Encoder"] = {}


def encoder(definition: str) -> "Encoder":
    """The worker's encoder for a tokenizer definition (the JSON text of its file)."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


class Encoder:
    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        self.known: dict[str, bytes] = {}
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        apart = [i for word in _PROBE for i in self._ids(word)]
        self.by_word = self._ids(" \n ".join(_PROBE)) == apart and not any(c.isspace() for m in self.marks for c in m)
        self.lower = self._ids(" ".join(_PROBE).lower()) == apart
        separator = self._ids(SEPARATOR)
        self.separator = separator[0] if len(separator) == 1 else None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of single words; running text with separators is quicker to encode than word after word."""
        if self.separator is None or SEPARATOR in "".join(words):
            return self._encoded(words)
        found: list[bytes] = []
        blocks = [words[i : i + 256] for i in range(0, len(words), 256)]
        for block, ids in zip(blocks, self._encoded([f" {SEPARATOR} ".join(b) for b in blocks]), strict=True):
            at = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.separator)).tolist()
            if len(at) != len(block) - 1:
                found += self._encoded(block)
            else:
                found += [ids[a:b] for a, b in zip([0, *(x + 4 for x in at)], [*at, len(ids)], strict=True)]
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin and end.

        A null text counts as empty and has no ids.
        """
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = self._encoded(texts.to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            return np.frombuffer(b"".join(found), "<u4"), ends
        if self.lower:
            lowered = pc.ascii_lower(texts)
            for mark in self.marks:  # a control string is one only as it is written
                lowered = pc.if_else(pc.match_substring(lowered, mark), texts, lowered)
            texts = lowered
        lists = pc.ascii_split_whitespace(texts)
        word_ends = lists.offsets.to_numpy().astype(np.int64)
        words = lists.values.slice(word_ends[0], word_ends[-1] - word_ends[0]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        pieces = list(map(self.known.get, distinct))
        missing = [k for k, p in enumerate(pieces) if p is None]
        for k, ids in zip(missing, self._words([distinct[k] for k in missing]), strict=True):
            pieces[k] = ids
            if len(self.known) < self.cached_words:
                self.known[distinct[k]] = ids
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        starts = np.cumsum(counts) - counts
        flat = np.frombuffer(b"".join(pieces), "<u4")
        order = words.indices.to_numpy()
        lengths = counts[order]
        found = [np.zeros(0, "<u4")]
        for i in range(0, len(order), GATHERED_WORDS):
            n, first = lengths[i : i + GATHERED_WORDS], starts[order[i : i + GATHERED_WORDS]]
            found.append(flat[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return np.concatenate(found), ends[word_ends - word_ends[0]]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``SLICE_BYTES`` of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def read_definition(path: str) -> str:
    """The text of a tokenizer file on the driver; workers get it with the task, not from a path of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()
