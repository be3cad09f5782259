"""Toxicity scores from a linear-chain conditional random field over words."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on at most, per label, and the longest text taken for that.
SAMPLE_TOXIC, SAMPLE_CLEAN, SAMPLE_CHARS = 800, 2400, 30_000
#: Hashed weights, words of one chain, and word scores kept by a worker.
WEIGHTS, CHAIN, KNOWN_WORDS = 1 << 18, 64, 1_000_000
#: Chains whose chances are computed together while fitting.
FITTED = 1 << 12
#: Tokens scored at a time.
SCORED = 1 << 20

#: Bytes that end a word: white space, control characters, digits and ASCII punctuation.
_SPACES = bytes(range(33)) + (string.digits + string.punctuation).encode()
_TABLE = bytes(32 if b in _SPACES else b for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Runs of letters after lower-casing A-Z; no byte moves, so places in the result are places in ``text``."""
    return text.lower().translate(_TABLE).split()


def features(word: bytes) -> list[int]:
    """Places of a word's weights: the word, its beginnings and its ending."""
    parts = [b"w" + word, b"p" + word[:4], b"q" + word[:6], b"s" + word[-4:]]
    return [zlib.crc32(p) % WEIGHTS for p in parts]


@dataclass
class Chain:
    """Weights of the field: two labels, of which 1 means toxic."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray  # 2 x 2, from label to label
    slope: float = 1.0
    offset: float = 0.0

    def word_score(self, word: bytes) -> float:
        return self.bias + float(self.weights[features(word)].sum())

    def marginals(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 for every word of each row's chain, and the expected number of moves, by forward-backward."""
        n, length = scores.shape
        move, seen = np.exp(self.moves), np.exp(np.clip(scores, -30, 30))
        ahead = np.empty((length, n, 2))
        state = np.ones((n, 2))
        for t in range(length):
            state = state @ move if t else state.copy()
            state[:, 1] *= seen[:, t]
            state /= state.sum(axis=1, keepdims=True)
            ahead[t] = state
        chance, moved = np.zeros((n, length)), np.zeros((2, 2))
        behind = np.ones((n, 2))
        for t in range(length - 1, -1, -1):
            both = ahead[t] * behind
            chance[:, t] = both[:, 1] / both.sum(axis=1)
            if t:
                here = behind.copy()
                here[:, 1] *= seen[:, t]
                pair = ahead[t - 1][:, :, None] * move * here[:, None, :]
                pair *= (there[:, t] / pair.sum(axis=(1, 2)))[:, None, None]
                moved += pair.sum(axis=0)
                behind = here @ move.T
                behind /= behind.sum(axis=1, keepdims=True)
                behind[~there[:, t]] = 1.0
        return np.where(there, chance, 0.0), moved


def chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Each document's words in rows of ``CHAIN``: every word's place in the flattened rows, and their number."""
    rows = -(-lengths // CHAIN)
    first = (np.cumsum(rows) - rows) * CHAIN
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first, lengths) + within, int(rows.sum())


def toxic_words(documents: list[list[bytes]], toxic: list[bool]) -> set[bytes]:
    """Words that mark toxic documents, to label tokens where only whole documents are labelled.

    A word counts once for each different word before it, so that copies of
    one document are no evidence.  It is toxic if most of its contexts are
    in toxic documents, by more than chance among that many words explains.
    """
    seen: list[set[tuple[bytes, bytes]]] = [set(), set()]
    for found, bad in zip(documents, toxic, strict=True):
        seen[bad].update(zip(found, [b"", *found], strict=False))
    clean, bad = (Counter(word for word, _ in pairs) for pairs in seen)
    share = len(seen[1]) / max(1, len(seen[0]) + len(seen[1]))
    needed = math.log(1 + len(clean.keys() | bad.keys()))

    def evidence(word: bytes) -> float:
        a, b = bad[word], clean[word]
        if not share or share == 1 or a / (a + b) <= max(share, 0.8):
            return 0.0
        return a * math.log(a / (a + b) / share) + (b and b * math.log(b / (a + b) / (1 - share)))

    return {word for word in bad if evidence(word) > needed}


def fit(texts: list[str], toxic: list[bool], steps: int = 60) -> Chain:
    """A chain fitted to labelled documents by gradient steps on its log-likelihood, then calibrated on their labels."""
    documents = [words(t.encode()) for t in texts]
    marked = toxic_words(documents, toxic)
    model = Chain(np.zeros(WEIGHTS), -4.0, np.zeros((2, 2)))
    if marked:
        number = {word: k for k, word in enumerate(sorted(set().union(*documents)))}
        index = np.array([features(w) for w in number])
        place, n_rows = chains(np.array([len(d) for d in documents]))
        word, there = np.zeros(n_rows * CHAIN, np.int32), np.zeros(n_rows * CHAIN, bool)
        word[place] = np.fromiter((number[w] for d in documents for w in d), np.int32, len(place))
        there[place] = True
        word, there = word.reshape(-1, CHAIN), there.reshape(-1, CHAIN)
        full = np.array([w in marked for w in number])[word] & there
        pairs = there[:, 1:]
        known = np.array([[((full[:, :-1] == i) & (full[:, 1:] == j) & pairs).sum() for j in (0, 1)] for i in (0, 1)])
        size, speed, squares = full.sum(), 0.5, np.full(WEIGHTS, 1e-8)
        for _ in range(steps):
            by_word = model.bias + model.weights[index].sum(axis=1)
            wrong, moved = np.zeros(len(number)), np.zeros((2, 2))
            for at in range(0, n_rows, FITTED):
                part = slice(at, at + FITTED)
                chance, moves = model.marginals(np.where(there[part], by_word[word[part]], 0.0), there[part])
                wrong += np.bincount(word[part].ravel(), (full[part] - chance).ravel(), len(number))
                moved += moves
            slope = np.bincount(index.ravel(), np.repeat(wrong, index.shape[1]), WEIGHTS) / size - 1e-4 * model.weights
            squares += slope**2
            model.weights += speed * slope / np.sqrt(squares)
            model.bias += speed * float(np.clip(wrong.sum() / size, -1, 1))
            model.moves += speed * np.clip((known - moved) / size, -1, 1)
            model.moves -= model.moves[0, 0]
    known = {word: model.word_score(word) for word in set().union(*documents)}
    counts = np.log1p(np.array([toxic_amount(model, [known[w] for w in d]) for d in documents]))
    _calibrate(model, counts, np.array(toxic, float))
    return model


def toxic_amount(model: Chain, word_scores: list[float]) -> float:
    """How much toxic language a document holds: its words' chances, squared so that faint ones don't add up in long texts."""
    place, rows = chains(np.array([len(word_scores)]))
    scores, there = np.zeros(rows * CHAIN), np.zeros(rows * CHAIN, bool)
    scores[place], there[place] = word_scores, True
    return float((model.marginals(scores.reshape(-1, CHAIN), there.reshape(-1, CHAIN))[0] ** 2).sum()) if rows else 0.0


def _calibrate(model: Chain, counts: np.ndarray, truth: np.ndarray) -> None:
    """Fit the logistic curve from a document's log amount of toxic language to its label, never falling."""
    if not len(truth) or truth.min() == truth.max():
        model.slope, model.offset = 0.0, (2.0 if len(truth) and truth[0] else -2.0)
        return
    x = np.stack([counts, np.ones_like(counts)])
    fitted = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(fitted @ x, -30, 30)))
        slope = x @ (truth - chance) - 1e-3 * fitted
        fitted = fitted + np.linalg.solve((x * (chance * (1 - chance) + 1e-6)) @ x.T + 1e-3 * np.eye(2), slope)
    model.slope, model.offset = max(float(fitted[0]), 0.0), float(fitted[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit on a sample of labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0, 1, or null for unknown).

    The sample holds at most ``SAMPLE_TOXIC`` and ``SAMPLE_CLEAN``
    documents, chosen by a hash of their ids among those with texts of up to
    ``SAMPLE_CHARS`` characters.  The model is fitted on all their words.
    """
    short = documents.where(F.length(text_col) <= SAMPLE_CHARS)
    labels = labels.join(short.select(F.col(id_col).alias("__short")), F.col("doc_id") == F.col("__short"), "left_semi")
    chosen = None
    for value, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN)):
        part = labels.where(F.col("toxic") == value).select(F.col("doc_id").alias("__id"), F.lit(value).alias("__toxic"))
        part = part.orderBy(F.xxhash64("__id"), "__id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    sample = short.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
    rows = sample.select(text_col, "__toxic", "__id").toPandas().sort_values("__id")
    return fit(rows[text_col].tolist(), (rows["__toxic"] == 1).tolist())


def _scorer(shared: Broadcast, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray, list]]]:
    """Cuts batches into parts of few words and gives each with its rows' scores and spans."""
    known: dict[bytes, float] = {}

    def spans(text: bytes, marked: set[int]) -> list[dict]:
        found: list[list[int]] = []
        for k, word in enumerate(re.finditer(rb"[^ ]+", text.lower().translate(_TABLE))):
            if k in marked:
                if k - 1 in marked:
                    found[-1][1] = word.end()
                else:
                    found.append([word.start(), word.end()])
        places = []
        for a, b in found:
            start, part = len(text[:a].decode()), text[a:b].decode()
            places.append({"start": start, "end": start + len(part), "text": part})
        return places

    def scored(texts: list[bytes], found: list[list[bytes]]) -> tuple[np.ndarray, list]:
        model, lengths = shared.value, np.fromiter(map(len, found), np.int64, len(found))
        place, rows = chains(lengths)
        scores, there = np.zeros(rows * CHAIN), np.zeros(rows * CHAIN, bool)
        own = []
        for document in found:
            for word in set(document).difference(known):
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                    break
                known[word] = model.word_score(word)
            try:
                own.append(np.fromiter(map(known.__getitem__, document), float, len(document)))
            except KeyError:
                own.append(np.array([model.word_score(w) for w in document]))
        scores[place], there[place] = np.concatenate(own), True
        chance = model.marginals(scores.reshape(-1, CHAIN), there.reshape(-1, CHAIN))[0].ravel()[place] if rows else np.zeros(0)
        row = np.repeat(np.arange(len(found)), lengths)
        amount = np.bincount(row, chance**2, len(found))
        score = 1 / (1 + np.exp(-np.clip(model.slope * np.log1p(amount) + model.offset, -30, 30)))
        first, marked = np.cumsum(lengths) - lengths, {}
        for k in np.flatnonzero(chance > 0.5).tolist():
            marked.setdefault(int(row[k]), set()).add(k - int(first[row[k]]))
        return score, [spans(texts[k], marked[k]) if k in marked else [] for k in range(len(found))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "").cast(pa.binary()).to_pylist()
            begin, held, found = 0, 0, []
            for k, text in enumerate(texts):
                found.append(words(text))
                held += len(found[-1])
                if held >= SCORED or k == len(texts) - 1:
                    yield batch.slice(begin, len(found)), *scored(texts[begin : k + 1], found)
                    begin, held, found = k + 1, 0, []

    return read


def score_toxicity(documents: DataFrame, model: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, spans`` for every whole text.

    ``score`` is between 0 and 1 and rises with the number of words that are
    likely toxic.  ``spans`` lists ``start, end, text`` of the runs of words that
    are more likely toxic than not, in characters from 0.  Null and empty
    texts get the score of a text without toxic words and no spans.  Repeated
    rows score alike, other columns are ignored and no rows give none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        for part, score, places in _scorer(shared, "text")(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(places, kind)], ["doc_id", "score", "spans"])

    narrow = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(read, "doc_id long, score double, spans array<struct<start:int,end:int,text:string>>")


def drop_toxic_documents(documents: DataFrame, model: Chain, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose own text scores below ``least``, whatever their ids."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, score, _ in _scorer(shared, text_col)(batches):
            yield part.filter(pa.array(score < least))

    return documents.mapInArrow(read, documents.schema)
