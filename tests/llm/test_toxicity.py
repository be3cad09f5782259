"""Texts and insults are made up for these tests."""

import random
from itertools import product

import numpy as np
import pytest

from corpus_pipeline import drop_toxic
from plume.llm.toxicity import CHAIN, Chain, fit, fit_toxicity, score_toxicity, words
from tests.llm.helpers import documents, prose

INSULTS = ["zonker", "plimbo", "krazzle"]


def corpus(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        text = prose(rng, rng.randint(20, 300)).split()
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS).upper() + rng.choice(["", ".", "!"]))
        rows.append((i, " ".join(text)))
    return rows


def test_marginals_match_enumeration():
    rng = np.random.default_rng(12)
    model, scores, n = Chain(np.zeros(1), 0.0, rng.normal(size=(2, 2))), rng.normal(size=(1, 7)), 5
    there = np.arange(7)[None, :] < n
    chance, weights = np.zeros(7), 0.0
    for labels in product((0, 1), repeat=n):
        w = np.exp(sum(scores[0, t] * y for t, y in enumerate(labels)) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
        weights += w
        chance[:n] += w * np.array(labels)
    assert model.marginals(np.where(there, scores, 0), there)[0][0] == pytest.approx(chance / weights)


def test_held_out_accuracy_and_spans(spark):
    rows = corpus(600, 13)
    table = documents(spark, rows)
    labels = spark.createDataFrame([(i, 1 if i % 4 == 0 else 0) for i in range(400)] + [(400, None)], "doc_id long, toxic int")
    model = fit_toxicity(table, labels)
    got = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    assert sum((got[i].score >= 0.5) == (i % 4 == 0) for i in range(400, 600)) >= 196
    for i in range(400, 600, 4):
        marked = [s for s in got[i].spans if s["text"].lower() in INSULTS]
        assert marked and all(rows[i][1][s["start"] : s["end"]] == s["text"] for s in got[i].spans)


def test_odd_rows(spark):
    long = prose(random.Random(14), 60_000)
    model = Chain(np.zeros(1 << 18), -6.0, np.zeros((2, 2)), 1.0, 1.0)
    rows = [(1, None), (2, ""), (3, " .,1 "), (4, long), (4, long), (None, "é" * CHAIN)]
    got = score_toxicity(documents(spark, rows), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1
    assert score_toxicity(documents(spark, []), model).count() == 0
    assert words("Éa, B1c\n".encode()) == ["Éa".encode(), b"b", b"c"]


def test_labels_of_one_kind_or_none(spark):
    table = documents(spark, [(1, "a b"), (2, "c d")])
    for rows in ([], [(1, 0)], [(1, 1)]):
        model = fit_toxicity(table, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert {r.score >= 0.5 for r in score_toxicity(table, model).collect()} == {rows == [(1, 1)]}


def test_toxic_rows_go_whatever_their_ids(spark, tmp_path):
    rows = corpus(400, 15)
    labels = spark.createDataFrame([(i, 1 if i % 4 == 0 else 0) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    toxic, clean = " ".join(INSULTS * 3), "abc de fag"
    table = documents(spark, [*rows, (None, toxic), (None, clean), (900, toxic), (900, clean), (901, None)])
    kept = drop_toxic(spark, table, str(tmp_path))
    assert kept.schema == table.schema
    added = [(r.doc_id, r.text) for r in kept.collect() if r.doc_id is None or r.doc_id >= 900]
    assert sorted(added, key=str) == sorted([(None, clean), (900, clean), (901, None)], key=str)


def test_sample_is_filled_and_read_whole(spark, monkeypatch):
    """Long texts leave their places in the sample to others, and every word of the sample is fitted on."""
    monkeypatch.setattr("plume.llm.toxicity.SAMPLE_TOXIC", 5)
    monkeypatch.setattr("plume.llm.toxicity.SAMPLE_CLEAN", 5)
    monkeypatch.setattr("plume.llm.toxicity.SAMPLE_CHARS", 100)
    sizes, chains = [], []
    monkeypatch.setattr("plume.llm.toxicity.fit", lambda texts, toxic: sizes.append((len(texts), sum(toxic))))
    table = documents(spark, [(i, "a" * (200 if i % 4 < 2 else 50)) for i in range(80)])
    fit_toxicity(table, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int"))
    assert sizes == [(10, 5)]

    marginals = Chain.marginals
    monkeypatch.setattr(Chain, "marginals", lambda self, scores, there: chains.append(int(there.sum())) or marginals(self, scores, there))
    rows = corpus(100, 16)
    fit([text for _, text in rows], [i % 4 == 0 for i, _ in rows], steps=1)
    assert chains[0] == sum(len(words(text.encode())) for _, text in rows)
