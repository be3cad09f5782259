import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plume.llm import token_alignment
from plume.llm.token_alignment import COUNTS, Aligner, align_tokens, rate_links
from tests.llm.helpers import documents, prose


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return Aligner(a.read(), b.read())


def whole(aligner, text):
    """Groups and links of a text that is encoded in one piece and compared token by token."""
    if not text:
        return [], []
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    parts = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if any(b"".join(p) != f" {text}".encode() for p in parts):
        return [], []
    a_end, b_end = [np.cumsum(list(map(len, p))).tolist() for p in parts]
    links = [(x, y) for x, e in zip(a, a_end) for y, f in zip(b, b_end) if e > f - len(aligner.b_bytes[y]) and f > e - len(aligner.a_bytes[x])]
    groups, i, j = [], 0, 0
    for cut in sorted(set(a_end) & set(b_end)):
        to_a, to_b = a_end.index(cut) + 1, b_end.index(cut) + 1
        groups.append(",".join(map(str, a[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
        i, j = to_a, to_b
    return groups, links


def test_pieces_give_what_whole_texts_give(aligner):
    rng = random.Random(3)
    parts = [*"ab  \n\n\t\r.;){}'s12▁é漢🙂\u0085\u00a0\x00\x1c", "the", "<0x0A>", "<s>", "<|endoftext|>", "don't", "\r\n", "  "]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000))]
    *_, written, links = [column.to_pylist() for column in aligner(pa.array(texts))]
    for text, groups, found in zip(texts, written, links, strict=True):
        want, pairs = whole(aligner, text)
        assert groups == ";".join(want)
        assert {(r["a"], r["b"]): r["n"] for r in found} == Counter(pairs)


@pytest.mark.parametrize("common", [1 << 18, 10, 0])
def test_links_are_rated_over_the_corpus(spark, files, aligner, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 30)) for _ in range(40)] + ["same text"] * 20 + [None, "", "▁"]
    table = documents(spark, [(i // 2, t) for i, t in enumerate(texts)]).withColumnRenamed("score", "groups")
    aligned = align_tokens(table, *files)
    assert aligned.columns == [c for c in table.columns if c != "groups"] + [*COUNTS, "groups", "links"]
    count = Counter(link for t in texts for link in whole(aligner, t)[1])
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    want = Counter()
    for i, text in enumerate(texts):
        links = whole(aligner, text)[1]
        want[i // 2, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)] += 1
    rated = rate_links(aligned).select("doc_id", "n_links", "n_best", "count_sum")
    assert Counter(map(tuple, rated.collect())) == want


def test_no_rows_and_one_long_text(spark, files):
    long = documents(spark, [(1, "word " * 100_000)])
    assert rate_links(align_tokens(long.limit(0), *files)).count() == 0
    assert align_tokens(long, *files).select(F.col("n_groups") >= 100_000).first()[0]
