import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plume.llm import packed_output
from plume.llm.best_fit_packing import first_packing, local_search, pack_documents
from plume.llm.packed_output import CapacityTree, best_fit_decreasing, pack_token_ids
from plume.llm.tokens import Encoder, read_definition
from tests.llm.helpers import documents, prose

END = 1
TEXTS = [
    None,
    "",
    "  \n\t ",
    "The cat's <|endoftext|> and a<|endoftext|>b, not <|ENDOFTEXT|>!",
    "ÉTÉ été  x y\x1cz\x85 KK ΣΑΣ İi ﬁ 12 345,6 don't WE'LL \0 a\0b \0",
    "日本語 テスト 😀😀 ​",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def reference_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cached", [5, 100_000])
def test_ids_equal_those_of_whole_texts(tokenizer_dir, name, cached):
    file = os.path.join(tokenizer_dir, name)
    encode = Encoder(read_definition(file), cached)
    assert encode.by_word == name.startswith("word")
    texts = [*TEXTS, *(prose(random.Random(i), 300) for i in range(5))]
    for _ in range(2):
        ids, ends = encode(pa.array(["ignored", *texts]).slice(1))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [reference_ids(file, t) for t in texts]


def test_capacity_tree_finds_the_tightest_bin():
    rng, tree, free = random.Random(6), CapacityTree(50), []
    for number in range(400):
        if rng.random() < 0.6:
            free.append((rng.randint(1, 50), number))
            tree.add(*free[-1])
        size = rng.randint(1, 50)
        fitting = [f for f, _ in free if f >= size]
        found = tree.take(size)
        assert (found[1] if found else None) == (min(fitting) if fitting else None)
        if found:
            free.remove((found[1], found[0]))


def test_every_token_is_packed_once(spark, path, monkeypatch):
    monkeypatch.setattr(packed_output, "BUFFERED_TOKENS", 2000)
    rows = [(i, prose(random.Random(i), random.Random(i).choice([1, 5, 40, 400]))) for i in range(60)]
    rows += [(100 + i, t) for i, t in enumerate(TEXTS)] + [(7, rows[7][1])]
    packed = pack_token_ids(documents(spark, rows), path, END, 128).collect()
    pieces = collections.defaultdict(list)
    for r in packed:
        ids, positions = (np.frombuffer(x, "<u2") for x in (r.input_ids, r.position_ids))
        assert len(ids) == len(positions) == 128 and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
        assert (ids[r.n_tokens :] == END).all() and not positions[r.n_tokens :].any()
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces[doc, offset].append(ids[a:b].tolist())
    for doc, text in dict(rows).items():
        want, copies = [*reference_ids(path, text), END], 2 if doc == 7 else 1
        for at in range(0, len(want), 128):
            assert pieces.pop((doc, at)) == [want[at : at + 128]] * copies
    assert not pieces and len({r.sequence_id for r in packed}) == len(packed)
    assert pack_token_ids(documents(spark, []), path, END, 128).count() == 0


def test_best_fit_decreasing_bins_are_valid():
    sizes = np.random.default_rng(7).integers(1, 101, 500)
    bins = best_fit_decreasing(sizes, 100)
    assert sorted(k for b in bins for k in b) == list(range(500))
    assert all(sizes[b].sum() <= 100 for b in bins)


def test_local_search_empties_bins():
    # one move, one-for-one and two-for-one exchanges are each needed to save a bin
    cases = [
        ([6, 3, 1], [[0], [1], [2]], 1),
        ([5, 4, 6, 5], [[0, 1], [2], [3]], 2),
        ([7, 2, 4, 3, 4], [[0, 1], [2, 4], [3]], 2),
        ([5, 2, 2, 5, 1, 5], [[0, 1, 2], [3], [5, 4]], 2),
    ]
    for sizes, bins, want in cases:
        sizes = np.array(sizes)
        found = local_search(sizes, [list(b) for b in bins], 10)
        assert len(found) == want, (sizes, found)
        assert all(sizes[b].sum() <= 10 for b in found)
        assert sorted(k for b in found for k in b) == list(range(len(sizes)))
    rng = np.random.default_rng(8)
    for _ in range(30):
        sizes = rng.integers(1, 60, 120)
        start = first_packing(sizes, 100)
        found = local_search(sizes, [list(b) for b in start], 100)
        assert len(found) <= len(start) and all(sizes[b].sum() <= 100 for b in found)
        assert sorted(k for b in found for k in b) == list(range(120))


def test_exchanges_reach_the_fewest_bins_from_reading_order():
    sizes = np.minimum(np.random.default_rng(9).lognormal(5, 1.2, 5000).astype(int) + 1, 4096)
    start = first_packing(sizes, 4096)
    found = local_search(sizes, start, 4096)
    assert len(found) == -(-sizes.sum() // 4096) < 0.95 * len(start)
    assert sorted(k for b in found for k in b) == list(range(5000))
    # where nothing can be exchanged, the search ends with the bins as they were
    assert len(local_search(np.full(3000, 60), [[k] for k in range(3000)], 100)) == 3000


def test_documents_are_placed_without_gaps(spark, path):
    rows = [(i, prose(random.Random(i), random.Random(i).choice([1, 5, 40, 900]))) for i in range(80)]
    rows += [(100 + i, t) for i, t in enumerate(TEXTS)] + [(3, rows[3][1])]
    found = pack_documents(documents(spark, rows), path, END, 256).collect()
    ids = {doc: [*reference_ids(path, text), END] for doc, text in rows}
    for r in found:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == r.piece * 256 and r.length == len(part)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(r.length for r in found) == sum(len(ids[doc]) for doc, _ in rows)
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= -(-sum(r.length for r in found) // 256) + 1
    assert pack_documents(documents(spark, []), path, END).count() == 0
