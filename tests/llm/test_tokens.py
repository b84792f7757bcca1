"""Encoding against the tokenizers library, and packing that loses no token."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiln.llm import bpe, packing
from tests.llm.conftest import make_docs


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("piece_chars", [bpe.PIECE_CHARS, 1_000])
def test_ids_are_those_of_the_tokenizer(odd_docs, odd_texts, vocabulary, tokenizer, piece_chars):
    encoded = bpe.encode_texts(odd_docs, vocabulary, piece_chars=piece_chars)
    got = {r.doc_id: (r.ids, r.decoded) for r in bpe.decode_ids(encoded, vocabulary).collect()}
    assert len(got) == len(odd_texts)
    for doc_id, text in odd_texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_joins_agree_with_the_unsplit_text(vocabulary):
    rng = random.Random(3)
    parts = ["a", "aa", "the", " the", "  ", "\n", " \n ", "'t", "'", "'ll", "1", "22", "!", "?!", "é", "日本", "🙂", "<|endoftext|>", "|>", "th", "ing"]
    for _ in range(400):
        text = "".join(rng.choice(parts[: rng.randint(2, len(parts))]) for _ in range(rng.randint(2, 400)))
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text), 3)))
        pieces = [vocabulary.encode(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        assert np.array_equal(vocabulary.join_all(pieces), vocabulary.encode(text)), text


def test_packed_pieces_cover_every_token_once(odd_docs, odd_texts, vocabulary, tokenizer):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(odd_docs, vocabulary).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for doc_id, text in odd_texts:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [len(r.ids) // 4 for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    fills = []
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist()
        fills.append(sum(p[1] for p in parts))
    assert max(fills) <= 2048
    assert sum(f < 2048 for f in fills) <= odd_docs.rdd.getNumPartitions()


def test_the_packer_takes_the_level_with_the_smallest_sum_of_squares():
    rng = random.Random(1)
    packer = packing.SumOfSquaresPacker(16)
    for i in range(300):
        size = rng.randint(1, 15)
        sums = {}
        for level in [0, *np.flatnonzero(packer.counts)]:
            if level + size <= 16:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                sums[int(level)] = int((after[1:] ** 2).sum())
        assert sums[packer._level_for(size)] == min(sums.values())
        list(packer.add(i, np.zeros(size)))


def test_few_windows_stay_open_when_no_two_documents_fit_together():
    rng = random.Random(2)
    packer = packing.SumOfSquaresPacker(2048, max_open=50)
    sizes = [rng.randint(1100, 2000) for _ in range(1000)]
    windows = []
    for i, size in enumerate(sizes):
        windows += packer.add(i, np.arange(size))
        assert packer.n_open == packer.counts.sum() == sum(map(len, packer.windows.values())) <= 50
    windows += packer.finish()
    assert [sum(len(p[2]) for p in w) for w in windows[:-1]] == [2048] * (len(windows) - 1)
    parts = defaultdict(list)
    for doc, start, ids, total in (p for w in windows for p in w):
        assert total == sizes[doc] and ids[0] == start
        parts[doc] += ids.tolist()
    assert all(sorted(parts[i]) == list(range(size)) for i, size in enumerate(sizes))


def test_checksums_and_empty_input(spark, no_docs, vocabulary):
    row = packing.packed_sequences(make_docs(spark, [(1, "two words"), (None, None)])).where("doc_id = 1").first()
    assert row.ids_crc32 == zlib.crc32(np.append(vocabulary.encode("two words"), 1).astype("<u4").tobytes())
    assert packing.packed_sequences(no_docs).count() == 0
    assert bpe.encode_texts(no_docs, vocabulary).count() == 0
