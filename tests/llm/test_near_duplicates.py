"""SimHash groups and shared passages against plain Python."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from kiln.llm import passages, simhash
from kiln.llm.graph import connected_components
from tests.llm.conftest import make_docs


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def test_fingerprints_and_groups(odd_docs, odd_texts):
    prints = {i: expected_fingerprint(t) for i, t in odd_texts}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    want = {i: (prints[i], r) for i, r in roots(prints, links).items()}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert got == want
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r for _, r in want.values()}


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(50)}
    for seed in list(values)[:5]:  # dense groups around a few values, and chains away from them
        at = seed
        for _ in range(120):
            values.add(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
            at ^= sum(1 << b for b in rng.sample(range(64), 4))
            values.add(at)
    signed = [int(v) for v in np.array(list(values), np.uint64).view(np.int64)]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = [(r.a, r.b) for r in links.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in found)
    want = roots(signed, near)
    assert roots(signed, found) == want
    components = {r.node: r.root for r in connected_components(links).collect()}
    assert components == {n: r for n, r in want.items() if n != r} | {r: r for r in ()}


def test_every_set_of_agreeing_bytes_covers_a_key():
    from itertools import combinations

    for matches in range(2, 9):
        keys = simhash.index_positions(matches)
        assert all(any(set(k) <= set(m) for k in keys) for m in combinations(range(8), matches))


def expected_passages(texts, n):
    words = {i: (t or "").encode().split() for i, t in texts}
    holders = defaultdict(set)
    for i, w in words.items():
        for at in range(len(w) - n + 1):
            holders[tuple(w[at : at + n])].add(i)
    found = set()
    for i, w in words.items():
        covered = [False] * (len(w) + 1)
        for at in range(len(w) - n + 1):
            if len(holders[tuple(w[at : at + n])]) > 1:
                covered[at : at + n] = [True] * n
        start = None
        for at, c in enumerate(covered):
            if c and start is None:
                start = at
            elif not c and start is not None:
                found.add((i, start, at - start))
                start = None
    return found


def test_shared_passages(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (49, 50, 51, 75, 200)]
    texts = odd_texts[:9] + [(1000 + i, f"{prose(i % 30)} {shared[i % 5]} {prose(i % 17)} {shared[i % 3]}") for i in range(60)]
    want = expected_passages(texts, 50)
    docs = make_docs(spark, texts).repartition(5)
    for common_share in (0.01, 0.0):  # with the second, all suffixes seen often count as common
        monkeypatch.setattr(passages, "COMMON_SHARE", common_share)
        rows = passages.shared_passages(docs).collect()
        assert {(r.doc_id, r.start_word, r.n_words) for r in rows} == want
        assert len(rows) == len(want) and all(r.shared_with != r.doc_id for r in rows)
    assert passages.shared_passages(no_docs).count() == 0


def shared_starts(chunks, common):
    """(id, place) of every shared passage of 50 words; ``chunks`` hold (id, word hashes) pairs."""
    batches = []
    for chunk in chunks:
        ends = np.cumsum([0] + [len(w) for _, w in chunk]).astype(np.int32)
        words = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([w for _, w in chunk]).view(np.int64)))
        batches.append(pa.RecordBatch.from_arrays([pa.array([i for i, _ in chunk]), words], names=["doc", "words"]))
    rows = pa.Table.from_batches(passages._suffix_rows(common, 50)(iter(batches))).sort_by("place").combine_chunks()
    found = pa.Table.from_batches(passages._matches(iter(rows.to_batches()))).to_pylist()
    return {(r["doc"], at) for r in found for at in range(r["first"], r["last"] + 1)}


def test_common_passages_are_found_at_every_place():
    rng = np.random.default_rng(7)
    prose = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    passage = prose(60)
    twice = (1, np.concatenate([prose(100), passage, prose(30), passage]))
    once, again = (2, np.concatenate([passage, prose(20)])), (1, np.concatenate([prose(5), passage]))
    common = passages.Suffixes(passage, np.array([60]), 50).anchors
    places = lambda *starts: {(i, at + k) for i, at in starts for k in range(11)}
    for anchors in (common, common[:0]):
        assert shared_starts([[twice], [once]], anchors) == places((1, 100), (1, 190), (2, 0))
        assert shared_starts([[twice, once], [again]], anchors) == places((1, 100), (1, 190), (2, 0), (1, 5))


def test_passages_far_into_a_long_text_are_found():
    rng = np.random.default_rng(8)
    long = rng.integers(0, 1 << 63, 4_400_000).astype(np.uint64)
    step = passages.CHUNK_WORDS - 49
    starts = [step - 30, 4 * step - 5, 4_300_000]  # the first two lie across the edges of parts
    others = [(2 + k, long[at : at + 60]) for k, at in enumerate(starts)]
    want = {(1, at + k) for at in starts for k in range(11)} | {(i, k) for i, _ in others for k in range(11)}
    assert shared_starts([[(1, long)], others], np.empty(0, np.uint64)) == want
