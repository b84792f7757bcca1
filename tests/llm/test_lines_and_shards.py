"""Line deduplication and sharding against plain Python."""

import re
import zlib
from collections import defaultdict

from kiln.llm import line_dedup, sharding
from tests.llm.conftest import make_docs

BLANK = "[\x20\x09-\x0D]"


def expected_lines(texts):
    def key(line):
        line = re.sub(f"^{BLANK}+|{BLANK}+$", "", line)
        line = re.sub("[A-Z]", lambda m: m[0].lower(), line)
        return line if len(line) >= 20 else None

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, k: k is not None and len(holders[k]) >= 3 and max(holders[k]) != i
    return {
        i: (len((t or "").split("\n")), "\n".join(x for x in (t or "").split("\n") if not gone(i, key(x)))) for i, t in texts
    }


def test_repeated_lines_stay_in_the_last_document_only(odd_docs, odd_texts):
    got = {r.doc_id: (r.n_lines, r.text or "") for r in line_dedup.drop_repeated_lines(odd_docs).collect()}
    assert got == expected_lines(odd_texts)


def test_dropped_lines_and_columns(spark, odd_docs, no_docs):
    out = line_dedup.drop_repeated_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    for r in out.collect():
        assert r.n_lines - r.n_dropped == (len((r.text or "").split("\n")) if r.text or not r.n_dropped else r.n_lines - r.n_dropped)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    line = "a line of more than twenty characters"
    rows = line_dedup.drop_repeated_lines(make_docs(spark, [(None, line), (None, line), (1, line), (2, line)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (0, ""), (1, ""), (2, line)]


def test_runs_are_compacted_by_level(spark):
    runs = line_dedup.LineRuns(runs_per_level=2)
    for batch in range(5):
        rows = [(bytes([k]), 100 - 10 * batch - k % 2) for k in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(rows, "key binary, doc long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    got = {r.key[0]: (r.keeper, r.n_docs) for r in runs.compacted().collect()}
    assert got == {k: (100 - 10 * max(0, k - 2) - k % 2, min(k + 1, 3, 7 - k)) for k in range(7)}


def test_shards_are_contiguous_and_balanced(spark, odd_docs, odd_texts, no_docs):
    for n_shards in (1, 4, 40):
        rows = sorted(sharding.equal_byte_shards(odd_docs, n_shards).collect())
        assert [r.doc_id for r in rows] == [i for i, _ in odd_texts]
        assert [r.shard for r in rows] == sorted(r.shard for r in rows)
        assert all(0 <= r.shard < n_shards for r in rows)
        sizes, slots = defaultdict(int), defaultdict(list)
        for r, (_, text) in zip(rows, odd_texts):
            data = (text or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
            sizes[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert all(s == list(range(len(s))) for s in slots.values())
        target, largest = sum(sizes.values()) / n_shards, max(r.size for r in rows)
        assert all(target - largest <= sizes[s] <= target + largest for s in range(n_shards) if s in sizes)
    assert sharding.equal_byte_shards(no_docs).count() == 0
    again = sharding.equal_byte_shards(make_docs(spark, [(None, "a"), (None, None), (5, "b"), (5, "b")]), 2).collect()
    assert sorted((r.shard, r.slot) for r in again) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_common_lines_and_rows_without_an_id(spark):
    everywhere, often = "This line stands in every document", "This line stands in every third document"
    texts = [(None if i % 3 == 0 else i, f"{everywhere}\nline {i} of its own, which is long\n{often if i % 3 == 1 else i}") for i in range(1, 301)]
    texts += [(None, everywhere)] * 40
    rows = line_dedup.drop_repeated_lines(make_docs(spark, texts).repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (everywhere in r.text) == (r.doc_id == 299)
        assert (often in r.text) == (r.doc_id == 298)
        assert r.n_lines == 1 or "of its own" in r.text
