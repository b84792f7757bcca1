"""Long passages that several documents share.

Texts are read as word hashes. A sparse suffix array keeps the suffixes that
start at minimisers: of the runs of ``ANCHOR_WORDS`` words within a passage's
shortest length, the one with the smallest hash. Equal passages keep equal
suffixes, so sorting the suffixes by their first words brings passages together.
With each suffix travel the hashes of all shortest passages around it; equal
neighbours among them extend a match to the left and right of the suffix, word by
word, and touching matches join into one passage.

Suffixes that a large share of the documents have would meet in one task. A small
sample of documents shows which these are; their passages are sorted by their own
hashes instead, after equal ones within a task have been settled there. The
sample decides only where rows are compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import WORD_PATTERN, documents
from kiln.llm.runs import whole_runs

#: Words of the shortest passage that is found.
MIN_WORDS = 50
#: Documents sampled for common suffixes, and the share of them that makes a suffix common.
SAMPLE_DOCS = 2_000
COMMON_SHARE = 0.01
#: Words that a task looks at together; their places must fit into the PLACE_BITS low bits of a hash.
CHUNK_WORDS = 1 << 20
PLACE_BITS = 22
BASE = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)

SUFFIX_SCHEMA = "place bigint, doc bigint, first int, last int, hashes binary, other bigint"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Suffixes:
    """Minimiser suffixes of a chunk of documents and the shortest passages around each."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, min_words: int):
        anchor_words = (min_words + 1) // 2
        n, reach = len(words), min_words - anchor_words + 1
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(n + 1, BASE))
            inverse = np.cumprod(np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64))))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(words) * powers[:-1])])
            self.anchors = _mixed((sums[anchor_words:] - sums[:-anchor_words]) * inverse[: n - anchor_words + 1])
            passages = _mixed((sums[min_words:] - sums[:-min_words]) * inverse[: n - min_words + 1])
        # smallest hash within reach, the leftmost among equals: hash in the high bits, place in the low ones
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = (self.anchors & ~low) | np.arange(len(self.anchors), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if reach > width:
            least = np.minimum(least[: -(reach - width)], least[reach - width :])
        doc_of = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.flatnonzero(doc_of[: n - min_words + 1] == doc_of[min_words - 1 :])
        self.first_word = np.cumsum(lengths) - lengths
        self.starts, self.doc_of, self.hashes = starts, doc_of[starts], passages[starts]
        self.suffix = (least[starts] & low).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Document ids, word counts, word hashes and the first word's place, at most ``CHUNK_WORDS`` words at a time.

    A longer document comes in parts that overlap by ``min_words`` - 1 words, so
    each of its shortest passages lies in exactly one part. Only later parts
    start at another place than 0.
    """
    overlap = min_words - 1
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        ends = lists.offsets.to_numpy()
        words = lists.values.to_numpy().view(np.uint64)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_WORDS)) - 1)
            chunk = words[ends[first] : ends[last]]
            if len(chunk) <= CHUNK_WORDS:
                yield ids[first:last], np.diff(ends[first : last + 1]), chunk, 0
            else:
                for at in range(0, len(chunk) - overlap, CHUNK_WORDS - overlap):
                    part = chunk[at : at + CHUNK_WORDS]
                    yield ids[first:last], np.array([len(part)]), part, at
            first = last


def _suffix_rows(common: np.ndarray, min_words: int):
    """A task function that turns word hashes into rows of ``SUFFIX_SCHEMA``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, words, start in _chunks(batches, min_words):
            if len(words) < min_words:
                continue
            found = Suffixes(words, lengths, min_words)
            if not len(found.starts):
                continue
            anchors, docs = found.anchors[found.suffix], ids[found.doc_of]
            first = (start + found.starts - found.first_word[found.doc_of]).astype(np.int32)
            is_common = np.isin(anchors, common)

            rare = np.flatnonzero(~is_common)
            if len(rare):
                new = np.flatnonzero(np.concatenate([[True], (np.diff(found.suffix[rare]) != 0) | (np.diff(found.doc_of[rare]) != 0)]))
                # the passages around one suffix stand side by side unless a common one lies between
                new = np.union1d(new, np.flatnonzero(np.diff(rare) != 1) + 1)
                ends = np.append(new[1:], len(rare))
                hashes = pa.py_buffer((found.hashes[rare] >> np.uint64(32)).astype(np.uint32))
                offsets = pa.py_buffer((4 * np.append(new, len(rare))).astype(np.int32))
                yield _rows(anchors[rare[new]], docs[rare[new]], first[rare[new]], first[rare[ends - 1]],
                            pa.Array.from_buffers(pa.binary(), len(new), [None, offsets, hashes]))

            hot = np.flatnonzero(is_common)
            if len(hot):
                yield from _settled(found.hashes[hot], docs[hot], first[hot])

    return run


def _rows(place, doc, first, last, hashes=None, other=None) -> pa.RecordBatch:
    n = len(place)
    columns = [
        pa.array(place.view(np.int64)), pa.array(doc), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
        pa.nulls(n, pa.binary()) if hashes is None else hashes,
        pa.nulls(n, pa.int64()) if other is None else pa.array(other),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["place", "doc", "first", "last", "hashes", "other"])


def _partners(groups: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare sorted neighbours: the order, where each group of equals starts, and another document of the group.

    The other document is the row's own if the group has no other.
    """
    order = np.argsort(groups, kind="stable")
    sorted_groups, sorted_docs = groups[order], docs[order]
    new = np.flatnonzero(np.concatenate([[True], sorted_groups[1:] != sorted_groups[:-1]]))
    sizes = np.diff(np.append(new, len(order)))
    least = np.repeat(np.minimum.reduceat(sorted_docs, new), sizes)
    most = np.repeat(np.maximum.reduceat(sorted_docs, new), sizes)
    return order, new, np.where(sorted_docs == least, most, least)


def _settled(hashes: np.ndarray, docs: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Common passages: those that documents share in this task are settled, the others go on to meet those of other tasks.

    Of each settled passage, one place in two different documents goes on too,
    so that every other document finds a partner there.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs, first = hashes[order], docs[order], first[order]
    order, new, other = _partners(hashes, docs)
    hashes, docs, first = hashes[order], docs[order], first[order]
    repeated = np.flatnonzero(other != docs)
    yield _rows(_mixed(docs[repeated].view(np.uint64)), docs[repeated], first[repeated], first[repeated], None, other[repeated])
    ends = np.append(new[1:], len(hashes)) - 1
    sent = np.unique(np.concatenate([np.flatnonzero(other == docs), new, ends]))
    own = pa.py_buffer((hashes[sent] >> np.uint64(32)).astype(np.uint32))
    offsets = pa.py_buffer((4 * np.arange(len(sent) + 1)).astype(np.int32))
    yield _rows(hashes[sent], docs[sent], first[sent], first[sent], pa.Array.from_buffers(pa.binary(), len(sent), [None, offsets, own]))


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the passages around equal suffixes; rows of ``doc``, ``first``, ``last``, ``other``."""
    names = ["doc", "first", "last", "other"]
    for table in whole_runs(batches, ["place"]):
        settled = table.filter(table.column("other").is_valid())
        yield from settled.select(names).to_batches()
        table = table.filter(table.column("other").is_null()).combine_chunks()
        places = table.column("place").to_numpy()
        if len(places) < 2:
            continue
        same = places[1:] == places[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        table = table.filter(pa.array(several)).combine_chunks()
        if not len(table):
            continue
        places, docs, first = (table.column(n).to_numpy() for n in ("place", "doc", "first"))
        run = np.cumsum(np.concatenate([[0], places[1:] != places[:-1]])).astype(np.uint64)
        lists = table.column("hashes").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1]
        hashes = np.frombuffer(lists.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint32)
        sizes = np.diff(ends) // 4
        row = np.repeat(np.arange(len(lists)), sizes)
        at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order, _, other = _partners(run[row] << np.uint64(32) | hashes, docs[row])
        found = other != docs[row[order]]
        order, other = order[found], other[found]
        back = np.argsort(order, kind="stable")
        order, other = order[back], other[back]
        if not len(order):
            continue
        # neighbours in one text that are both repeated make one match
        new = np.flatnonzero(np.concatenate([[True], (np.diff(order) != 1) | (np.diff(row[order]) != 0)]))
        ends = np.append(new[1:], len(order)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[row[order[new]]]), pa.array(at[order[new]].astype(np.int32)), pa.array(at[order[ends]].astype(np.int32)),
             pa.array(np.minimum.reduceat(other, new))], names=names)


def _joined(min_words: int):
    """A task function that joins the touching matches of each document into passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["doc"]):
            doc, first, last, other = (table.column(n).to_numpy() for n in ("doc", "first", "last", "other"))
            new_doc = np.concatenate([[True], doc[1:] != doc[:-1]])
            group = np.cumsum(new_doc)
            # running end within a document: the document's number keeps earlier documents below
            ends = np.maximum.accumulate(last.astype(np.int64) + min_words + (group << 40)) - (group << 40)
            new = np.flatnonzero(new_doc | (np.concatenate([[0], ends[:-1]]) < first))
            stop = np.append(new[1:], len(doc)) - 1
            columns = [doc[new], first[new].astype(np.int64), ends[stop] - first[new], np.minimum.reduceat(other, new)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "start_word", "n_words", "other"])

    return run


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every stretch of a text whose passages of ``min_words`` words stand in other documents too.

    Columns: ``id_col``, ``start_word`` (from 0), ``n_words`` and
    ``shared_with``, the id of another document that has part of the stretch.
    Words are what white space separates. Documents without such a passage have
    no row; a passage repeated within one document only does not count, nor do
    rows that repeat an id count as others. Null and short texts have no
    passages. Rows with a null id count as one document, listed under null.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.xxhash64(w))
    hashed = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), words.alias("words"))
    hashed = hashed.where(F.size("words") >= min_words)
    suffixes = hashed.mapInArrow(_suffix_rows(_common_suffixes(docs, hashed, min_words), min_words), SUFFIX_SCHEMA)
    matches = suffixes.repartition("place").sortWithinPartitions("place").mapInArrow(
        _matches, "doc bigint, first int, last int, other bigint"
    )
    passages = matches.repartition("doc").sortWithinPartitions("doc", "first").mapInArrow(
        _joined(min_words), "doc bigint, start_word bigint, n_words bigint, other bigint"
    )
    return passages.select(
        F.nullif("doc", F.lit(NO_ID)).alias(id_col), "start_word", "n_words", F.nullif("other", F.lit(NO_ID)).alias("shared_with")
    )


def _common_suffixes(docs: DataFrame, hashed: DataFrame, min_words: int) -> np.ndarray:
    """Suffixes in at least ``COMMON_SHARE`` of a sample of about ``SAMPLE_DOCS`` documents."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sample = hashed.sample(share, seed=1).mapInArrow(_suffix_rows(np.empty(0, np.uint64), min_words), SUFFIX_SCHEMA)
    common = sample.groupBy("place").agg(F.count_distinct("doc").alias("n")).where(F.col("n") >= max(8, COMMON_SHARE * SAMPLE_DOCS))
    return np.array([r["place"] for r in common.select("place").collect()], np.int64).view(np.uint64)


def passages_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents of a folder share."""
    return shared_passages(documents(spark, folder))
