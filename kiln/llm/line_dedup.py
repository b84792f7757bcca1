"""Removal of lines that many documents repeat.

Lines are compared by a 128-bit hash. What has been seen lies in sorted runs
of hashes, one table per run, arranged in levels. Documents arrive in batches,
the largest ids first. Each batch is merged against the runs: hashes that no run
holds are new, and the batch's document becomes their keeper; the others only
add to the document count. The batch's rows then form a run of their own, and
when a level has enough runs they are compacted into one run of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import documents, stored, unused_name

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
#: Batches in which the documents are added.
BATCHES = 4
#: Runs of one level that are compacted into one of the next.
RUNS_PER_LEVEL = 2
#: White space removed at both ends of a line.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: A line in more than one of this many rows of lines is common; there are at most as many common lines.
COMMON_LINES = 1_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a UTF-8 line without outer blanks and in lower case (A to Z only); None if it is too short."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """Levelled runs of ``key``, ``keeper`` (null if an older run has it), ``n_docs`` and ``n_rows``."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``key`` and ``doc``, whose documents are all smaller than those before."""
        counted = batch.groupBy("key").agg(
            F.max("doc").alias("keeper"), F.count_distinct("doc").alias("n_docs"), F.count("doc").alias("n_rows")
        )
        if runs := self._all():
            counted = stored(counted, "line-batch")
            known = reduce(DataFrame.union, [r.where("keeper is not null").select("key") for r in runs])
            new = counted.join(known, "key", "left_anti")
            repeated = counted.join(known, "key", "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            counted = new.unionByName(repeated)
        self._store(counted, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("key").sortWithinPartitions("key"), "line-run"))
        if len(self.levels[level]) == self.runs_per_level:
            merged, self.levels[level] = self._merged(self.levels[level]), []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(
            F.max("keeper").alias("keeper"), F.sum("n_docs").alias("n_docs"), F.sum("n_rows").alias("n_rows")
        )

    def compacted(self) -> DataFrame:
        """All runs as one: every key with its keeper and its numbers of documents and rows."""
        return self._merged(self._all())


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc``, ``copy`` and ``key`` of every distinct line of every row that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(2)):
                found = {line_key(line, min_chars) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None}
                keys.extend(found)
                rows.extend([row] * len(found))
            doc, copy = (batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([doc, copy, pa.array(keys, pa.binary())], names=["doc", "copy", "key"])

    return docs.select("doc", "copy", "text").mapInArrow(run, "doc bigint, copy bigint, key binary")


def repeated_lines(keys: DataFrame, min_docs: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``key``, ``keeper`` and ``n_rows`` of the lines that at least ``min_docs`` documents hold."""
    shares = [i / batches for i in range(1, batches)]
    edges = sorted(set(keys.approxQuantile("doc", shares, 0.05)), reverse=True) if shares else []
    bounds = [None, *map(int, edges), None]
    runs = LineRuns()
    for above, below in zip(bounds[1:], bounds):
        batch = keys if above is None else keys.where(F.col("doc") >= above)
        runs.add(batch if below is None else batch.where(F.col("doc") < below))
    return runs.compacted().where(F.col("n_docs") >= min_docs).select("key", "keeper", "n_rows")


def _lines_to_drop(keys: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose line another document keeps.

    The common lines, whose number is bounded, are looked up where their rows lie;
    only the rows of other lines move to meet ``repeated``.
    """
    common = F.col("n_rows") > keys.count() / COMMON_LINES
    few, many = F.broadcast(repeated.where(common)), repeated.where(~common)
    found = keys.join(few, "key").unionByName(keys.join(few, "key", "left_anti").join(many, "key"))
    return found.where("doc != keeper").select("doc", "copy", "key")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_LINE_CHARS,
    min_docs: int = MIN_DOCUMENTS,
    lines_col: str = "n_lines",
    dropped_col: str = "n_dropped",
) -> DataFrame:
    """``docs`` without lines that another document keeps, with two counts added.

    A line's key ignores outer blanks and the case of A to Z. Keys of at least
    ``min_chars`` code points that at least ``min_docs`` documents hold stay only
    in the largest id that has them. ``lines_col`` counts a row's lines before
    and ``dropped_col`` those removed. A null text counts as one empty line and
    stays null. Null ids count as one document, smaller than all others, and so
    do rows that repeat an id. Other columns pass unchanged; columns called like
    the counts are replaced.
    """
    docs = docs.drop(lines_col, dropped_col)
    doc = unused_name(docs.columns, "doc")
    copy = unused_name([*docs.columns, doc], "copy")
    drop = unused_name([*docs.columns, doc, copy], "drop_keys")
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    # rows that share an id, null above all, have a list of lines to drop for each different text
    texts = F.xxhash64(text_col)
    keyed = docs.select(ids.alias("doc"), texts.alias("copy"), F.coalesce(text_col, F.lit("")).alias("text"))
    keys = stored(_line_keys(keyed, min_chars), "line-keys")
    gone = _lines_to_drop(keys, stored(repeated_lines(keys, min_docs), "repeated-lines"))
    drops = stored(gone.groupBy("doc", "copy").agg(F.collect_set("key").alias("keys")), "line-drops")
    row = [doc, copy]
    joined = docs.withColumns({doc: ids, copy: texts}).join(drops.toDF(*row, drop), row, "left").drop(*row)
    position = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, drop_keys = batch.column(position), batch.column(len(batch.schema) - 1)
            kept, n_lines, n_dropped = [], [], []
            for i in range(len(texts)):
                text = texts[i].as_buffer()
                lines = text.to_pybytes().split(b"\n") if text else [b""]
                dropped = 0
                if drop_keys[i].is_valid:
                    gone = set(drop_keys[i].as_py())
                    left = [line for line in lines if line_key(line, min_chars) not in gone]
                    dropped = len(lines) - len(left)
                    text = b"\n".join(left)
                kept.append(text)
                n_lines.append(len(lines))
                n_dropped.append(dropped)
            columns = batch.columns[:-1]
            columns[position] = pa.array([k if k is None else bytes(k) for k in kept], pa.binary()).cast(pa.string())
            columns += [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], lines_col, dropped_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(run, f"{fields}, `{lines_col}` bigint, `{dropped_col}` bigint")


def dedup_lines_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines from the documents of a folder; counts and a digest of what stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
