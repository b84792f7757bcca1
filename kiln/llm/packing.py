"""Packing of tokenised documents into windows of fixed length.

Every task packs the documents of its own partition, online and in order, with
the sum-of-squares rule: a document goes into the open window whose new fill
level leaves the smallest sum of squared counts of partially filled windows. The
counts by fill level form one array, so a task holds only its open windows. At
the end of a partition, and whenever too many windows are open, the emptiest are
cut up to fill the others. This leaves one padded window per partition at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.bpe import Vocabulary
from kiln.llm.common import documents

WINDOW_TOKENS = 2048
#: Id that ends every document.
SEPARATOR_ID = 1
#: Sequence ids of one partition start at its index times this number.
PARTITION_STRIDE = 1 << 40
#: Windows that a task keeps open; documents of more than half a window never fit together.
MAX_OPEN_WINDOWS = 4096
#: Pieces that a task gathers before it hands them on.
BATCH_PIECES = 4096

#: A part of one document: its row's id, tokens before it, its ids, tokens of the document.
Piece = tuple[object, int, np.ndarray, int]


class SumOfSquaresPacker:
    """Fills windows of ``capacity`` tokens; finished windows are returned as lists of pieces."""

    def __init__(self, capacity: int, max_open: int = MAX_OPEN_WINDOWS):
        self.capacity, self.max_open, self.n_open = capacity, max_open, 0
        self.counts = np.zeros(capacity + 1, np.int64)  # open windows by fill level
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Cut off whole windows, then place the rest of the document."""
        total, whole = len(ids), len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc_id, start, ids[start : start + self.capacity], total)]
        if whole == total:
            return
        size = total - whole
        level = self._level_for(size)
        window = self.windows[level].pop() if level else []
        window.append((doc_id, whole, ids[whole:].copy(), total))  # a view would keep the whole text's ids
        self.counts[level] -= level > 0
        self.n_open -= level > 0
        if level + size == self.capacity:
            yield window
        else:
            self._keep_open(window, level + size)
        if self.n_open > self.max_open:
            for window in self.finish():
                if (level := sum(len(p[2]) for p in window)) == self.capacity:
                    yield window
                else:
                    self._keep_open(window, level)

    def _keep_open(self, window: list[Piece], level: int) -> None:
        self.counts[level] += 1
        self.n_open += 1
        self.windows[level].append(window)

    def _level_for(self, size: int) -> int:
        """The open level, or 0 for a new window, whose use gives the smallest sum of squares."""
        fits = np.flatnonzero(self.counts[1 : self.capacity - size + 1]) + 1
        if not len(fits):
            return 0
        # (n - 1)^2 - n^2 where the window leaves, (n + 1)^2 - n^2 where it arrives
        change = 2 - 2 * self.counts[fits] + 2 * self.counts[fits + size]
        change[fits + size == self.capacity] -= 1
        best = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest among equals
        return int(fits[best]) if change[best] <= 2 * self.counts[size] + 1 else 0

    def finish(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what the emptiest hold; only the last may have space left."""
        open_windows = [w for level in sorted(self.windows) for w in self.windows[level]]
        self.windows.clear()
        self.counts[:], self.n_open = 0, 0
        first, last = 0, len(open_windows) - 1
        while first <= last:
            window = open_windows[last]
            space = self.capacity - sum(len(p[2]) for p in window)
            while space and first < last:
                doc_id, start, ids, total = open_windows[first].pop()
                window.append((doc_id, start + max(0, len(ids) - space), ids[-space:], total))
                if len(ids) > space:
                    open_windows[first].append((doc_id, start, ids[:-space], total))
                space -= min(space, len(ids))
                first += not open_windows[first]
            yield window
            last -= 1


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = WINDOW_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``id_col``, ``start`` (tokens of the document before the piece),
    ``ids`` (the piece's ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).
    Every document ends with ``separator_id``; a null or empty text is that id
    alone. Rows with null or repeated ids are packed like any other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_field = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window_tokens)
        sequence = TaskContext.get().partitionId() * PARTITION_STRIDE
        rows: list[tuple] = []
        id_type = pa.int64()

        def windows() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1)
                id_type = ids.type
                for i in range(len(texts)):
                    tokens = np.append(vocabulary.encode(texts[i].as_py()), separator_id).astype("<u4")
                    yield from packer.add(ids[i].as_py(), tokens)
            yield from packer.finish()

        def table() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for window in windows():
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= BATCH_PIECES:
                yield table()
                rows.clear()
        if rows:
            yield table()

    schema = f"id {id_field}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of every document with their lengths and checksums instead of ids."""
    return pack_documents(docs, Vocabulary()).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents of a folder into sequences of at most 2048 tokens."""
    return packed_sequences(documents(spark, folder))
