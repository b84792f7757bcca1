"""Phrases whose words stand together more often than chance would have it.

Counting every sequence of words as text would move many times the corpus. So
sequences are first counted by fingerprint, level by level: a phrase of n words can
only be frequent if both phrases of n - 1 words in it are. What is frequent goes
into a bit table of fixed size, which the next level asks. A table lets some rare
phrases through, never loses a frequent one, and fills up on very large corpora, which
costs time and no results. In a last pass the tables tell at which places of the text
frequent phrases lie. Only these are cut out and counted as text, so that two phrases
with one fingerprint are told apart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm import ngrams
from kiln.llm.common import documents, stored

BLANKS = ngrams.byte_table(" \t")
BREAKS = ngrams.byte_table(".,;:!?\n\v\f\r")
#: Longest phrase, in words, and how often it must occur.
MOST_WORDS = 3
LEAST_COUNT = 10
#: Phrases reported for each language.
TOP = 2_000
#: A phrase goes if a longer candidate around it has this share of its occurrences, in percent.
COVERED = 50
#: Bits of a level's table.
TABLE_BITS = 1 << 27
#: Different fingerprints that a task counts before it hands them on.
HELD = 1_000_000
#: The same for phrases, each of which takes some 200 bytes.
HELD_PHRASES = 200_000
#: Bytes of text that a task looks at together.
PORTION_BYTES = 2_000_000


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in ngrams.portions(batches, PORTION_BYTES):
        languages = batch.column("lang").to_pylist()
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for language in sorted(set(languages)):
            yield language, [t for t, own in zip(texts, languages) if own == language]


def _frequent(words: ngrams.Words, seed: np.uint64, tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: their fingerprints by first word, and which may be frequent.

    The ``tables`` are for 2 words and more; single words always may be. The level
    after the last table has the phrases whose parts may be frequent.
    """
    passed = np.ones(len(words.starts), bool)
    for size in range(1, len(tables) + 3):
        prints = ngrams.mixed(words.sequences(size) ^ seed)
        if size > 1:
            passed = passed[:-1] & passed[1:] & (words.piece[: len(prints)] == words.piece[size - 1 :])
        if 1 < size < len(tables) + 2:
            table = tables[size - 2]
            bit = prints % np.uint64(8 * len(table))
            passed = passed & (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield prints, passed


def _count_prints(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the phrases one word longer than the last table's (at first two words), with their number."""
    size = len(tables) + 2
    held, counts, waiting, n_waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        prints, place = np.unique(np.concatenate([held, *waiting]), return_inverse=True)
        total = np.bincount(place[len(held) :], minlength=len(prints))
        total[place[: len(held)]] += counts
        return prints, total

    def rows() -> Iterator[pa.RecordBatch]:
        for i in range(0, len(held), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(held[part].view(np.int64)), pa.array(counts[part])], names=["print", "n"])

    for language, texts in _by_language(batches):
        for words in ngrams.windows(texts, BLANKS, BREAKS, b"\n", size):
            *_, (prints, passed) = _frequent(words, ngrams.seed(language), tables)
            # sequences that end before the fresh words were counted in the window before
            waiting.append(prints[max(0, words.fresh - size + 1) :][passed[max(0, words.fresh - size + 1) :]])
            n_waiting += len(waiting[-1])
            if n_waiting > HELD:
                held, counts = merged()
                waiting, n_waiting = [], 0
                if len(held) > HELD:
                    yield from rows()
                    held, counts = held[:0], counts[:0]
    held, counts = merged()
    yield from rows()


def _table(counted: DataFrame) -> np.ndarray:
    """Bits of the frequent fingerprints: a number of bytes that does not depend on the corpus."""
    bit = F.pmod(F.col("print"), F.lit(TABLE_BITS)) + 1
    frequent = counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        start = (row["bucket"] - 1) * len(bits)
        table[start : start + len(bits)] = bits[: len(table) - start]
    return table


def _count_phrases(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Phrases that may be frequent, as text, with their number; the empty phrase has the number of all words."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for language, own in counts.items():
            items = iter(own.items())
            while part := list(islice(items, 50_000)):
                phrases, n = zip(*part)
                text = pa.array(phrases, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(n)), text, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    for language, texts in _by_language(batches):
        own = counts.setdefault(language, Counter())
        for words in ngrams.windows(texts, BLANKS, BREAKS, b"\n", len(tables) + 1):
            text = words.text.tobytes()
            own[b""] += len(words.starts) - words.fresh
            levels = islice(_frequent(words, ngrams.seed(language), tables), len(tables) + 1)
            for size, (_, passed) in enumerate(levels, 1):
                first = max(0, words.fresh - size + 1)
                at = first + np.flatnonzero(passed[first:])
                own.update(map(text.__getitem__, map(slice, words.starts[at].tolist(), words.ends[at + size - 1].tolist())))
        if sum(map(len, counts.values())) > HELD_PHRASES:
            yield from rows()
            counts.clear()
    yield from rows()


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """Phrases of up to ``MOST_WORDS`` words that occur ``LEAST_COUNT`` times in a language: ``lang``, ``phrase``, ``n``.

    The empty phrase has the number of all words of its language, however few.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    tables: list[np.ndarray] = []
    for _ in range(MOST_WORDS - 1):
        known = list(tables)
        tables.append(_table(texts.mapInArrow(lambda batches, known=known: _count_prints(batches, known), "print long, n long")))
    counted = texts.mapInArrow(lambda batches: _count_phrases(batches, tables), "lang string, phrase string, n long")
    total = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= LEAST_COUNT) | (F.col("phrase") == ""))


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of each language whose parts attract each other most.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are
    ignored. A phrase of several words is cut in two wherever it can be; with ``a``
    occurrences of the phrase, ``l`` and ``r`` of its parts, the cut scores
    ``a * a / (l * r)`` in millionths, and the weakest cut counts, the first one among
    equals. Phrases that mostly occur inside a longer frequent one are left out. ``n`` is
    the number of words in the language. Texts without phrases add to ``n`` alone; an
    empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    cut = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, F.col("size")).alias("rest"))
    for part, number in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(number)), ["lang", part])
    a, left, right = (F.col(c).cast("decimal(16, 0)") for c in "alr")  # products have up to 38 digits
    cut = cut.withColumn("score", F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7, 0)"), left * right))
    weakest = cut.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _joined(F.col("words"), i, n))))
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the documents of a folder."""
    return collocations(documents(spark, folder))
