"""Near-duplicate documents by SimHash distance.

Each document gets a 64-bit SimHash of its word shingles. Two fingerprints that
differ in at most ``d`` bits differ in at most ``d`` of their eight bytes, so at
least ``8 - d`` bytes agree position by position. An inverted index over
positional bytes finds the pairs: its keys join that minimum number of bytes, once
for every choice of their positions, so posting lists stay short in large tables.
Within a posting list the shared positional bytes of a pair are counted, pairs
below the guaranteed minimum are dropped and the rest verified by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import documents, stored, unused_name
from kiln.llm.graph import connected_components
from kiln.llm.runs import whole_runs

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Posting lists up to this length are compared pair by pair, side by side with others.
SHORT_LIST = 16
#: Comparisons made at once within a longer posting list.
COMPARED_PAIRS = 1 << 20


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, in order; of all words if there are fewer."""
    parts = text.lower().split()  # bytes: lowers A-Z and splits at ASCII blanks only
    if not parts:
        return np.empty(0, np.uint64)
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
    return np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of ``lengths`` hashes, the bits set in more than half of them."""
    bits = np.zeros(len(lengths), np.uint64)
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return bits
    # sums of one bit of every byte fit into the bytes of a word for 255 hashes at most
    starts = (np.cumsum(lengths) - lengths)[filled]
    blocks = (lengths[filled] + 254) // 255
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    block_starts = np.repeat(starts, blocks) + 255 * within
    half = lengths[filled, None] // 2
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, block_starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        over = np.add.reduceat(sums, first_block, axis=0) > half
        for byte in range(8):
            bits[filled] |= over[:, byte].astype(np.uint64) << np.uint64(8 * byte + bit)
    return bits


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Every set of ``matches`` byte positions: one list of the index for each."""
    return list(combinations(range(8), matches))


def first_lists(matches: int) -> np.ndarray:
    """For each set of agreeing bytes, as bits, the first list in which such a pair meets."""
    number = {positions: i for i, positions in enumerate(index_positions(matches))}
    agreeing = [tuple(i for i in range(8) if bits >> i & 1) for bits in range(256)]
    return np.array([number.get(positions[:matches], -1) for positions in agreeing])


def _agreeing_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    different = left ^ right
    return sum((((different >> np.uint64(8 * i)) & np.uint64(255)) == 0).astype(np.int64) << i for i in range(8))


def _near(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Count the bytes that agree, then verify the pairs that have enough of them."""
    different = left ^ right
    shared = sum(((different >> np.uint64(8 * i)) & np.uint64(255)) == 0 for i in range(8))
    near = shared >= 8 - distance
    near[near] = np.bitwise_count(different[near]) <= distance
    return near


def _forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is near within one long posting list; each fingerprint is reached once."""
    rest = prints
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            n = max(1, COMPARED_PAIRS // len(rest))
            block, frontier = frontier[:n], frontier[n:]
            near = _near(block[:, None], rest[None, :], distance)
            hit = near.any(axis=0)
            yield rest[hit], block[near.argmax(axis=0)[hit]]
            frontier, rest = np.concatenate([frontier, rest[hit]]), rest[~hit]


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Every pair within the distance is connected by links, though not every pair
    gets one of its own. ``distance`` is 0 to 6.
    """
    if not 0 <= distance <= 6:
        raise ValueError("the index needs two agreeing bytes, so the distance must be 0 to 6")
    masks = [sum(255 << 8 * i for i in positions) for positions in index_positions(8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    first = first_lists(8 - distance)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    postings = prints.select("fingerprint", F.posexplode(keys).alias("list", "bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["list", "bytes"]):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            lists, keys = table.column("list").to_numpy(), table.column("bytes").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (lists[1:] != lists[:-1]) | (keys[1:] != keys[:-1])]))
            sizes = np.diff(np.append(starts, len(prints)))
            found = []
            run_end = np.repeat(starts + sizes, sizes)
            short = np.repeat(sizes <= SHORT_LIST, sizes)
            rows = np.arange(len(prints))
            for lag in range(1, SHORT_LIST):
                left = np.flatnonzero(short & (rows + lag < run_end))
                if not len(left):
                    break
                left = left[_near(prints[left], prints[left + lag], distance)]
                # a pair that meets in several lists is linked in the first of them
                left = left[first[_agreeing_bytes(prints[left], prints[left + lag])] == lists[left]]
                found.append((prints[left], prints[left + lag]))
            for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
                found.extend(_forest(prints[start : start + size], distance))
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return postings.repartition("list", "bytes").sortWithinPartitions("list", "bytes").mapInArrow(run, "a bigint, b bigint")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (signed 64 bits) of every row."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths, done, held = [], [], [], 0
            for i, text in enumerate(batch.column(1)):
                hashes.append(shingle_hashes(text.as_buffer().to_pybytes(), shingle_words))
                lengths.append(len(hashes[-1]))
                held += lengths[-1]
                if held >= 1 << 20 or i + 1 == batch.num_rows:
                    done.append(majority_bits(np.concatenate(hashes), np.array(lengths)))
                    hashes, lengths, held = [], [], 0
            prints = np.concatenate([np.empty(0, np.uint64), *done]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["id", "fingerprint"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint and group of every row: ``id_col``, ``fingerprint`` (long), ``component_id``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    a group is all that links connect, named by its smallest id. Texts of fewer
    words than a shingle are hashed whole; null and empty texts have fingerprint
    zero and link like any other. Repeated rows each get a row, null ids too.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    groups = connected_components(fingerprint_links(classes, distance))
    rooted = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with only the smallest id of every near-duplicate group.

    Rows that repeat an id stay or go together; rows with a null id stay, for
    nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, id_col, **settings)
    others = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(others, id_col, "left_anti").select(docs.columns)


def near_duplicates_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of a folder."""
    return near_duplicate_groups(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
