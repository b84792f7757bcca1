"""Score texts by an n-gram model that is learnt from the same corpus.

Documents are packed into blocks of word numbers. A block asks for each of its
different word sequences once and adds how often its training documents have it. All
that concerns one range of sequences meets in one task, which adds up the numbers of
all blocks into a trie of that range and answers every block from it. So the model may
be far larger than any machine's memory, and no task needs more than its range.

A trie level keeps the contexts that occur, pointers to where the successors of each
begin, the successors in ascending order and a quantised probability for each. The
pointers never fall, so they are stored by Elias and Fano's code.
A sequence is looked up among the successors of its own context only, which is why a
few bits tell successors apart.

A word's probability is its share of all training tokens, with one more for every
known word and for an unknown one. A longer context adds what followed it in training:
``(c + WEIGHT * p) / (n + WEIGHT)`` for c occurrences after a context seen n times,
p being the probability by the next shorter context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import ngrams
from kiln.llm.common import documents, stored

BLANKS = ngrams.byte_table(" \t\n\v\f\r")
NO_BREAKS = ngrams.byte_table("")
#: The token after the last word of each text.
END = ngrams.mixed(np.array([ngrams.seed("end of text")]))[0]
#: Longest sequence of tokens that the model knows.
ORDER = 2
#: How many occurrences of a context the shorter context is worth.
WEIGHT = 64.0
#: Bytes of text in a block, but for longer texts.
BLOCK_BYTES = 6_000_000
#: Different sequences that one trie holds on average, counted once for each block that has them.
RANGE_KEYS = 1_000_000
#: Bits of a successor in its context. The first bits of a key deal the successors of one context over 32 ranges.
SUCCESSOR_BITS, DEALT_BITS = 30, 5
#: Steps of a stored probability for each power of two.
STEPS = 1_000

BLOCKS = "block long, ids binary, known_ids binary, held_out binary, lengths binary, words binary, tokens binary, train_tokens long, keys long"
REQUESTS = "range int, level int, block long, keys binary, counts binary"
ANSWERS = "block long, level int, range int, found binary, words long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


class EliasFano:
    """Whole numbers that never fall, in about 2 + log2(greatest / how many) bits each."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        self.low_bits = max(0, int(values[-1] // self.size).bit_length() - 1) if self.size else 0
        low = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, : self.low_bits]
        self.low = np.packbits(low, axis=1, bitorder="little")
        # a one for every number, after as many zeros as its high part counts
        ones = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.size)
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64 if self.size else 0, np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.ones = np.cumsum(np.bitwise_count(self.high).sum(axis=1, dtype=np.int64))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        out = np.empty(len(places), np.int64)
        for i in range(0, len(places), 100_000):
            place = places[i : i + 100_000]
            group = np.searchsorted(self.ones, place, side="right")
            inside = place - np.where(group > 0, self.ones[group - 1], 0)
            bits = np.unpackbits(self.high[group], axis=1, bitorder="little")
            one = (np.cumsum(bits, axis=1, dtype=np.uint8) > inside[:, None]).argmax(axis=1)
            low = np.zeros((len(place), 8), np.uint8)
            low[:, : self.low.shape[1]] = self.low[place]
            out[i : i + 100_000] = ((group * 64 + one - place) << self.low_bits) + low.view("<u8").ravel().astype(np.int64)
        return out


def _search(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each number the first place from ``low`` to before ``high`` with at least that value, or ``high``."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = values[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


class Level:
    """One level of the trie: the sequences of one length in a range of keys, and their probabilities."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, train_tokens: int):
        context = keys >> np.uint64(SUCCESSOR_BITS)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.contexts = context[first]
        self.pointers = EliasFano(np.append(first, len(keys)))
        self.successors = (keys & np.uint64((1 << SUCCESSOR_BITS) - 1)).astype(np.uint32)
        self.codes = np.round(STEPS * np.log2(train_tokens / counts)).astype(np.uint16)

    def codes_of(self, keys: np.ndarray) -> np.ndarray:
        """The stored probabilities of ascending keys as steps below one, plus one; 0 for those that never occurred."""
        asked, which = np.unique(keys >> np.uint64(SUCCESSOR_BITS), return_inverse=True)
        place = np.searchsorted(self.contexts, asked)
        there = np.flatnonzero(place < len(self.contexts))
        there = there[self.contexts[place[there]] == asked[there]]
        start, end = np.zeros((2, len(asked)), np.int64)
        start[there], end[there] = self.pointers.at(place[there]), self.pointers.at(place[there] + 1)
        successor = (keys & np.uint64((1 << SUCCESSOR_BITS) - 1)).astype(np.uint32)
        at = _search(self.successors, start[which], end[which], successor)
        found = np.flatnonzero(at < end[which])
        found = found[self.successors[at[found]] == successor[found]]
        codes = np.zeros(len(keys), np.uint16)
        codes[found] = self.codes[at[found]] + 1
        return codes


class _Block:
    """The tokens of some documents: places in ``words``, the sorted fingerprints of the different ones."""

    def __init__(self, row: dict):
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.words, self.tokens = _unpacked(row["words"], np.uint64), _unpacked(row["tokens"], np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def sequences(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens with at least ``level`` - 1 others before them (the end of a text also begins the next), and their keys."""
        place = np.arange(len(self.tokens)) - np.repeat(self.starts, self.lengths)
        at = np.flatnonzero(place >= level - 2)
        words = self.words[self.tokens]
        context = np.zeros(len(at), np.uint64)
        for back in range(level - 1, 0, -1):
            before = np.where(place[at] >= back, words[at - back], END)
            context = ngrams.mixed(context * np.uint64(ngrams.BASE) + before)
        successor = ngrams.mixed(context ^ words[at] * np.uint64(ngrams.BASE))
        middle = 64 - DEALT_BITS - SUCCESSOR_BITS
        dealt = successor >> np.uint64(64 - DEALT_BITS) << np.uint64(64 - DEALT_BITS)
        return at, dealt | (context >> np.uint64(64 - middle) << np.uint64(SUCCESSOR_BITS)) | (successor & np.uint64((1 << SUCCESSOR_BITS) - 1))


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the tokens of all texts, and how many each text has."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    prints, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for words in ngrams.windows(texts, BLANKS, NO_BREAKS, b"\n", 1):
        prints.append(ngrams.mixed(words.sequences(1)))
        owners.append(np.searchsorted(starts, words.start + words.at, side="right") - 1)
    owner = np.concatenate(owners)
    lengths = np.bincount(owner, minlength=len(texts)) + 1
    tokens = np.full(len(owner) + len(texts), END)
    tokens[np.arange(len(owner)) + owner] = np.concatenate(prints)
    return tokens, lengths


def _to_blocks(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``BLOCKS``."""
    number = TaskContext.get().partitionId() << 32
    for part in ngrams.portions(batches, BLOCK_BYTES):
        ids, held_out = part.column("doc_id"), np.array(part.column("held_out").to_pylist(), bool)
        tokens, lengths = _tokens(part.column("text").cast(pa.binary()).to_pylist())
        words, tokens = np.unique(tokens, return_inverse=True)
        yield _rows(BLOCKS, [(
            number, ids.fill_null(0).to_numpy(zero_copy_only=False).tobytes(), ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
            held_out.tobytes(), lengths.tobytes(), _packed(words), _packed(tokens.astype(np.int32)),
            int(lengths[~held_out].sum()), len(words) + (order - 1) * len(tokens),
        )])
        number += 1


def _ask(batches: Iterator[pa.RecordBatch], order: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``REQUESTS``: the different sequences of each block by range, with their number in training documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            block = _Block(row)
            train = np.repeat(~block.held_out, block.lengths)
            for level in range(1, order + 1):
                if level == 1:
                    keys, which, own = block.words, block.tokens, train
                else:
                    at, keys = block.sequences(level)
                    keys, which = np.unique(keys, return_inverse=True)
                    own = train[at]
                counts = np.bincount(which[own], minlength=len(keys)).astype(np.uint32)
                in_range = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                cuts = np.searchsorted(in_range, np.arange(ranges + 1, dtype=np.uint64))
                rows = [(r, level, row["block"], _packed(keys[a:b]), _packed(counts[a:b])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield _rows(REQUESTS, rows)


def _answer(table: pa.Table, train_tokens: int) -> pa.Table:
    """Rows of ``ANSWERS``: for level 1 the exact numbers of the words, for the others what the trie says."""
    level, number = table.column("level")[0].as_py(), table.column("range")[0].as_py()
    asked = [_unpacked(keys, np.uint64) for keys in table.column("keys").to_pylist()]
    counts = [_unpacked(c, np.uint32) for c in table.column("counts").to_pylist()]
    keys, which = np.unique(np.concatenate([k[c > 0] for k, c in zip(asked, counts)]), return_inverse=True)
    total = np.bincount(which, np.concatenate([c[c > 0] for c in counts]), minlength=len(keys)).astype(np.int64)
    trie = Level(keys, total, train_tokens) if level > 1 else None
    rows, new = [], len(keys) if level == 1 else 0
    for block, own in zip(table.column("block").to_pylist(), asked):
        if trie:
            found = trie.codes_of(own)
        else:
            at = np.searchsorted(keys, own)
            found = np.where(np.append(keys, 0)[at] == own, np.append(total, 0)[at], 0)
        rows.append((block, level, number, _packed(found), new))
        new = 0
    return pa.Table.from_batches([_rows(ANSWERS, rows)])


def _score(batches: Iterator[pa.RecordBatch], order: int, train_tokens: int, known_words: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``SCORES`` from blocks and their answers."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            block = _Block(row)
            found = {level: [] for level in range(1, order + 1)}
            for answer in sorted(row["answers"], key=lambda a: a["range"]):
                found[answer["level"]].append(_unpacked(answer["found"], np.int64 if answer["level"] == 1 else np.uint16))
            seen = np.concatenate(found[1])[block.tokens]
            base = (seen + 1) / (train_tokens + known_words + 1)
            p, before = base, seen.astype(float)
            for level in range(2, order + 1):
                at, keys = block.sequences(level)
                code = np.concatenate(found[level])[np.unique(keys, return_inverse=True)[1]]
                count = np.where(code > 0, train_tokens * np.exp2((1.0 - code) / STEPS), 0.0)
                # a text begins after an end, which is every text's last token
                context = np.where(np.isin(at, block.starts), before[block.lengths[0] - 1], before[at - 1])
                p = p.copy()
                p[at] = (count + WEIGHT * p[at]) / (np.maximum(context, count) + WEIGHT)
                before = np.zeros(len(p))
                before[at] = count
            sums = [np.add.reduceat(v, block.starts) for v in ((seen > 0).astype(np.int64), np.log10(base), np.log10(p))]
            ids = pa.array(np.frombuffer(row["ids"], np.int64), mask=~np.frombuffer(row["known_ids"], bool))
            columns = [ids, pa.array(block.held_out), pa.array(block.lengths), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in SCORES.split(", ")])


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score them all.

    ``docs`` has ``doc_id`` (whole numbers, which may be null or repeated) and ``text``
    (null: empty); other columns are ignored. A document whose ``held_out`` is null is
    learnt from. The tokens of a text are its words, with A to Z lower-cased, and one end.

    Every document gives a row with ``n_tokens``; ``n_known``, those that occur in
    training; ``train_tokens``, the number of all training tokens; ``base_score`` and
    ``score``, the decimal logarithms of the text's probability by single tokens and by
    sequences of up to ``order``. An empty table gives no rows. If all is held out, every
    word is as likely as any other text: both scores are 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(rows.mapInArrow(lambda batches: _to_blocks(batches, order), BLOCKS), "token-blocks")
    sums = blocks.agg(F.sum("train_tokens"), F.sum("keys")).first()
    train_tokens, ranges = sums[0] or 0, (sums[1] or 0) // RANGE_KEYS + 1
    asked = blocks.mapInArrow(lambda batches: _ask(batches, order, ranges), REQUESTS)
    answers = stored(asked.groupBy("range", "level").applyInArrow(lambda table: _answer(table, train_tokens), ANSWERS), "answers")
    known_words = answers.agg(F.sum("words")).first()[0] or 0
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct("level", "range", "found")).alias("answers"))
    scored = blocks.join(by_block, "block").mapInArrow(lambda batches: _score(batches, order, train_tokens, known_words), SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the documents of a folder; the model learns from six sevenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(documents(spark, folder), held_out)
