"""Byte-pair encoding and decoding of whole texts.

Short texts are encoded as they are. A long text is cut into pieces that
separate tasks encode in parallel; neighbouring pieces are then joined as a
tree. At each join a window of tokens around the cut is encoded again and grows
until its first and last tokens agree with what both sides had there. A
byte-pair encoding is determined by its neighbouring token pairs, so from that
point on the joined ids are those of the unsplit text.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import documents

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Texts of more code points are encoded in pieces of this size.
PIECE_CHARS = 32_768
#: Tokens taken from each side of a join at first; longer than any special token.
JOIN_TOKENS = 32
#: Tokens at each end of a window that must agree.
AGREEING_TOKENS = 4
#: Tokens that a task gathers before it hands them on.
BATCH_TOKENS = 4_000_000


@functools.lru_cache(maxsize=2)
def _encoding(rank_lines: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    special = {END_OF_TEXT: len(ranks)}
    tokens = [b""] * len(ranks)
    for token, rank in ranks.items():
        tokens[rank] = token
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return encoding, [*tokens, END_OF_TEXT.encode()]


class Vocabulary:
    """A byte-level BPE vocabulary, read once and sent to the tasks (about 1 MB).

    ``folder`` holds the rank file and defaults to the environment variable
    ``TOKENIZER_DIR``. The special token's string in a text becomes its own id.
    """

    def __init__(self, folder: str | None = None, file_name: str = "byte_bpe_50k.tiktoken"):
        self.rank_lines = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes()

    def encode(self, text: str) -> np.ndarray:
        return _encoding(self.rank_lines)[0].encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return _encoding(self.rank_lines)[0].decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def _starts_character(self, token: int) -> bool:
        return _encoding(self.rank_lines)[1][token][0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring texts' concatenation, from the ids of each."""
        taken = JOIN_TOKENS
        while True:
            a, b = max(0, len(left) - taken), min(len(right), taken)
            while a > 0 and not self._starts_character(left[a]):
                a -= 1
            while b < len(right) and not self._starts_character(right[b]):
                b += 1
            window = self.encode(self.decode(np.concatenate([left[a:], right[:b]])))
            n = AGREEING_TOKENS
            left_agrees = a == 0 or np.array_equal(window[:n], left[a : a + n])
            right_agrees = b == len(right) or np.array_equal(window[-n:], right[max(0, b - n) : b])
            if left_agrees and right_agrees:
                return np.concatenate([left[:a], window, right[b:]])
            taken *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Join pieces in text order, two by two, until one is left."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[len(pieces) - len(pieces) % 2 :]
        return pieces[0]


def id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, flat)


def _encode_column(vocabulary: Vocabulary, text_name: str):
    """A task function that replaces a text column by its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [n for n in batch.schema.names if n != text_name]
            texts, first, ids, held = batch.column(text_name), 0, [], 0
            for i in range(len(texts)):
                ids.append(vocabulary.encode(texts[i].as_py()))
                held += len(ids[-1])
                if held >= BATCH_TOKENS or i + 1 == len(texts):
                    columns = [batch.column(n).slice(first, len(ids)) for n in names]
                    yield pa.RecordBatch.from_arrays([*columns, id_lists(ids)], names=[*names, "ids"])
                    first, ids, held = i + 1, [], 0

    return run


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Token ids of every text: columns ``id_col`` and ``ids`` (array of int).

    One row per input row, repeated rows and null ids included. A null or empty
    text gives no ids. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    short = texts.where(F.length("text") <= piece_chars).mapInArrow(
        _encode_column(vocabulary, "text"), f"id {id_type}, ids array<int>"
    )
    starts = F.expr(f"sequence(0, length(text) - 1, {piece_chars})")
    pieces = (
        texts.where(F.length("text") > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "text", F.explode(starts).alias("start"))
        .select("row", "id", "start", F.expr(f"substring(text, start + 1, {piece_chars})").alias("text"))
        .repartition("row", "start")
        .mapInArrow(_encode_column(vocabulary, "text"), f"row bigint, id {id_type}, start int, ids array<int>")
    )

    def join_pieces(table: pa.Table) -> pa.Table:
        table = table.sort_by("start").combine_chunks()
        lists = table.column("ids").combine_chunks()
        ids = vocabulary.join_all([lists[i].values.to_numpy(zero_copy_only=False) for i in range(len(lists))])
        return pa.table({"id": table.column("id").slice(0, 1), "ids": id_lists([ids])})

    long = pieces.groupBy("row").applyInArrow(join_pieces, f"id {id_type}, ids array<int>")
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the column ``decoded``, the text that each row's ``ids`` stand for.

    Null ids decode to an empty text. The input must not have a column
    ``decoded``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            texts = [
                vocabulary.decode(ids[i].values.to_numpy(zero_copy_only=False)) if ids[i].is_valid else ""
                for i in range(len(ids))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary = Vocabulary()
    decoded = decode_ids(encode_texts(documents(spark, folder), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
