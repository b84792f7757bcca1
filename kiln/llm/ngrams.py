"""Fingerprints of word sequences, by polynomials over the bytes of many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a longer word makes a longer window.
WINDOW = 1 << 20
#: Odd, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes with A to Z lower-cased.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, from 0 to ``size`` - 1."""
    return tuple(np.cumprod(np.array([1] + [b] * (size - 1), np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def seed(name: str) -> np.uint64:
    """A number that keeps the fingerprints of one group of texts apart from those of others."""
    return np.frombuffer(hashlib.sha256(name.encode()).digest()[:8], np.uint64)[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_table(codes: str | bytes | list[int]) -> np.ndarray:
    """Which of the 256 bytes are among ``codes``."""
    table = np.zeros(256, bool)
    table[list(codes.encode() if isinstance(codes, str) else codes)] = True
    return table


def portions(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, cut so that a portion has about ``most_bytes`` of ``text``, or one longer text."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in pairwise(cuts):
            if end > start:
                yield batch.slice(start, end - start)


class Words:
    """The words of a window of text, with single blanks between them.

    ``piece`` numbers the stretches of text between two breaks. Words before
    ``fresh`` were the last ones of the window before. ``start`` is the place of the
    window in all texts, ``at`` that of each word in the window.
    """

    def __init__(self, data: np.ndarray, blanks: np.ndarray, breaks: np.ndarray, start: int, fresh: int):
        self.start = start
        apart = (blanks | breaks)[data]
        after_word = np.concatenate([[False], ~apart[:-1]])
        kept = ~apart | after_word  # of several separators the first
        self.text = np.where(apart, np.uint8(32), data)[kept]
        apart = apart[kept]
        starts = ~apart & np.concatenate([[True], apart[:-1]])
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(apart) if len(apart) and apart[-1] else np.append(np.flatnonzero(apart), len(apart))
        self.ends = self.ends[: len(self.starts)]
        self.at = np.flatnonzero(kept)[self.starts]
        self.piece = np.cumsum(breaks[data])[self.at] if len(self.at) else self.at
        self.fresh = int(np.searchsorted(self.at, fresh))
        power, self._inverse = _powers(max(WINDOW + 4096, 1 << len(self.text).bit_length()))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.text * power[: len(self.text)])])

    def sequences(self, size: int) -> np.ndarray:
        """The polynomial of every ``size`` words that follow each other, by first word."""
        n = max(0, len(self.starts) - size + 1)
        starts, ends = self.starts[:n], self.ends[size - 1 :]
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


def windows(texts: list[bytes], blanks: np.ndarray, breaks: np.ndarray, between: bytes, most_words: int) -> Iterator[Words]:
    """The lower-cased words of all ``texts``, in windows that overlap by ``most_words`` - 1 words.

    ``between`` separates the texts and must be a byte among ``blanks`` or ``breaks``.
    """
    data = LOWER[np.frombuffer(between.join([*texts, b""]), np.uint8)]
    gaps = np.flatnonzero((blanks | breaks)[data])
    start = fresh = 0
    while fresh < len(data):
        i = np.searchsorted(gaps, fresh + WINDOW)
        end = int(gaps[i]) + 1 if i < len(gaps) else len(data)
        words = Words(data[start:end], blanks, breaks, start, fresh - start)
        yield words
        back = most_words - 1
        if not back or not len(words.at):
            start = end
        elif len(words.at) >= back:
            start += int(words.at[-back])
        fresh = end
