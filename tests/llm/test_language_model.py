"""The n-gram model against plain counting."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import language_model
from tests.llm.conftest import make_docs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, held_out, order):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None] for _, text in rows]
    counts = Counter()
    for (doc_id, _), own in zip(rows, tokens):
        if not held_out(doc_id):
            for level in range(1, order + 1):
                padded = [None] + own if level > 1 else own
                counts.update(tuple(padded[i : i + level]) for i in range(len(padded) - level + 1))
    total = sum(n for s, n in counts.items() if len(s) == 1)
    known = sum(len(s) == 1 for s in counts)
    for (doc_id, _), own in zip(rows, tokens):
        base = score = 0.0
        for i, token in enumerate(own):
            p = (counts[token,] + 1) / (total + known + 1)
            base += math.log10(p)
            before = [None] + own[:i]
            for level in range(2, order + 1):
                if len(before) >= level - 1:
                    context = tuple(before[len(before) - level + 1 :])
                    p = (counts[*context, token] + language_model.WEIGHT * p) / (counts[context] + language_model.WEIGHT)
            score += math.log10(p)
        yield doc_id, held_out(doc_id), len(own), sum(counts[t,] > 0 for t in own), total, base, score


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_plain_counting(spark, odd_texts, order):
    rng = random.Random(order)
    words = ["the", "The", "of", "größe", "a", "b", "x1", "stone"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(30)))) for i in range(5000, 5200)]
    rows += odd_texts + [(None, "the stone"), (None, None), (5001, "again the stone")]
    docs = make_docs(spark, rows).repartition(3)
    found = language_model.score_documents(docs, F.col("doc_id") % 3 == 1, order).collect()
    want = list(expected(rows, lambda i: i is not None and i % 3 == 1, order))
    key = lambda r: (r[0] is None, r[0] or 0, r[2], round(r[5], 4))
    assert len(found) == len(want)
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(want, key=key)):
        assert a[:5] == b[:5]
        assert a[5] == pytest.approx(b[5], rel=1e-9, abs=1e-9)
        assert a[6] == pytest.approx(b[6], rel=1e-3, abs=1e-2)  # stored probabilities are quantised


def test_tables_without_training_texts(spark):
    assert language_model.score_documents(make_docs(spark, []), F.lit(False)).count() == 0
    held = language_model.score_documents(make_docs(spark, [(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in held] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]


def test_elias_fano_and_level():
    rng = np.random.default_rng(1)
    for top in (1, 50, 10**6, 2**34):
        values = np.sort(rng.integers(0, top, 3000))
        assert (language_model.EliasFano(values).at(np.arange(3000)) == values).all()
    keys = np.unique(rng.integers(0, 40, 5000).astype(np.uint64) << np.uint64(language_model.SUCCESSOR_BITS) | rng.integers(0, 500, 5000).astype(np.uint64))
    kept = keys[::2]
    level = language_model.Level(kept, np.full(len(kept), 4), 4096)
    assert (level.codes_of(keys) == np.where(np.isin(keys, kept), 10 * language_model.STEPS + 1, 0)).all()
