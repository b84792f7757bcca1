"""Collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from kiln.llm import collocations, ngrams
from tests.llm.conftest import SCHEMA, make_docs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_counts(texts):
    """Occurrences of phrases of up to three words, and the number of words."""
    f, n = Counter(), 0
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n += len(words)
            for size in (1, 2, 3):
                f.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return f, n


def expected(rows):
    """``rows``: pairs of language and text."""
    found = []
    rows = [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in {lang for lang, _ in rows}:
        f, n = phrase_counts(text for own, text in rows if own == lang)
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        best = []
        for p, a in chosen.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, b in chosen.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:2000])]
    return sorted(found)


def test_collocations_match_plain_counting(spark, odd_texts):
    rng = random.Random(3)
    words = ["New", "York", "city", "the", "of", "größe", "É", "a", "b", "x\vy"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t ", ". ", ",", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, ""]), text(rng.randrange(1, 60))) for _ in range(300)] + [("en", text(9_000))]
    rows += [("odd", t) for _, t in odd_texts if len(t or "") < 20_000]
    docs = spark.createDataFrame([(i % 9, t, lang, None, 0, "x", "y", "z", "s") for i, (lang, t) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(docs.repartition(3)).collect()) == expected(rows)


def test_full_tables_change_nothing(spark, monkeypatch):
    rng = random.Random(4)
    rows = [("en", " ".join(rng.choice("abcdefghijklmnopqrst") for _ in range(80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, lang, None, 0, "x", "y", "z", "s") for i, (lang, t) in enumerate(rows)], SCHEMA)
    monkeypatch.setattr(collocations, "TABLE_BITS", 64)
    assert sorted(tuple(r) for r in collocations.collocations(docs).collect()) == expected(rows)


def test_windows_and_early_rows_change_nothing(odd_texts, monkeypatch):
    monkeypatch.setattr(ngrams, "WINDOW", 300)
    monkeypatch.setattr(collocations, "HELD", 100)
    monkeypatch.setattr(collocations, "HELD_PHRASES", 100)
    texts = [t or "" for _, t in odd_texts]
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * len(part), "text": part}) for part in (texts[:9], texts[9:])]
    full = np.full(8, 255, np.uint8)
    f, n = phrase_counts(texts)
    counted = Counter()
    for batch in collocations._count_phrases(iter(batches), [full] * 2):
        for row in batch.to_pylist():
            counted[row["phrase"]] += row["n"]
    assert counted == Counter({" ".join(p): a for p, a in f.items()}) + Counter({"": n})
    for size in (2, 3):
        prints = Counter()
        for batch in collocations._count_prints(iter(batches), [full] * (size - 2)):
            for row in batch.to_pylist():
                prints[row["print"]] += row["n"]
        assert sorted(prints.values()) == sorted(a for p, a in f.items() if len(p) == size)


def test_empty_table(spark):
    assert collocations.collocations(make_docs(spark, [])).count() == 0
