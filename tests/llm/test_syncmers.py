"""Text fingerprints: which runs are chosen, and what their likeness says."""

import random
import re

from pyspark.sql import functions as F

from kiln.llm import syncmers


def likenesses(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    kept = rows.select("i", syncmers.sketch(F.col("a")).alias("a"), syncmers.sketch(F.col("b")).alias("b"))
    return [r.near for r in kept.select("i", syncmers.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("i").collect()]


def test_runs_match_a_plain_search(spark, odd_texts):
    texts = [t or "" for _, t in odd_texts if len(t or "") < 5000]
    units = [re.findall(r"[^\x20\x09-\x0D]{1,2}", t) for t in texts]
    table = spark.createDataFrame([(i, t, u) for i, (t, u) in enumerate(zip(texts, units))], "i long, t string, u array<string>")
    rows = table.select("i", syncmers.anchors(F.col("t")).alias("got"), F.transform("u", lambda u: F.xxhash64(u)).alias("h")).collect()
    k = syncmers.RUN_UNITS
    for r in rows:
        h = [syncmers.START, *r.h]
        want = [i for i in range(len(h) - k + 1) if min(h[i : i + k]) in (h[i], h[i + k - 1])]
        assert [a % 2**syncmers.PLACE_BITS for a in r.got] == (want or [0])


def test_likeness_of_common_passages(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))
    a, b = prose(2000), prose(2000)
    half = len(a) // 2
    same, changed, swapped, other, empty, null, blank = likenesses(
        spark, [(a, a), (a, a[:half] + b[half:]), (a, a[half:] + " " + a[:half]), (a, b), ("", ""), (None, ""), ("x y", "x  y")])
    assert same == empty == null == blank == 1.0 and other < 0.05
    assert 0.15 < changed < 0.55  # a third of all runs are common
    assert 0.3 < swapped < 0.75  # all runs are common, about half of them in order


def test_short_texts_and_texts_without_blanks_keep_their_likeness(spark):
    rng = random.Random(7)
    letters = lambda n, blanks: "".join(rng.choice("abcdefghijklmnop" + " " * blanks) for _ in range(n))
    texts = [letters(rng.randrange(20, 200), blanks) for blanks in (0, 3) for _ in range(200)]
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    near = likenesses(spark, zip(texts, edited))
    far = likenesses(spark, zip(texts, texts[1:]))
    assert sum(n > f for n, f in zip(near, far)) >= 0.99 * len(near)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = spark.createDataFrame([("größe a b",), ("größe a b",), (None,), ("",), ("x",)], "t string")
    prints = [r.f for r in rows.select(syncmers.fingerprint(syncmers.sketch(F.col("t"))).alias("f")).collect()]
    assert prints[0] == prints[1] != prints[4] and prints[2] == prints[3] != prints[4]
    assert all(len(p) % syncmers.ANCHOR_DIGITS == 0 for p in prints)
