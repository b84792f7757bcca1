import hashlib
import math

from pyspark.sql import functions as F

from kiln.operators import split


def test_grouped_split_matches_brute_force(spark, monkeypatch):
    # made-up groups, one of a single row and one without a name
    rows = [("a", i) for i in range(1, 301)] + [("b", i) for i in range(1, 8)] + [("c", i) for i in range(5, 30)] + [("d", 1), (None, 4), (None, 5)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    monkeypatch.setattr(split, "GROUP_PREFIX", 1)  # several rows share each prefix
    out = split.grouped_hash_split(df, "g", F.col("id").cast("string"), [F.col("id")], 0.25, 42)
    got = {(r["g"], r["id"]) for r in out.where("is_test").collect()}
    want = set()
    for g in (*"abcd", None):
        ids = sorted((i for gg, i in rows if gg == g), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        want |= {(g, i) for i in ids[: math.ceil(0.25 * len(ids))]}
    assert got == want
    assert out.count() == len(rows)
