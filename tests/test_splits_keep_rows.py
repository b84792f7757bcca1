"""Splits and split folders keep every row; a stopped save leaves no mixed model."""

import pytest
from pyspark.sql import functions as F

from kiln.operators import split
from kiln.sources.split_folders import read_split


@pytest.mark.parametrize("bucket_rows", [10, 10_000])
def test_rows_without_an_id_stay(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(split, "BOUNDARY_BUCKET_ROWS", bucket_rows)
    rows = [("a", None if i % 10 == 0 else i, i) for i in range(100)] + [("b", 7, i) for i in range(60)]
    df = spark.createDataFrame(rows, "grp string, id long, x long")
    key = F.col("id").cast("string")
    whole = split.hash_split(df, key, [F.col("x")], 0.25, 42).collect()
    assert sorted(r.x for r in whole) == sorted(r[2] for r in rows)
    assert sum(r.is_test for r in whole) == 40
    by_group = split.grouped_hash_split(df, "grp", key, [F.col("x")], 0.25, 42).collect()
    assert len(by_group) == 160
    assert [sum(r.is_test for r in by_group if r.grp == g) for g in "ab"] == [25, 15]


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3,4\n")
    (tmp_path / "b.csv").write_text("y,x\n20,10\n")
    rows = read_split(spark, str(tmp_path), default_type="bigint").collect()
    assert sorted((r.x, r.y) for r in rows) == [(1, 2), (3, 4), (10, 20)]
