"""Stored train and test splits: folders of CSV files with one header line each.

A split folder is written by Spark as part files plus ``_SUCCESS``; every CSV
file in the folder is read back (names starting with '_' or '.' are skipped),
each with its own header line. Columns are matched by header name, so a
folder whose columns come in another order reads the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_split(df: DataFrame, path: str, id_col: str | None = None,
                names: dict[str, str] | None = None) -> None:
    """Write ``df`` (without ``id_col``) as CSV files with a header; replaces the folder.

    ``names`` renames columns on the way out (for example back to the names
    of the original upload). Nulls are written as empty fields.
    """
    out = df.drop(id_col) if id_col else df
    if names:
        out = out.select(*[F.col(c).alias(names.get(c, c)) for c in out.columns])
    out.write.mode("overwrite").option("header", True).csv(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The folder's CSV files, by their header line."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("ord"), "value",
        F.col("_metadata.file_block_start").alias("block"))
    firsts = lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "ord").alias("header"))
    found: dict[str, list[str]] = {}
    for row in firsts.orderBy("file").collect():
        found.setdefault(row["header"], []).append(row["file"])
    return found


def read_split(spark: SparkSession, path: str, types: dict[str, str] | None = None,
               default_type: str | None = None) -> DataFrame:
    """Every data line of every CSV file in ``path``, typed by column name.

    Columns named in ``types`` are cast to that type, others to
    ``default_type`` (or left as text). A non-empty value that does not
    convert fails the read. Files may list their columns in any order.
    """
    reader = spark.read.option("header", True)
    by_header = _files_by_header(spark, path)
    if len(by_header) > 1:
        raw = reduce(DataFrame.unionByName, [reader.csv(files) for files in by_header.values()])
    else:
        raw = reader.csv(path)
    cols = []
    for c in raw.columns:
        dtype = (types or {}).get(c, default_type)
        if dtype is None:
            cols.append(F.col(c))
            continue
        typed = F.col(c).try_cast(dtype)
        cols.append(F.when(F.col(c).isNotNull() & typed.isNull(),
                           F.raise_error(F.concat(F.lit(f"column {c!r} holds a value that is not {dtype}: "),
                                                  F.col(c)))).otherwise(typed).alias(c))
    return raw.select(*cols)


def folder_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job finished in ``path`` (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def describe_split_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row: data lines over all files, CSV files, and the header line."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("ord"), "value")
    firsts = lines.where(F.col("block") == 0).groupBy("file").agg(F.min_by("value", "ord").alias("header"))
    total = lines.groupBy(F.lit(1).alias("_k")).agg(F.count(F.lit(1)).alias("lines"))
    summary = firsts.groupBy(F.lit(1).alias("_k")).agg(F.count(F.lit(1)).alias("files"),
                                                       F.min("header").alias("header"),
                                                       F.count_distinct("header").alias("headers"))
    return total.join(summary, "_k").select(
        (F.col("lines") - F.col("files")).cast("bigint").alias("rows"), F.col("files").cast("bigint").alias("files"),
        F.when(F.col("headers") == 1, F.col("header")).alias("header"))
