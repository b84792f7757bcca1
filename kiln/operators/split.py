"""Train/test splits: exact and repeatable by a seeded hash, or per-row Bernoulli.

The exact split orders rows by ``md5('<seed>:' || key)`` and puts the first
``ceil(test_size * n)`` rows on the test side. Ranking every row in one
global sort would funnel the table through one task, so the cut-off is found
from per-prefix counts of the hash instead: count rows per hex prefix, walk
the (small, bounded) count table on the driver to find the prefix bucket that
holds the cut, refine that bucket with a longer prefix until it is small, and
rank only the rows of that last bucket. Every other row is decided by
comparing its prefix with the cut-off bucket, without any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.columns import md5_order_key

# The last bucket, which is ranked in a single window, holds at most this many
# rows; prefixes are lengthened until it does.
BOUNDARY_BUCKET_ROWS = 50_000
# At most 16**PREFIX_STEP prefix counts are collected per refinement pass.
PREFIX_STEP = 4
# Hexadecimal digits by which the rows of each group are counted: a million numbers for a group at most.
GROUP_PREFIX = 5
# Copies of one repeated row are generated in chunks of this size, so that a
# hot row repeated millions of times is spread over many tasks.
COPY_CHUNK = 200_000


def test_row_count(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` in double precision, with checks of both."""
    if not (0.0 < float(test_size) < 1.0):
        raise ValueError(f"test_size must be strictly between 0 and 1, got {test_size}")
    if n <= 0:
        raise ValueError("cannot split an empty table")
    n_test = math.ceil(float(test_size) * n)
    if n - n_test <= 0:
        raise ValueError(f"the training side would be empty ({n} rows, test_size {test_size})")
    return n_test


def _find_boundary(hashed: DataFrame, n: int, n_test: int) -> tuple[str, int]:
    """Prefix of the bucket holding rank ``n_test`` and the rank inside it."""
    prefix, rank, size = "", n_test, n
    while size > BOUNDARY_BUCKET_ROWS and len(prefix) < 32:
        width = min(32, len(prefix) + PREFIX_STEP)
        scope = hashed if not prefix else hashed.where(F.col("_h").startswith(prefix))
        counts = (
            scope.groupBy(F.substring("_h", 1, width).alias("p"))
            .count()
            .orderBy("p")
            .collect()
        )
        seen = 0
        for row in counts:
            if seen + row["count"] >= rank:
                prefix, rank, size = row["p"], rank - seen, row["count"]
                break
            seen += row["count"]
    return prefix, rank


def hash_split(df: DataFrame, key_text: Column, tiebreak: list[Column], test_size: float, seed: int,
               flag: str = "is_test") -> DataFrame:
    """Add ``flag``: true for the ``ceil(test_size * n)`` rows first in hash order.

    ``key_text`` is the text hashed after ``'<seed>:'``; ``tiebreak`` orders
    rows with equal hashes. The result depends only on the rows, not on their
    order or partitioning.
    """
    n = df.count()
    n_test = test_row_count(n, test_size)
    hashed = df.withColumn("_h", md5_order_key(key_text, seed))
    prefix, rank = _find_boundary(hashed, n, n_test)
    width = len(prefix)
    bucket = F.substring("_h", 1, width)
    rest = hashed.where(bucket != F.lit(prefix)).withColumn(flag, bucket < F.lit(prefix))
    w = Window.partitionBy(bucket).orderBy(F.col("_h"), *tiebreak)
    edge = (
        hashed.where(bucket == F.lit(prefix))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn(flag, F.col("_rn") <= F.lit(rank))
        .drop("_rn")
    )
    return rest.unionByName(edge).drop("_h")


def grouped_hash_split(df: DataFrame, group_col: str, key_text: Column, tiebreak: list[Column],
                       test_size: float, seed: int, flag: str = "is_test") -> DataFrame:
    """:func:`hash_split` applied to every group on its own, all groups in the same passes.

    A group's test side has ``ceil(test_size * n)`` of its n rows, so a single row is
    a test row. Rows are counted by group and hash prefix; running totals of these
    counts give the prefix at which each group's cut lies. Only the rows with that
    prefix, about one in ``16 ** GROUP_PREFIX``, are ranked. Null groups are one group.
    ``df`` is read three times, so it should be a stored table.
    """
    if not (0.0 < float(test_size) < 1.0):
        raise ValueError(f"test_size must be strictly between 0 and 1, got {test_size}")
    hashed = df.withColumn("_h", md5_order_key(key_text, seed)).withColumn("_p", F.substring("_h", 1, GROUP_PREFIX))
    counts = hashed.groupBy(F.col(group_col).alias("_g"), "_p").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("_g").orderBy("_p"))
    n_test = F.ceil(F.lit(float(test_size)) * F.sum("_n").over(Window.partitionBy("_g")).cast("double"))
    running = counts.select("_g", "_p", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"), n_test.alias("_test"))
    cuts = running.where("_before < _test AND _test <= _upto").select("_g", F.col("_p").alias("_cut"), (F.col("_test") - F.col("_before")).alias("_rank"))
    dealt = hashed.join(cuts, F.col(group_col).eqNullSafe(F.col("_g")))
    sure = dealt.where("_p != _cut").withColumn(flag, F.col("_p") < F.col("_cut"))
    order = Window.partitionBy("_g", "_p").orderBy("_h", *tiebreak)
    edge = dealt.where("_p = _cut").withColumn(flag, F.row_number().over(order) <= F.col("_rank"))
    return sure.unionByName(edge).select(*df.columns, flag)


def train_test_split(df: DataFrame, test_size: float = 0.25, seed: int = 42, id_col: str | None = None,
                     flag: str = "is_test") -> DataFrame:
    """Exact, repeatable, unstratified split; adds a boolean ``flag`` column.

    With ``id_col`` rows are ordered by the MD5 of ``'<seed>:' || id`` and then
    by the id. Without it, see :func:`split_without_id`.
    """
    if id_col is None:
        return split_without_id(df, test_size, seed, flag)
    if id_col not in df.columns:
        raise ValueError(f"id column {id_col!r} does not exist")
    return hash_split(df, F.col(id_col).cast("string"), [F.col(id_col)], test_size, seed, flag)


def row_text(df: DataFrame) -> Column:
    """Values of a row in table order joined by '|': integers in decimal,
    floating-point numbers with two decimals (negative zero as 0.00)."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.format_string("%.2f", F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")))
        else:
            c = c.cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws("|", *parts)


def number_copies(df: DataFrame, copy_col: str = "_copy") -> DataFrame:
    """Number identical rows 1, 2, ... in ``copy_col``, keeping every copy.

    Identical rows are counted by one aggregation (combined map-side), then
    re-expanded; rows repeated more than ``COPY_CHUNK`` times are expanded in
    chunks spread over tasks instead of in the one task that holds the count.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    small = counted.where(F.col("_n") <= COPY_CHUNK).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias(copy_col)
    )
    hot = (
        counted.where(F.col("_n") > COPY_CHUNK)
        .select(*cols, "_n", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                  F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("bigint"))).alias("_chunk"))
        .repartition("_chunk", *cols)
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.col("_chunk") * COPY_CHUNK + 1,
                    F.least(F.col("_n"), (F.col("_chunk") + 1) * COPY_CHUNK),
                )
            ).alias(copy_col),
        )
    )
    return small.unionByName(hot)


def split_without_id(df: DataFrame, test_size: float = 0.25, seed: int = 42, flag: str = "is_test",
                     copy_col: str = "copy") -> DataFrame:
    """Exact split when no id column is named; every copy of a repeated row is kept.

    A row's key is its text (:func:`row_text`) followed by ``':' || k``,
    where ``k`` numbers the copies of identical rows. Adds ``copy_col``.
    """
    text = row_text(df)
    numbered = number_copies(df.withColumn("_text", text), copy_col)
    key = F.concat(F.col("_text"), F.lit(":"), F.col(copy_col).cast("string"))
    out = hash_split(numbered, key, [F.col("_text"), F.col(copy_col)], test_size, seed, flag)
    return out.drop("_text")


def bernoulli_split(df: DataFrame, test_size: float = 0.25, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """Each row goes to the test side independently with chance ``test_size``.

    Uses Spark's seeded per-partition generator, as ``randomSplit`` does: the
    same input read the same way gives the same sides, and the test share is
    only approximately ``test_size``.
    """
    if not (0.0 < float(test_size) < 1.0):
        raise ValueError(f"test_size must be strictly between 0 and 1, got {test_size}")
    return df.withColumn(flag, F.rand(seed) < F.lit(float(test_size)))
