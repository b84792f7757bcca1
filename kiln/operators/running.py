"""Running totals within groups, without sorting a whole group in one task.

Curves, AUC and exact split search all need, for each distinct value in a
group, the sum of some columns over the group's values at or below it. A
window ``partitionBy(group).orderBy(value)`` would send a whole group to one
task, and one group may hold a large share of all rows. Instead values are
cut into buckets (approximate quantiles of the group's values, or a bucket
column the caller already has), bucket totals are summed in a small table
whose window covers at most ``buckets`` rows per group, and each bucket is
then ranked on its own with the bucket's offset added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def quantile_buckets(df: DataFrame, by: Sequence[str], order: str, buckets: int = DEFAULT_BUCKETS,
                     bucket_col: str = "_bucket") -> DataFrame:
    """Add ``bucket_col``: the number of the group's approximate quantiles below ``order``.

    Equal values always share a bucket. The quantile table has at most
    ``buckets - 1`` values per group.
    """
    by = list(by)
    if not by:
        return quantile_buckets(df.withColumn("_all", F.lit(0)), ["_all"], order, buckets, bucket_col).drop("_all")
    levels = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*by).agg(F.percentile_approx(order, levels, 10_000).alias("_edges"))
    joined = df.join(edges, by)
    return joined.withColumn(
        bucket_col, F.size(F.filter(F.col("_edges"), lambda e: e < F.col(order)))
    ).drop("_edges")


def running_totals(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                   bucket_col: str | None = None, buckets: int = DEFAULT_BUCKETS,
                   with_next: bool = False) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over the group's rows with ``order`` at or
    below this row's) and ``tot_<c>`` (the group's total) for each ``c``.

    ``df`` must hold one row per group and ``order`` value. With
    ``with_next``, also adds ``next_<order>``: the group's next larger value,
    or null for the largest. ``bucket_col`` names an existing bucket column
    that is non-decreasing in ``order`` within each group; without it,
    approximate quantile buckets are computed.
    """
    by = list(by)
    cols = list(cols)
    if not by:
        out = running_totals(df.withColumn("_all", F.lit(0)), ["_all"], order, cols, bucket_col, buckets, with_next)
        return out.drop("_all")
    if bucket_col is None:
        df = quantile_buckets(df, by, order, buckets)
        bucket_col = "_bucket"
        drop_bucket = True
    else:
        drop_bucket = False
    aggs = [F.sum(c).alias(c) for c in cols]
    if with_next:
        aggs.append(F.min(order).alias("_bmin"))
    per_bucket = df.groupBy(*by, bucket_col).agg(*aggs)
    wb = Window.partitionBy(*by).orderBy(bucket_col)
    wall = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by,
        bucket_col,
        *[F.coalesce(F.sum(c).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_off_{c}")
          for c in cols],
        *[F.sum(c).over(wall).alias(f"tot_{c}") for c in cols],
        *([F.lead("_bmin").over(wb).alias("_next_bucket_min")] if with_next else []),
    )
    joined = df.join(offsets, by + [bucket_col])
    wr = Window.partitionBy(*by, bucket_col).orderBy(order)
    extra = [
        (F.col(f"_off_{c}") + F.sum(c).over(wr.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias(
            f"cum_{c}"
        )
        for c in cols
    ]
    if with_next:
        extra.append(F.coalesce(F.lead(order).over(wr), F.col("_next_bucket_min")).alias(f"next_{order}"))
    out = joined.select(*df.columns, *[f"tot_{c}" for c in cols], *extra)
    return out.drop(bucket_col) if drop_bucket else out
