"""How far the values of many columns have moved from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import checkpoint_root

#: A share below this counts as this, so that an empty bin adds a finite amount.
LEAST_SHARE = 0.0001
#: Accuracy of the approximate quantiles that say where to look for exact ranks.
ACCURACY = 10_000


def bin_ends(df: DataFrame, columns: list[str], bins: int) -> dict[str, list[float]]:
    """For each column the values at ranks ``ceil(k * n / bins)``, k from 1 to ``bins`` - 1, among its n values in ascending order.

    One pass finds approximate quantiles closely around each rank, a second counts
    what lies below and groups the few values in between, so nothing sorts a column. If
    a rank lies outside after all, the search is repeated further out. Nulls don't
    count, and a column without values has no ends.
    """
    numbers = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    names = numbers.columns
    found: dict[tuple[int, int], float] = {}
    margin, sizes = 2 / ACCURACY, None
    while sizes is None or len(found) < (bins - 1) * sum(n > 0 for n in sizes):
        levels = [min(1.0, max(0.0, k / bins + side * margin)) for k in range(1, bins) for side in (-1, 1)]
        first = numbers.agg(*[F.count(x).alias(f"n_{x}") for x in names], *[F.percentile_approx(x, levels, ACCURACY).alias(x) for x in names]).first()
        sizes = [first[f"n_{x}"] for x in names]
        brackets = [(i, k, first[x][2 * k - 2], first[x][2 * k - 1]) for i, x in enumerate(names) if sizes[i] for k in range(1, bins)]
        if not brackets:
            break
        below = numbers.agg(*[F.count_if(F.col(names[i]) < low).alias(f"{i}_{k}") for i, k, low, _ in brackets]).first()
        inside = F.array_compact(F.array(*[
            F.when(F.col(names[i]).between(low, high), F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"), F.col(names[i]).alias("value")))
            for i, k, low, high in brackets]))
        counts = numbers.select(F.inline(inside)).groupBy("i", "k", "value").count()
        ranks = df.sparkSession.createDataFrame(
            [(i, k, -(-k * sizes[i] // bins) - below[f"{i}_{k}"]) for i, k, *_ in brackets], "i int, k int, rank bigint")
        running = counts.join(F.broadcast(ranks), ["i", "k"]).withColumn("upto", F.expr("sum(count) OVER (PARTITION BY i, k ORDER BY value)"))
        hits = running.where("rank > 0 AND upto >= rank").groupBy("i", "k").agg(F.min("value").alias("value")).collect()
        found |= {(r["i"], r["k"]): r["value"] for r in hits}
        margin *= 10
    return {c: [found[i, k] for k in range(1, bins) if (i, k) in found] for i, c in enumerate(columns)}


def _bin_counts(df: DataFrame, by: list[str], cuts: dict[str, list[float]]) -> DataFrame:
    """Rows by feature and bin: the number of cuts below the value, or -1 for nulls."""
    bins = [
        F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNull(), -1).otherwise(sum((F.col(c) > cut).cast("int") for cut in own) + F.lit(0)).alias("bin"))
        for c, own in cuts.items()
    ]
    return df.select(*by, F.inline(F.array(*bins))).groupBy(*by, "feature", "bin").agg(F.count("*").alias("rows"))


def stability(baseline: DataFrame, current: DataFrame, columns: list[str], by: list[str], bins: int = 10) -> DataFrame:
    """Population stability index of each column for each group ``by`` of ``current``.

    A column's bins end at the distinct baseline values at ranks ``ceil(k * n / bins)``;
    nulls have their own. The index adds ``(a - b) * ln(a / b)`` over all bins for the
    shares ``a`` of the group and ``b`` of the baseline. Returns ``by``, ``feature``,
    ``rows``, ``nulls`` and ``psi``; nothing for an empty ``current``, and null as index
    for an empty baseline.
    """
    spark = baseline.sparkSession
    checkpoint_root(spark)
    cuts = {c: sorted(set(ends)) for c, ends in bin_ends(baseline, columns, bins).items()}
    every = spark.createDataFrame([(c, b) for c in columns for b in range(-1, len(cuts[c]) + 1)], "feature string, bin int")
    before = _bin_counts(baseline, [], cuts).withColumnRenamed("rows", "before")
    before = every.join(before, ["feature", "bin"], "left").withColumn("all_before", F.expr("sum(before) OVER (PARTITION BY feature)"))
    now = _bin_counts(current, by, cuts).checkpoint()  # a few rows for each group and column
    groups = now.groupBy(*by, "feature").agg(F.sum("rows").alias("all"), F.sum(F.when(F.col("bin") == -1, F.col("rows")).otherwise(0)).alias("nulls"))
    both = groups.join(before, "feature").join(now, [*by, "feature", "bin"], "left")
    a = F.greatest(F.coalesce("rows", F.lit(0)) / F.col("all"), F.lit(LEAST_SHARE))
    b = F.when(F.col("all_before") > 0, F.greatest(F.coalesce("before", F.lit(0)) / F.col("all_before"), F.lit(LEAST_SHARE)))
    psi = F.sum((a - b) * F.log(a / b))
    return both.groupBy(*by, "feature").agg(F.first("all").alias("rows"), F.first("nulls").alias("nulls"), psi.alias("psi"))
