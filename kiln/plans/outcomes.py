"""Known outcomes of scored accounts: fill them in late, and compare groups of holders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import safe_div
from kiln.plans.accounts import accounts
from kiln.plans.scores import scored_rows
from kiln.session import scratch_path
from kiln.sources import versions
from kiln.sources.tables import ID_COL, LABEL_COL, load_table

HOLDER_ATTRIBUTES = ["sex", "education", "marriage"]


def with_outcomes(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Give scores without a label their account's ``outcome``; ``was_open`` marks them.

    Only these scores are joined. ``outcomes`` has ``account_id`` and ``outcome``;
    copies of an account don't multiply scores, and a score without a known account keeps
    its null. A label that is there stays.
    """
    known = outcomes.select("account_id", "outcome").dropDuplicates(["account_id"])
    filled = scores.where(F.col("label").isNull()).join(known, "account_id", "left").withColumn("label", F.col("outcome"))
    there = scores.where(F.col("label").isNotNull())
    return there.withColumn("was_open", F.lit(False)).unionByName(filled.select(*scores.columns, F.lit(True).alias("was_open")))


def backfill(scores: DataFrame, outcomes: DataFrame, root: str) -> DataFrame:
    """Fill outcomes into the scores stored below ``root``, and report each run's accuracy before and after.

    ``scores`` starts the table, each ``score_id`` once; if there is one already, it is used
    instead. The filled table is a new version, put in use when it is complete, so that
    readers never see a part and a stopped job can run again. If nothing was filled, the
    stored table stays as it is.
    """
    spark, schema = scores.sparkSession, scores.schema
    current = versions.version_in_use(spark, root)
    rows = completed_scores(spark, root, schema) if current else scores.dropDuplicates(["score_id"])
    merged = with_outcomes(rows, outcomes).persist(StorageLevel.MEMORY_AND_DISK)
    right, was_known, known = F.col("label") == F.col("prediction"), ~F.col("was_open"), F.col("label").isNotNull()

    def n(condition: Column) -> Column:
        return F.count_if(condition)

    def share(condition: Column) -> Column:
        return F.try_divide(n(condition & right).cast("double"), n(condition).cast("double"))

    report = merged.groupBy("run_id").agg(
        F.count("*").alias("scores"), n(F.col("was_open") & known).alias("filled"), n(~known).alias("unknown"),
        share(was_known).alias("accuracy_before"), share(known).alias("accuracy_after"))
    runs = report.collect()  # one row for each run
    if not current or any(r["filled"] for r in runs):
        number = (current or 0) + 1
        merged.select(*schema.names).write.mode("overwrite").parquet(versions.version_path(root, number))
        versions.put_in_use(spark, root, number)
    merged.unpersist()
    return spark.createDataFrame(runs, report.schema)


def completed_scores(spark: SparkSession, root: str, schema) -> DataFrame:
    """The score table in use below ``root``."""
    return spark.read.schema(schema).parquet(versions.version_path(root, versions.version_in_use(spark, root)))


def quality_by_group(scored: DataFrame, holders: DataFrame, attributes: list[str]) -> DataFrame:
    """Quality of each run's predictions for every value of each attribute of the holders.

    Scores are first counted by run, attributes, label and prediction; the grouping sets
    then only see these counts. Copies of a holder don't multiply scores; scores without a holder have code null.
    """
    once = holders.select("account_id", *attributes).dropDuplicates(["account_id"])
    counts = scored.join(once, "account_id", "left").groupBy("run_id", *attributes, "label", "prediction").agg(F.count("*").alias("n"))
    label, prediction = F.col("label") == 1, F.col("prediction") == 1

    def n(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    by = [F.col("run_id"), *map(F.col, attributes)]
    grouped = counts.groupingSets([[F.col("run_id"), F.col(a)] for a in attributes], *by).agg(
        *[F.grouping(a).alias(f"without_{a}") for a in attributes],
        F.sum("n").alias("rows"), n(label).alias("positives"), n(prediction).alias("predicted_positives"),
        n(F.col("label") == F.col("prediction")).alias("correct"), n(label & prediction).alias("hits"), n(~label & prediction).alias("alarms"))
    attribute, code = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    for a in attributes:
        own = F.col(f"without_{a}") == 0
        attribute, code = F.when(own, F.lit(a)).otherwise(attribute), F.when(own, F.col(a)).otherwise(code)
    rows, positives = F.col("rows"), F.col("positives")
    return grouped.select(
        "run_id", attribute.alias("attribute"), code.alias("code"), "rows", "positives", "predicted_positives",
        safe_div(F.col("correct"), rows).alias("accuracy"), safe_div(F.col("hits"), positives).alias("recall"),
        safe_div(F.col("alarms"), rows - positives).alias("fpr"))


def backfill_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the stored scores with the labelled accounts' outcomes; each run's accuracy before and after."""
    outcomes = accounts(spark, folder).select(F.col(ID_COL).alias("account_id"), F.col(LABEL_COL).alias("outcome"))
    return backfill(load_table(spark, folder, "account_scores"), outcomes, scratch_path(spark, "completed-scores"))


def quality_by_holder_group(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every run for each sex, education and marital status of the holders."""
    scored = scored_rows(spark, folder, extra=("account_id",))
    return quality_by_group(scored, accounts(spark, folder), HOLDER_ATTRIBUTES)
