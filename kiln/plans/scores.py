"""Reports over the predictions that model runs made (``account_scores``).

Each function takes a session and the folder holding the tables and returns
a DataFrame. A run's *scored rows* are its rows with a known label, each
``score_id`` once: the feed delivers some rows twice, and copies share a
``score_id``. De-duplication carries only the columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import safe_div, utc_day
from kiln.operators import metrics
from kiln.sources.tables import load_table

RUN = ["run_id"]
CHAMPION_RUN = 5017


def scored_rows(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    scores = load_table(spark, folder, "account_scores")
    return metrics.dedupe_scored(scores, keep=("run_id", "label", "prediction", "probability", *extra))


def class_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per run and class."""
    return metrics.class_metrics(scored_rows(spark, folder), by=RUN)


def classification_report_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class and summary report rows of every run."""
    return metrics.classification_report(scored_rows(spark, folder), by=RUN)


def confusion_matrix_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and true-class shares for every pair of a run's classes."""
    return metrics.confusion_matrix(scored_rows(spark, folder), by=RUN)


def fit_metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1, log loss and exact ROC AUC per run."""
    return metrics.fit_metrics(scored_rows(spark, folder), by=RUN)


def roc_curve_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """One ROC point per run and distinct probability."""
    return metrics.roc_curve(scored_rows(spark, folder), by=RUN)


def precision_recall_curve_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """One precision-recall point per run and distinct probability."""
    return metrics.precision_recall_curve(scored_rows(spark, folder), by=RUN)


def roc_curve_binned_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """At most 1,000 exact ROC points per run, for plotting."""
    return metrics.roc_curve_binned(scored_rows(spark, folder), by=RUN)


def roc_auc_approx_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """AUC per run from quantile sketches: one aggregation, no ranking of rows."""
    return metrics.roc_auc_approx(scored_rows(spark, folder), by=RUN)


def daily_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and accuracy per run and UTC day of scoring."""
    scored = scored_rows(spark, folder, extra=("scored_at",))
    return metrics.daily_confusion(scored, utc_day(F.col("scored_at")), by=RUN)


def normalized_model_name(name: F.Column) -> F.Column:
    """Model name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def report_by_model_name(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the latest finished version of every registered model.

    Names differing only in case or surrounding spaces are one model; the
    latest version is the highest ``model_version``, ties to the later start.
    """
    runs = load_table(spark, folder, "model_runs").where(F.col("status") == "finished")
    latest = runs.groupBy(normalized_model_name(F.col("model_name")).alias("model_name")).agg(
        F.max_by(
            F.struct("run_id", "model_version", "n_estimators", "learning_rate"),
            F.struct("model_version", "started_at"),
        ).alias("r")
    ).select("model_name", "r.*")
    # One run per model name: the run list is as small as the model registry,
    # and filtering on it keeps other runs' scores out of the de-duplication.
    run_ids = [r["run_id"] for r in latest.select("run_id").collect()]
    scores = load_table(spark, folder, "account_scores").where(F.col("run_id").isin(run_ids))
    scored = metrics.dedupe_scored(scores, keep=("run_id", "label", "prediction"))
    per_run = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)).alias("correct"),
    )
    out = latest.join(per_run, "run_id", "left")
    scored_n = F.coalesce(F.col("scored"), F.lit(0)).cast("bigint")
    return out.select(
        "model_name", "run_id", "model_version", "n_estimators", "learning_rate",
        scored_n.alias("scored"),
        F.when(scored_n > 0, F.col("correct") / scored_n).alias("accuracy"),
    )


def run_comparison(spark: SparkSession, folder: str, champion: int = CHAMPION_RUN) -> DataFrame:
    """Each run against the champion run on the accounts both scored with known labels."""
    scores = load_table(spark, folder, "account_scores")
    keep = ("run_id", "account_id", "label", "prediction")
    # Copies share their run, so each side is filtered before de-duplication.
    champ = metrics.dedupe_scored(scores.where(F.col("run_id") == champion), keep=keep).select(
        "account_id", F.col("label").alias("c_label"), F.col("prediction").alias("c_pred"))
    others = metrics.dedupe_scored(scores.where(F.col("run_id") != champion), keep=keep)
    both = others.join(champ, "account_id")
    c_ok = F.col("c_pred") == F.col("c_label")
    r_ok = F.col("prediction") == F.col("label")
    agg = both.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("common"),
        F.sum(F.when(c_ok, 1).otherwise(0)).alias("_c"),
        F.sum(F.when(r_ok, 1).otherwise(0)).alias("_r"),
        F.sum(F.when(~c_ok & ~r_ok, 1).otherwise(0)).cast("bigint").alias("both_wrong"),
    )
    return agg.select(
        "run_id", F.col("common").cast("bigint").alias("common"),
        safe_div(F.col("_c"), F.col("common")).alias("champion_accuracy"),
        safe_div(F.col("_r"), F.col("common")).alias("run_accuracy"), "both_wrong",
    )
