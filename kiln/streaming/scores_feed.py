"""Streaming jobs over the score feed (``account_scores`` arriving as files).

1. :func:`ingest_scores` lands the feed as a table with one row per
   ``score_id``. Copies of a delivery are identical, including
   ``received_at`` (when the row first arrived), so de-duplication keys on
   (score_id, received_at) with a watermark on ``received_at``: state stays
   bounded, and a copy that comes after its state expired is older than the
   watermark and dropped too. Rows whose ``scored_at`` is days old are kept;
   they simply count on their own day downstream.
2. :func:`daily_confusion_stream` and :func:`run_report_stream` read the
   landed table as a stream and keep small aggregates current in update or
   complete mode; the reports are computed from those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import utc_day
from kiln.operators import metrics
from kiln.session import scratch_path
from kiln.sources.tables import table_feed
from kiln.streaming.sinks import latest_per_key, read_batches, run_available, write_batch

SCORE_SCHEMA = ("score_id bigint, run_id bigint, account_id bigint, label bigint, prediction bigint, "
                "probability double, scored_at timestamp, received_at timestamp")
# Copies of a delivery are expected within this span of received_at.
DUPLICATE_HORIZON = "11 days"
# Scores are counted on their scored_at day for this long after that day.
LATE_HORIZON = "11 days"


def score_feed(spark: SparkSession, folder: str, pattern: str = "account_scores.parquet",
               files_per_batch: int | None = None) -> DataFrame:
    return table_feed(spark, folder, pattern, SCORE_SCHEMA, files_per_batch)


def ingest_scores(spark: SparkSession, feed: DataFrame, table: str, checkpoint: str) -> None:
    """Append each new score_id of the feed to the parquet table at ``table``."""
    deduped = feed.withWatermark("received_at", DUPLICATE_HORIZON).dropDuplicates(["score_id", "received_at"])
    query = (deduped.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    run_available(query)


def landed_scores(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(table)


def daily_confusion_stream(spark: SparkSession, table: str, out: str, checkpoint: str) -> None:
    """Keep per-run daily confusion counts of the landed scores up to date."""
    scored = spark.readStream.schema(SCORE_SCHEMA).parquet(table).where(F.col("label").isNotNull())
    lab, pred = F.col("label"), F.col("prediction")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = scored.withWatermark("scored_at", LATE_HORIZON).groupBy(
        "run_id", utc_day(F.col("scored_at")).alias("day")).agg(
        n((lab == 0) & (pred == 0)).alias("tn"), n((lab == 0) & (pred == 1)).alias("fp"),
        n((lab == 1) & (pred == 0)).alias("fn"), n((lab == 1) & (pred == 1)).alias("tp"))
    query = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)).trigger(availableNow=True).start())
    run_available(query)


def read_daily_confusion(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, "run_id bigint, day date, tn bigint, fp bigint, fn bigint, tp bigint")
    latest = latest_per_key(rows, ["run_id", "day"])
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return latest.withColumn("accuracy", F.coalesce(F.try_divide((F.col("tn") + F.col("tp")).cast("double"), total),
                                                    F.lit(0.0)))


def run_report_stream(spark: SparkSession, table: str, out: str, checkpoint: str) -> None:
    """Keep every run's confusion counts, and the report built from them, current."""
    scored = spark.readStream.schema(SCORE_SCHEMA).parquet(table).where(F.col("label").isNotNull())
    counts = scored.groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))

    def publish(df: DataFrame, batch_id: int) -> None:
        # The report reads its counts several times, but a batch may update the stream's state only once.
        path = scratch_path(spark, "run-counts")
        df.write.parquet(path)
        report = metrics.classification_report(spark.read.schema(df.schema).parquet(path), by=["run_id"], weight="n")
        report.write.mode("overwrite").parquet(out)

    query = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    run_available(query)


def _stage(spark: SparkSession, name: str) -> dict:
    base = scratch_path(spark, name)
    return {k: f"{base}/{k}" for k in ("table", "ingest_ckpt", "out", "out_ckpt")}


def stream_ingest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score feed landed once per score_id; the final table."""
    p = _stage(spark, "score-feed")
    ingest_scores(spark, score_feed(spark, folder), p["table"], p["ingest_ckpt"])
    return landed_scores(spark, p["table"])


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run daily confusion counts kept current from the score feed."""
    p = _stage(spark, "daily-confusion")
    ingest_scores(spark, score_feed(spark, folder), p["table"], p["ingest_ckpt"])
    daily_confusion_stream(spark, p["table"], p["out"], p["out_ckpt"])
    return read_daily_confusion(spark, p["out"])


def stream_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's classification report kept current from the score feed."""
    p = _stage(spark, "run-report")
    ingest_scores(spark, score_feed(spark, folder), p["table"], p["ingest_ckpt"])
    run_report_stream(spark, p["table"], p["out"], p["out_ckpt"])
    return spark.read.parquet(p["out"])
