"""Score accounts awaiting a decision as they arrive (``new_accounts`` as a stream).

Rows repeating an account are identical copies, including ``received_at``,
so the stream is de-duplicated on (account_id, received_at) under a
watermark on ``received_at``. Each micro-batch splits into scores and a
quarantine of rows with null features, both written idempotently per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.operators.mllib_gbt import GbtModel
from kiln.plans import account_jobs, jobs
from kiln.session import scratch_path
from kiln.sources.tables import load_table, table_feed
from kiln.streaming.sinks import read_batches, run_available, write_batch

DUPLICATE_HORIZON = "6 days"


def score_stream(spark: SparkSession, feed: DataFrame, model: GbtModel, out: str, checkpoint: str, remember_all: bool = False) -> None:
    """Score what is in ``feed`` and was not taken by an earlier run with the same checkpoint.

    Copies are dropped if they arrive within ``DUPLICATE_HORIZON``. With ``remember_all`` every
    account that was ever seen is remembered instead: copies may arrive at any time, no row
    counts as late, and the state holds one id for each account.
    """
    if remember_all:
        deduped = feed.dropDuplicates(["account_id"])
    else:
        deduped = feed.withWatermark("received_at", DUPLICATE_HORIZON).dropDuplicates(["account_id", "received_at"])
    features = model.features
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in features]))
    marked = deduped.withColumn("null_columns", nulls)

    def handle(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_batch(df.where(F.size("null_columns") > 0).select("account_id", "null_columns"),
                    f"{out}/quarantine", batch_id)
        scored = model.predict(df.where(F.size("null_columns") == 0), ["account_id"])
        write_batch(scored, f"{out}/scores", batch_id)
        df.unpersist()

    query = (marked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    run_available(query)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/scores", "account_id bigint, probability double, prediction bigint").drop(
        "batch")


def read_status(spark: SparkSession, out: str) -> DataFrame:
    """One row for each account: scored, or quarantined with the names of its null features."""
    scored = read_scores(spark, out).select(
        "account_id", F.lit("scored").alias("status"), F.lit(None).cast("string").alias("null_features"), "probability", "prediction")
    held = read_batches(spark, f"{out}/quarantine", "account_id bigint, null_columns array<string>").select(
        "account_id", F.lit("quarantined").alias("status"), F.array_join("null_columns", ",").alias("null_features"),
        F.lit(None).cast("double").alias("probability"), F.lit(None).cast("bigint").alias("prediction"))
    return scored.unionByName(held)


def score_landing_files(spark: SparkSession, landing: str, schema: StructType, model: GbtModel, out: str, checkpoint: str) -> DataFrame:
    """Score the Parquet files that landed since the last run, one after another; the status of all accounts so far."""
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    score_stream(spark, feed, model, out, checkpoint, remember_all=True)
    return read_status(spark, out)


def stream_score_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the distinct new accounts, computed as a stream; the final table."""
    schema = load_table(spark, folder, "new_accounts").schema
    feed = table_feed(spark, folder, "new_accounts.parquet", schema)
    base = scratch_path(spark, "new-account-stream")
    account_jobs.train_accounts(spark, folder, f"{base}/model")
    model = jobs.load_saved_model(spark, f"{base}/model")
    score_stream(spark, feed, model, f"{base}/out", f"{base}/checkpoint")
    return read_scores(spark, f"{base}/out")
