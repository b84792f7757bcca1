"""Load CSV upload files continuously as they land in a folder.

The landing folder is read as a stream of text files with a fixed schema;
the file source records which files it has taken, so a file is processed
once even if it is listed again. Every micro-batch is a batch of whole new
files: its lines are numbered, parsed and split into typed rows and
quarantined lines exactly as the batch reader does, and both are written
idempotently under the batch number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import uploads
from kiln.streaming.sinks import read_batches, run_available, write_batch

ROW_SCHEMA = ", ".join(["folder string", "file_name string", "line_no bigint"]
                       + [f"{n} {t}" for n, t in uploads.TYPED_COLUMNS])
ERROR_SCHEMA = "folder string, file_name string, line_no bigint, reason string, line string"


def ingest_upload_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> None:
    """Process every file now in ``landing`` that no earlier run has taken."""
    reader = spark.readStream.schema("value string").option("lineSep", "\n").option(
        "recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.text(landing).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select("path", "block", F.monotonically_increasing_id().alias("ord"), "value")
        parsed = uploads.parse_lines(uploads.number_lines(raw, landing)).persist()
        write_batch(uploads.typed_rows(parsed), f"{out}/rows", batch_id)
        write_batch(uploads.line_errors(parsed), f"{out}/quarantine", batch_id)
        parsed.unpersist()

    query = (feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
             .trigger(availableNow=True).start())
    run_available(query)


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows", ROW_SCHEMA).drop("batch")


def ingested_errors(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", ERROR_SCHEMA).drop("batch")
