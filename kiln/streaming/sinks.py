"""Exactly-once table writes from ``foreachBatch``.

Each micro-batch writes into its own ``batch=<id>`` partition with
overwrite, so a batch replayed after a restart replaces what it wrote
before instead of adding it twice; the streaming checkpoint records which
batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written by :func:`write_batch`, with their ``batch`` number."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """For update-mode outputs: the row of each key from its latest batch."""
    value_cols = [c for c in df.columns if c not in keys and c != order]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_v"))
    return latest.select(*keys, "_v.*")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface any error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
