"""Folders that keep numbered versions side by side and say which one is in use.

A version is written whole below ``<root>/version=<n>`` before it is put in use. Each
switch adds one line to a log that only ever grows, as a single file that appears at
once, and the last line counts. A job that is stopped at any point therefore leaves the
version in use as it was, complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG = "step bigint, version bigint"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def _last_switch(spark: SparkSession, root: str) -> tuple[int, int | None]:
    try:
        log: DataFrame = spark.read.schema(LOG).json(f"{root.rstrip('/')}/in_use")
        last = log.agg(F.max_by(F.struct("step", "version"), "step").alias("last")).first()["last"]
    except AnalysisException:  # no version was ever put in use
        last = None
    return (last["step"], last["version"]) if last else (0, None)


def version_in_use(spark: SparkSession, root: str) -> int | None:
    """The version last put in use, or None."""
    return _last_switch(spark, root)[1]


def put_in_use(spark: SparkSession, root: str, version: int) -> None:
    """Switch to a version that is completely written; does nothing if it is in use already."""
    step, current = _last_switch(spark, root)
    if current != version:
        row = spark.createDataFrame([(step + 1, version)], LOG)
        row.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/in_use")
