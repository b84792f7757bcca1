"""Model folders: a model is complete once its metadata has been written, last of all."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def read_meta(spark: SparkSession, path: str) -> dict:
    """Metadata of the complete model at ``path``."""
    try:
        return json.loads(spark.read.schema("meta string").json(f"{path}/meta").collect()[0]["meta"])
    except (AnalysisException, IndexError) as exc:
        raise FileNotFoundError(f"no complete model at {path}") from exc


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete model is at ``path``."""
    try:
        read_meta(spark, path)
    except FileNotFoundError:
        return False
    return True


def require_free(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail if a complete model is at ``path`` and may not be replaced."""
    if not overwrite and model_exists(spark, path):
        raise FileExistsError(f"a model already exists at {path}; pass overwrite=True to replace it")


def begin_save(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Clear the metadata of a model to be replaced, so that a stopped save leaves no model, not a mixed one."""
    require_free(spark, path, overwrite)
    spark.createDataFrame([], "meta string").write.mode("overwrite").json(f"{path}/meta")


def finish_save(spark: SparkSession, path: str, meta: dict) -> None:
    """Mark the model at ``path`` complete."""
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
