"""Parquet tables of the credit-default data set and their column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ID_COL = "account_id"
LABEL_COL = "default_payment_next_month"

# The 23 features of the credit-default layout, in table order, with their
# Spark types: credit limit, four codes and age, six repayment statuses, six
# bills and six payments.
ACCOUNT_FEATURE_TYPES: list[tuple[str, str]] = [
    ("limit_bal", "double"),
    ("sex", "bigint"),
    ("education", "bigint"),
    ("marriage", "bigint"),
    ("age", "bigint"),
    ("pay_0", "bigint"),
    ("pay_2", "bigint"),
    ("pay_3", "bigint"),
    ("pay_4", "bigint"),
    ("pay_5", "bigint"),
    ("pay_6", "bigint"),
    ("bill_amt1", "double"),
    ("bill_amt2", "double"),
    ("bill_amt3", "double"),
    ("bill_amt4", "double"),
    ("bill_amt5", "double"),
    ("bill_amt6", "double"),
    ("pay_amt1", "double"),
    ("pay_amt2", "double"),
    ("pay_amt3", "double"),
    ("pay_amt4", "double"),
    ("pay_amt5", "double"),
    ("pay_amt6", "double"),
]
ACCOUNT_FEATURES: list[str] = [name for name, _ in ACCOUNT_FEATURE_TYPES]

# Label as it is written in raw CSV uploads and split folders.
RAW_LABEL = "default payment next month"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_feed(spark: SparkSession, folder: str, name: str, schema: StructType | str,
               files_per_batch: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>``, one Parquet file or a folder of them, as a stream of its files.

    ``name`` may be a pattern. It is always passed as one, because a file stream takes a
    single file only by pattern.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}}}")


def feature_columns(df: DataFrame, label_col: str = LABEL_COL, id_col: str | None = ID_COL) -> list[str]:
    """All columns but the id and the label, in table order."""
    return [c for c in df.columns if c != label_col and c != id_col]
