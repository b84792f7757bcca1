"""Splits and feature views of the labelled card holders (``credit_accounts``).

The split is a ``train_test_split`` with a seed:
test rows over all rows is ``test_train_ratio``, sizes are exact, and the
sides depend only on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import features, split
from kiln.sources.tables import ID_COL, LABEL_COL, feature_columns, load_table

TEST_TRAIN_RATIO = 0.25
SEED = 42


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "credit_accounts")


def split_accounts(spark: SparkSession, folder: str, test_size: float = TEST_TRAIN_RATIO,
                   seed: int = SEED) -> DataFrame:
    """Every account row with its columns and ``is_test``."""
    return split.train_test_split(accounts(spark, folder), test_size, seed, id_col=ID_COL)


def _side_name(flag: F.Column) -> F.Column:
    return F.when(flag, F.lit("test")).otherwise(F.lit("train"))


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and feature count of the input and of both sides of the split."""
    df = split_accounts(spark, folder)
    n_features = len(feature_columns(accounts(spark, folder), LABEL_COL, ID_COL))
    per_side = df.groupBy(_side_name(F.col("is_test")).alias("dataset")).agg(
        F.count(F.lit(1)).alias("num_samples"))
    total = per_side.agg(F.sum("num_samples").alias("num_samples")).select(
        F.lit("input").alias("dataset"), "num_samples")
    return per_side.unionByName(total).select(
        "dataset", F.col("num_samples").cast("bigint").alias("num_samples"),
        F.lit(n_features).cast("bigint").alias("num_features"))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, share, log-odds and id sum of 'all', 'train' and 'test'."""
    df = split_accounts(spark, folder)
    per_side = df.groupBy(_side_name(F.col("is_test")).alias("side")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(LABEL_COL) == 1, 1).otherwise(0)).alias("positives"),
        F.sum(ID_COL).alias("id_sum"),
    )
    total = per_side.agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"),
                         F.sum("id_sum").alias("id_sum")).select(F.lit("all").alias("side"), "*")
    both = per_side.unionByName(total)
    share = F.col("positives") / F.col("rows")
    return both.select(
        "side", F.col("rows").cast("bigint").alias("rows"), F.col("positives").cast("bigint").alias("positives"),
        share.alias("share"),
        F.when((share > 0) & (share < 1), F.log(share / (F.lit(1.0) - share))).alias("log_odds"),
        F.col("id_sum").cast("bigint").alias("id_sum"),
    )


def split_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per side: rows, positives and repeated copies, splitting with no id column."""
    df = split.split_without_id(accounts(spark, folder), TEST_TRAIN_RATIO, SEED)
    return df.groupBy(_side_name(F.col("is_test")).alias("side")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(LABEL_COL) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col("copy") > 1, 1).otherwise(0)).cast("bigint").alias("copies"),
    )


def bernoulli_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per side: rows and positives of an independent per-row split."""
    df = split.bernoulli_split(accounts(spark, folder), TEST_TRAIN_RATIO, SEED)
    return df.groupBy(_side_name(F.col("is_test")).alias("side")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(LABEL_COL) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
    )


def drop_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row without ``account_id``."""
    return features.drop_id(accounts(spark, folder), ID_COL)


def label_and_features(spark: SparkSession, folder: str) -> DataFrame:
    """The label first, then the 23 features in table order."""
    return features.select_label(accounts(spark, folder), LABEL_COL, ID_COL)


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's feature vector in long form: one row per position."""
    df = accounts(spark, folder)
    return features.feature_long_form(df, feature_columns(df, LABEL_COL, ID_COL), ID_COL)


def validate_training_input(spark: SparkSession, folder: str) -> DataFrame:
    """Role, type, nulls and usability of every column of both account tables."""
    labelled = features.column_report(accounts(spark, folder), "credit_accounts", LABEL_COL, ID_COL)
    waiting = features.column_report(load_table(spark, folder, "new_accounts"), "new_accounts", LABEL_COL, ID_COL)
    return labelled.unionByName(waiting)
