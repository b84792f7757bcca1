"""Workflow jobs on the typed account tables: train, store splits, score, evaluate.

Each function takes a session and the folder holding the tables. Jobs that
write (models, split folders, scores, quarantines) write into a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans import boosting, jobs
from kiln.plans.accounts import split_accounts
from kiln.session import checkpoint_root, scratch_path
from kiln.sources import split_folders
from kiln.sources.tables import ACCOUNT_FEATURE_TYPES, ID_COL, LABEL_COL, load_table

log = logging.getLogger("kiln.jobs")

ACCOUNT_TYPES = dict(ACCOUNT_FEATURE_TYPES + [(LABEL_COL, "bigint")])


def train_accounts(spark: SparkSession, folder: str, model_dir: str, overwrite: bool = False) -> DataFrame:
    """Fit on the training side of credit_accounts, save the model, report on the test side."""
    features = boosting.account_features(spark, folder)
    log.info("num_samples=%d num_features=%d", load_table(spark, folder, "credit_accounts").count(), len(features))
    checkpoint_root(spark)
    split = split_accounts(spark, folder).checkpoint()
    train, test = (split.where(F.col("is_test") == F.lit(flag)).drop("is_test") for flag in (False, True))
    return jobs.fit_and_report(spark, train, test, features, LABEL_COL, model_dir, overwrite=overwrite)


def train_job_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Single job on credit_accounts with the default settings; the test report."""
    return train_accounts(spark, folder, scratch_path(spark, "accounts-model"))


def store_account_splits(spark: SparkSession, folder: str, train_dir: str, test_dir: str) -> DataFrame:
    """Write both sides of the split as CSV folders without the id; side statistics."""
    split = split_accounts(spark, folder)
    log.info("num_samples=%d num_features=%d", split.count(), len(boosting.account_features(spark, folder)))
    jobs.write_sides(split, train_dir, test_dir, ID_COL, None)
    return jobs.side_stats(split, LABEL_COL, ID_COL)


def prepare_accounts_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives and id sum of the stored train and test folders."""
    base = scratch_path(spark, "account-splits")
    return store_account_splits(spark, folder, f"{base}/train", f"{base}/test")


def read_account_split(spark: SparkSession, path: str) -> DataFrame:
    """A stored split of credit_accounts, typed as the table, columns in table order."""
    rows = split_folders.read_split(spark, path, ACCOUNT_TYPES)
    return rows.select(*[c for c in ACCOUNT_TYPES if c in rows.columns])


def read_split_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The stored test folder read back: every file, each with its own header."""
    path = scratch_path(spark, "test-split")
    test = split_accounts(spark, folder).where(F.col("is_test")).drop("is_test")
    split_folders.write_split(test, path, ID_COL)
    return read_account_split(spark, path)


def write_split_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the test side as a CSV folder; rows, files and header line of the result."""
    path = scratch_path(spark, "test-split")
    test = split_accounts(spark, folder).where(F.col("is_test")).drop("is_test")
    split_folders.write_split(test, path, ID_COL)
    split_folders.write_split(test, path, ID_COL)
    return split_folders.describe_split_folder(spark, path)


def score_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the distinct new accounts with all features present."""
    base = scratch_path(spark, "new-account-scores")
    train_accounts(spark, folder, f"{base}/model")
    model = jobs.load_saved_model(spark, f"{base}/model")
    scores = jobs.score_accounts(spark, load_table(spark, folder, "new_accounts"), model, f"{base}/quarantine")
    scores.write.mode("overwrite").parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Report of the saved account model on the stored test folder, without retraining."""
    base = scratch_path(spark, "evaluate")
    train_accounts(spark, folder, f"{base}/model")
    store_account_splits(spark, folder, f"{base}/train", f"{base}/test")
    return jobs.evaluate_saved_model(spark, f"{base}/model", f"{base}/test", LABEL_COL)
