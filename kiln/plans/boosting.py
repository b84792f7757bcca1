"""Boosted-tree jobs on the labelled card holders: fit, inspect, score, compare.

All jobs split ``credit_accounts`` as :func:`kiln.plans.accounts.split_accounts`
does (test share 0.25, seed 42), fit on the training side only and evaluate on
the test side. The Newton fits follow the TreeBoost algorithm
exactly; ``gbt_fit`` uses MLlib's ``GBTClassifier``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import binning, metrics, mllib_gbt
from kiln.operators.newton import NewtonModel, fit_newton
from kiln.plans.accounts import split_accounts
from kiln.session import scratch_path
from kiln.sources.tables import ACCOUNT_FEATURES, ID_COL, LABEL_COL, load_table

N_ESTIMATORS = 100
LEARNING_RATE = 0.1
MAX_DEPTH = 3
SWEEP_RATES = (0.05, 0.1, 0.25)
SWEEP_TREES = (10, 100)


def account_features(spark: SparkSession, folder: str) -> list[str]:
    """The 23 features of ``credit_accounts``: every column but the id and the label."""
    cols = load_table(spark, folder, "credit_accounts").columns
    return [c for c in cols if c not in (ID_COL, LABEL_COL)]


def training_side(spark: SparkSession, folder: str) -> DataFrame:
    return split_accounts(spark, folder).where(~F.col("is_test")).drop("is_test")


def test_side(spark: SparkSession, folder: str) -> DataFrame:
    return split_accounts(spark, folder).where(F.col("is_test")).drop("is_test")


def account_model(spark: SparkSession, folder: str, n_estimators: int = N_ESTIMATORS,
                  learning_rate: float = LEARNING_RATE, max_depth: int = MAX_DEPTH,
                  max_bins: int | None = None) -> NewtonModel:
    """Newton model fitted on the training side."""
    return fit_newton(training_side(spark, folder), account_features(spark, folder), LABEL_COL, n_estimators,
                      learning_rate, max_depth, max_bins)


def gbt_newton_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the exact Newton fit (100 trees of depth 3, rate 0.1)."""
    return account_model(spark, folder).node_table(spark)


def gbt_newton_fit_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the same fit with every feature cut into at most 256 bins."""
    return account_model(spark, folder, max_bins=binning.MAX_BINS).node_table(spark)


def first_boosting_split(spark: SparkSession, folder: str) -> DataFrame:
    """The root split of the first tree, with its gain and both leaf values."""
    model = account_model(spark, folder, n_estimators=1, max_depth=1)
    nodes = {n.node: n for n in model.nodes if n.tree == 1}
    root = nodes[1]
    if root.feature is None:
        raise ValueError("the first tree has no split")
    row = (model.start_margin(), root.feature, root.threshold, nodes[2].rows, root.gain, nodes[2].value,
           nodes[3].value)
    schema = ("start_margin double, feature string, threshold double, left_rows bigint, gain double, "
              "left_value double, right_value double")
    return spark.createDataFrame([row], schema)


def gbt_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, probability of default and predicted class of every test row."""
    model = account_model(spark, folder)
    test = test_side(spark, folder)
    out = model.predict(test, keep=[ID_COL, LABEL_COL])
    return out.select(ID_COL, F.col(LABEL_COL).alias("label"), "margin", "probability", "prediction")


def newton_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the exact Newton model on the test side."""
    return metrics.classification_report(gbt_predict(spark, folder))


def staged_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy and log loss, and training log loss, after every round 0..100."""
    model = account_model(spark, folder)
    test = model.staged_metrics(test_side(spark, folder), LABEL_COL)
    train = model.staged_metrics(training_side(spark, folder), LABEL_COL).select("round", F.col("log_loss").alias("train_log_loss"))
    return test.join(train, "round").select("round", "accuracy", "log_loss", "train_log_loss")


def feature_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """At most 255 edges per feature at approximate quantiles of the training side."""
    features = account_features(spark, folder)
    train = training_side(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges = binning.placed_edges(train, features, binning.MAX_BINS)
    finally:
        train.unpersist()
    return binning.edges_table(spark, edges, features)


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save a 3-tree model, reload it in a new session and score the test side with both."""
    model = account_model(spark, folder, n_estimators=3)
    path = scratch_path(spark, "model-round-trip")
    model.save(spark, path)
    try:
        model.save(spark, path)
    except FileExistsError:
        pass
    else:
        raise AssertionError("saving over an existing model must fail")
    model.save(spark, path, overwrite=True)
    loaded = NewtonModel.load(spark.newSession(), path)
    test = test_side(spark, folder)
    both = model.check_columns(test).select(
        ID_COL, (1 / (1 + F.exp(-loaded.margin()))).alias("probability"),
        (1 / (1 + F.exp(-model.margin()))).alias("probability_before"))
    return both


def _mllib_split(spark: SparkSession, folder: str):
    features = account_features(spark, folder)
    train = training_side(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    model = mllib_gbt.fit_gbt(train, features, LABEL_COL, N_ESTIMATORS, LEARNING_RATE, MAX_DEPTH)
    return model, train


def gbt_fit(spark: SparkSession, folder: str) -> DataFrame:
    """MLlib boosted trees with the default settings: sizes and test quality."""
    model, train = _mllib_split(spark, folder)
    model.save(spark, scratch_path(spark, "mllib-gbt"))
    test = test_side(spark, folder)
    scored = model.predict(test, [F.col(LABEL_COL).alias("label")])
    fit = metrics.fit_metrics(scored)
    n_train = train.count()
    train.unpersist()
    return fit.select(F.lit(n_train).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
                      "accuracy", "roc_auc", "log_loss")


def training_split_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit metrics and confusion counts of the MLlib model on its own training rows."""
    model, train = _mllib_split(spark, folder)
    scored = model.predict(train, [F.col(LABEL_COL).alias("label")]).persist()
    fit = metrics.fit_metrics(scored).withColumn("_k", F.lit(0))
    lab, pred = F.col("label"), F.col("prediction")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = scored.agg(n((lab == 0) & (pred == 0)).alias("tn"), n((lab == 0) & (pred == 1)).alias("fp"),
                        n((lab == 1) & (pred == 0)).alias("fn"), n((lab == 1) & (pred == 1)).alias("tp")
                        ).withColumn("_k", F.lit(0))
    return fit.join(counts, "_k").drop("_k")


def learning_rate_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Test quality for each rate in 0.05, 0.1, 0.25 at 10 and 100 trees.

    The three models are fitted together in one boosting run that stores the
    training rows once; the 10-tree model is the first ten trees of the
    100-tree one.
    """
    features = account_features(spark, folder)
    rates = {str(r): r for r in SWEEP_RATES}
    model = fit_newton(training_side(spark, folder), features, LABEL_COL, max(SWEEP_TREES), rates, MAX_DEPTH)
    test = model.check_columns(test_side(spark, folder)).withColumn(
        "rate", F.explode(F.array(*[F.lit(k) for k in rates])))
    parts = []
    for trees in SWEEP_TREES:
        m = model.margin(upto=trees)
        p = 1 / (1 + F.exp(-m))
        scored = test.select("rate", F.col(LABEL_COL).alias("label"), p.alias("probability"),
                             F.when(m > 0, 1).otherwise(0).cast("bigint").alias("prediction"))
        fit = metrics.fit_metrics(scored, by=["rate"])
        parts.append(fit.select(F.col("rate").cast("double").alias("learning_rate"),
                                F.lit(trees).cast("bigint").alias("n_estimators"), "accuracy", "roc_auc", "log_loss"))
    return parts[0].unionByName(parts[1])


def holdout_report(spark: SparkSession, folder: str, n_estimators: int = 10) -> DataFrame:
    """How well boosted trees predict default on held-out accounts: the test report.

    A quick version of the full job (few binned trees), for smoke runs.
    """
    model = account_model(spark, folder, n_estimators=n_estimators, max_bins=binning.MAX_BINS)
    scored = model.predict(test_side(spark, folder), keep=[F.col(LABEL_COL).alias("label")])
    return metrics.classification_report(scored)
