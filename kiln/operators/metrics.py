"""Classification metrics over scored rows, per group (for example per run).

A *scored* DataFrame has a ``label`` column, a ``prediction`` column and,
for the threshold metrics, a ``probability`` column (probability of class 1).
Every operator takes the grouping columns ``by`` (possibly empty) and
returns one DataFrame; nothing is collected. Counting is pushed down first:
the confusion counts per group are a small table from one map-side combined
aggregation, and all per-class metrics are computed from it.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import clipped_log_loss, safe_div
from kiln.operators.running import running_totals
from kiln.session import checkpoint_root

# An approximate AUC compares this many quantiles of each label's scores (a multiple of all
# numbers up to ten, so that very small groups are exact); their ranks are off by at most one
# part in AUC_RANK_ACCURACY.
AUC_QUANTILES = 2520
AUC_RANK_ACCURACY = 10_000


def _grouped(fn):
    """Run ``fn`` with a constant group column when no grouping is asked for."""

    @functools.wraps(fn)
    def wrapper(scored: DataFrame, *args, by: Sequence[str] = (), **kwargs):
        if by:
            return fn(scored, *args, by=list(by), **kwargs)
        out = fn(scored.withColumn("_all", F.lit(0)), *args, by=["_all"], **kwargs)
        return out.drop("_all")

    return wrapper


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a small aggregate with a reliable checkpoint.

    Reports use their count table in several branches; cutting the lineage
    there means the (possibly large) scoring expressions above it are planned
    and run once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dedupe_scored(scores: DataFrame, key: str = "score_id", label: str = "label",
                  keep: Sequence[str] = ("run_id", "label", "prediction", "probability")) -> DataFrame:
    """Rows with a known label, each ``key`` once (rows sharing a key are copies).

    Only ``keep`` columns are carried through the de-duplicating shuffle.
    """
    cols = [key] + [c for c in keep if c != key]
    return scores.where(F.col(label).isNotNull()).select(*cols).dropDuplicates([key])


def confusion_counts(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Rows per group, label and prediction (or the sum of ``weight`` when the
    input already holds counts)."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return scored.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        n.cast("bigint").alias("count")
    )


@_grouped
def class_metrics(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                  prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per group and class: tp, predicted, support, precision, recall, f1.

    A group's classes are the union of its labels and predictions; a zero
    denominator gives 0.
    """
    by = list(by)
    cm = _cut(confusion_counts(scored, by, label, prediction, weight))
    return _class_metrics_from_counts(cm, by)


def _class_metrics_from_counts(cm: DataFrame, by: list[str]) -> DataFrame:
    classes = (
        cm.select(*by, F.col("label").alias("class"))
        .union(cm.select(*by, F.col("prediction").alias("class")))
        .distinct()
    )
    tp = cm.where(F.col("label") == F.col("prediction")).select(*by, F.col("label").alias("class"),
                                                                  F.col("count").alias("tp"))
    predicted = cm.groupBy(*by, F.col("prediction").alias("class")).agg(F.sum("count").alias("predicted"))
    support = cm.groupBy(*by, F.col("label").alias("class")).agg(F.sum("count").alias("support"))
    keys = by + ["class"]
    out = classes.join(tp, keys, "left").join(predicted, keys, "left").join(support, keys, "left")
    tp_c, pred_c, sup_c = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("tp", "predicted", "support"))
    return out.select(
        *by,
        F.col("class").cast("bigint").alias("class"),
        tp_c.alias("tp"),
        pred_c.alias("predicted"),
        sup_c.alias("support"),
        safe_div(tp_c, pred_c).alias("precision"),
        safe_div(tp_c, sup_c).alias("recall"),
        safe_div(2 * tp_c, pred_c + sup_c).alias("f1"),
    )


@_grouped
def classification_report(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                          prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per group: a row per class, then 'accuracy', 'macro avg' and 'weighted avg'.

    Columns: ``by..., row, precision, recall, f1, support``. Accuracy is in
    the f1 column of its row, with null precision and recall. Averages are
    over the group's classes (macro) or weighted by support.
    """
    by = list(by)
    cm = _cut(confusion_counts(scored, by, label, prediction, weight))
    cls = _class_metrics_from_counts(cm, by)
    totals = cm.groupBy(*by).agg(
        F.sum("count").cast("bigint").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("correct"),
    )
    per_class = cls.select(*by, F.col("class").cast("string").alias("row"), "precision", "recall", "f1",
                           "support")
    accuracy = totals.select(*by, F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                             F.lit(None).cast("double").alias("recall"), safe_div(F.col("correct"), F.col("n")).alias("f1"),
                             F.col("n").alias("support"))
    avgs = cls.groupBy(*by).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"),
        F.sum("support").alias("w_n"),
    ).join(totals, by)
    macro = avgs.select(*by, F.lit("macro avg").alias("row"), F.col("m_p").alias("precision"),
                        F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), F.col("n").alias("support"))
    weighted = avgs.select(*by, F.lit("weighted avg").alias("row"),
                           safe_div(F.col("w_p"), F.col("w_n")).alias("precision"),
                           safe_div(F.col("w_r"), F.col("w_n")).alias("recall"),
                           safe_div(F.col("w_f"), F.col("w_n")).alias("f1"), F.col("n").alias("support"))
    return per_class.unionByName(accuracy).unionByName(macro).unionByName(weighted)


@_grouped
def confusion_matrix(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per group, every (true class, predicted class) pair of the group's classes:
    count and share of the true class's rows (0 when it has none)."""
    by = list(by)
    cm = _cut(confusion_counts(scored, by, label, prediction))
    classes = cm.select(*by, F.col("label").alias("c")).union(cm.select(*by, F.col("prediction").alias("c"))).distinct()
    class_sets = classes.groupBy(*by).agg(F.array_sort(F.collect_set("c")).alias("cs"))
    pairs = class_sets.select(*by, F.explode("cs").alias("label"), "cs").select(
        *by, "label", F.explode("cs").alias("prediction"))
    keys = by + ["label", "prediction"]
    counted = pairs.join(cm, keys, "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    true_rows = cm.groupBy(*by, "label").agg(F.sum("count").alias("_true"))
    return counted.join(true_rows, by + ["label"], "left").select(
        *by, F.col("label").cast("bigint").alias("label"), F.col("prediction").cast("bigint").alias("prediction"),
        "count", safe_div(F.col("count"), F.col("_true")).alias("share"),
    )


def score_counts(scored: DataFrame, by: Sequence[str] = (), label: str = "label",
                 probability: str = "probability", weight: str | None = None) -> DataFrame:
    """Label-1 (``pos``) and label-0 (``neg``) rows per group and distinct score (or their ``weight``)."""
    n = F.lit(1) if weight is None else F.col(weight)
    return scored.groupBy(*by, F.col(probability).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, n).otherwise(0)).cast("bigint").alias("neg"),
    )


def _score_points(scored: DataFrame, by: Sequence[str], label: str, probability: str,
                  weight: str | None = None) -> DataFrame:
    """Per group and distinct score t: tp, fp (rows with score >= t) and totals."""
    counts = _cut(score_counts(scored, by, label, probability, weight))
    run = running_totals(counts, by, "score", ["pos", "neg"])
    return run.select(
        *by, "score", "pos", "neg",
        (F.col("tot_pos") - F.col("cum_pos") + F.col("pos")).alias("tp"),
        (F.col("tot_neg") - F.col("cum_neg") + F.col("neg")).alias("fp"),
        F.col("tot_pos").alias("all_pos"), F.col("tot_neg").alias("all_neg"),
        (F.col("cum_neg") - F.col("neg")).alias("neg_below"),
        (F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")).alias("rows_below"),
    )


@_grouped
def roc_curve(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
              probability: str = "probability") -> DataFrame:
    """One point per group and distinct score: threshold, tp, fp, tpr, fpr."""
    pts = _score_points(scored, by, label, probability)
    return pts.select(
        *by, F.col("score").alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        safe_div(F.col("tp"), F.col("all_pos")).alias("tpr"), safe_div(F.col("fp"), F.col("all_neg")).alias("fpr"),
    )


@_grouped
def precision_recall_curve(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                           probability: str = "probability") -> DataFrame:
    """One point per group and distinct score: threshold, tp, fp, precision, recall."""
    pts = _score_points(scored, by, label, probability)
    return pts.select(
        *by, F.col("score").alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_div(F.col("tp"), F.col("all_pos")).alias("recall"),
    )


@_grouped
def roc_curve_binned(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                     probability: str = "probability", max_points: int = 1000) -> DataFrame:
    """At most ``max_points`` exact ROC points per group.

    A distinct score is kept when it is the lowest score whose count of
    lower-scored rows falls in a new 1/``max_points`` share of the group's
    rows; the group's lowest score is always kept.
    """
    by = list(by)
    pts = _score_points(scored, by, label, probability)
    rows = F.col("all_pos") + F.col("all_neg")
    binned = pts.withColumn("_bin", F.floor(F.col("rows_below") * F.lit(max_points) / rows))
    kept = binned.groupBy(*by, "_bin").agg(
        F.min_by(F.struct("score", "tp", "fp", "all_pos", "all_neg"), F.col("score")).alias("p")
    )
    return kept.select(
        *by, F.col("p.score").alias("threshold"),
        safe_div(F.col("p.tp"), F.col("p.all_pos")).alias("tpr"),
        safe_div(F.col("p.fp"), F.col("p.all_neg")).alias("fpr"),
    )


@_grouped
def roc_auc(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
            probability: str = "probability", weight: str | None = None) -> DataFrame:
    """Exact ROC AUC per group (ties count one half); null without both labels."""
    pts = _score_points(scored, by, label, probability, weight)
    agg = pts.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_w"),
        F.first("all_pos").alias("_p"), F.first("all_neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n")))
    return agg.select(*by, auc.alias("roc_auc"))


@_grouped
def roc_auc_approx(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label",
                   probability: str = "probability") -> DataFrame:
    """Approximate ROC AUC per group from one quantile sketch for each label.

    The exact AUC is taken over ``AUC_QUANTILES`` quantiles of either label's scores, at
    even ranks. The sketches bound the error in ranks, so it does not depend on how the
    scores are spread. The only pass over the rows is one aggregation. Groups lacking
    either label give no row.
    """
    by = list(by)
    # one expression; a list would make a column of every number
    levels = F.expr(f"array({', '.join(f'{(i + 0.5) / AUC_QUANTILES}D' for i in range(AUC_QUANTILES))})")

    def quantiles(value: int) -> F.Column:
        scores = F.percentile_approx(F.when(F.col(label) == value, F.col(probability)), levels, AUC_RANK_ACCURACY)
        return F.struct(F.lit(value).alias("label"), scores.alias("scores"))

    sketches = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.array(quantiles(0), quantiles(1)).alias("_labels"))
    points = sketches.select(*by, "rows", F.inline("_labels")).select(*by, "rows", "label", F.explode("scores").alias("_s"))
    counts = points.groupBy(*by, "rows", "_s").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    upto = F.sum("neg").over(Window.partitionBy(*by).orderBy("_s"))  # at most 2 * AUC_QUANTILES rows
    ranked = counts.withColumn("_w", F.col("pos") * (upto - F.col("neg") * 0.5))
    sums = ranked.groupBy(*by, "rows").agg(F.sum("_w").alias("_w"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return sums.where((F.col("_p") > 0) & (F.col("_n") > 0)).select(
        *by, "rows", (F.col("_w") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


@_grouped
def fit_metrics(scored: DataFrame, *, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction",
                probability: str = "probability") -> DataFrame:
    """Per group: rows, accuracy, weighted precision, recall and f1, log loss, ROC AUC.

    The rows are read once, to count them by group, label, prediction and score.
    """
    by = list(by)
    counts = _cut(scored.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction"),
                                 F.col(probability).alias("probability")).agg(F.count(F.lit(1)).alias("_rows")))
    report = classification_report(counts, by=by, weight="_rows")
    weighted = report.where(F.col("row") == "weighted avg").select(*by, "precision", "recall", "f1")
    acc = report.where(F.col("row") == "accuracy").select(*by, F.col("support").alias("rows"),
                                                           F.col("f1").alias("accuracy"))
    loss_expr = F.sum(F.col("_rows") * clipped_log_loss(F.col("label"), F.col("probability"))) / F.sum("_rows")
    loss = counts.groupBy(*by).agg(loss_expr.alias("log_loss"))
    auc = roc_auc(counts, by=by, weight="_rows")
    out = acc.join(weighted, by).join(loss, by).join(auc, by)
    return out.select(*by, "rows", "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc")


def daily_confusion(scored: DataFrame, day: F.Column, by: Sequence[str] = ("run_id",), label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """Per group and day: tn, fp, fn, tp and accuracy over rows labelled and predicted 0 or 1."""
    lab, pred = F.col(label), F.col(prediction)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    agg = scored.groupBy(*by, day.alias("day")).agg(
        n((lab == 0) & (pred == 0)).alias("tn"), n((lab == 0) & (pred == 1)).alias("fp"),
        n((lab == 1) & (pred == 0)).alias("fn"), n((lab == 1) & (pred == 1)).alias("tp"),
    )
    return agg.withColumn(
        "accuracy", safe_div(F.col("tn") + F.col("tp"), F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    )
