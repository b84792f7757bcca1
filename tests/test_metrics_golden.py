import numpy as np
import pytest

from kiln.operators import metrics
from tests.conftest import rows_of


def test_report_with_zero_denominators(spark):
    # class 2 is never predicted and class 3 never occurs
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 3, 0])), "label bigint, prediction bigint")
    got = {r[0]: r[1:] for r in rows_of(metrics.classification_report(df))}
    assert got["0"] == (0.666667, 0.666667, 0.666667, 3)
    assert got["1"] == (0.5, 0.5, 0.5, 2)
    assert got["2"] == (0.0, 0.0, 0.0, 1)
    assert got["3"] == (0.0, 0.0, 0.0, 0)
    assert got["accuracy"] == (None, None, 0.5, 6)
    assert got["macro avg"] == (0.291667, 0.291667, 0.291667, 6)
    assert got["weighted avg"] == (0.5, 0.5, 0.5, 6)


def test_auc_ties_count_half_and_matches_sketch(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7)]
    df = spark.createDataFrame(rows, "label bigint, probability double")
    exact = metrics.roc_auc(df).collect()[0][0]
    pos = [p for l, p in rows if l == 1]
    neg = [p for l, p in rows if l == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert exact == pytest.approx(brute)
    approx = metrics.roc_auc_approx(df).collect()[0]["roc_auc"]
    assert approx == pytest.approx(brute)


def test_approximate_auc_of_closely_spaced_and_heavy_scores(spark):
    rng = np.random.default_rng(6)
    label = rng.integers(0, 2, 30_000)
    close = 0.3 + 1e-9 * (rng.normal(size=30_000) + 2 * label)
    heavy = np.where(rng.random(30_000) < 0.5, 0.25, np.round(rng.random(30_000) * 0.5 + 0.3 * label, 2))
    rows = [(name, int(y), float(s)) for name, scores in (("close", close), ("heavy", heavy)) for y, s in zip(label, scores)]
    df = spark.createDataFrame([*rows, ("one label", 1, 0.5)], "run string, label bigint, probability double")
    exact = {r.run: r.roc_auc for r in metrics.roc_auc(df, by=["run"]).collect()}
    approx = {r.run: (r.rows, r.roc_auc) for r in metrics.roc_auc_approx(df, by=["run"]).collect()}
    assert set(approx) == {"close", "heavy"}
    for run, (n, auc) in approx.items():
        assert n == 30_000 and auc == pytest.approx(exact[run], rel=0.01)


def test_roc_curve_is_monotone_and_ends_at_one(spark):
    rows = [(i % 3 == 0 and 1 or 0, round((i * 37 % 100) / 100, 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "label bigint, probability double")
    pts = sorted(metrics.roc_curve(df).collect(), key=lambda r: -r["threshold"])
    for a, b in zip(pts, pts[1:]):
        assert b["tp"] >= a["tp"] and b["fp"] >= a["fp"]
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0
    binned = metrics.roc_curve_binned(df, max_points=10).collect()
    assert len(binned) <= 10
    assert min(r["threshold"] for r in binned) == pts[-1]["threshold"]


def test_confusion_matrix_lists_empty_pairs(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label bigint, prediction bigint")
    got = {(r["label"], r["prediction"]): (r["count"], r["share"]) for r in metrics.confusion_matrix(df).collect()}
    assert got == {(0, 0): (2, 1.0), (0, 1): (0, 0.0), (1, 0): (1, 1.0), (1, 1): (0, 0.0)}
