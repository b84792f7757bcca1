import datetime as dt
import os

from pyspark.sql import functions as F

import pytest

from kiln.operators import metrics
from kiln.operators.mllib_gbt import fit_gbt
from kiln.plans import account_jobs, scores
from kiln.streaming import accounts_feed, scores_feed
from tests.conftest import rows_of


def feed_rows():
    # made-up scores: copies of score 2, a null label, a row scored days before it arrives
    t = dt.datetime(2026, 3, 1, 12)
    rows = [
        (1, 10, 100, 1, 1, 0.9, t, t),
        (2, 10, 101, 0, 1, 0.6, t, t + dt.timedelta(minutes=1)),
        (3, 10, 102, None, 0, 0.2, t, t + dt.timedelta(minutes=2)),
        (4, 11, 100, 0, 0, 0.1, t + dt.timedelta(days=1), t + dt.timedelta(days=1)),
        (5, 10, 103, 1, 0, 0.3, t - dt.timedelta(days=4), t + dt.timedelta(days=2)),
        (6, 11, 101, 1, 1, 0.8, t + dt.timedelta(days=3), t + dt.timedelta(days=3)),
    ]
    copy = rows[1]
    return [rows[0:2], rows[2:4] + [copy], rows[4:] + [copy]]


def test_score_feed_restarts_without_duplicates(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    base = str(tmp_path)
    batches = feed_rows()
    for i, chunk in enumerate(batches):
        spark.createDataFrame(chunk, scores_feed.SCORE_SCHEMA).coalesce(1).write.parquet(
            str(tmp_path / f"tmp{i}"))
        part = [f for f in os.listdir(tmp_path / f"tmp{i}") if f.endswith(".parquet")][0]
        os.replace(tmp_path / f"tmp{i}" / part, landing / f"scores_{i}.parquet")
        feed = scores_feed.score_feed(spark, str(landing), pattern="*.parquet", files_per_batch=1)
        scores_feed.ingest_scores(spark, feed, f"{base}/table", f"{base}/ckpt")
    landed = scores_feed.landed_scores(spark, f"{base}/table")
    assert sorted(r["score_id"] for r in landed.collect()) == [1, 2, 3, 4, 5, 6]

    scores_feed.daily_confusion_stream(spark, f"{base}/table", f"{base}/daily", f"{base}/daily_ckpt")
    daily = rows_of(scores_feed.read_daily_confusion(spark, f"{base}/daily").select(
        "run_id", F.col("day").cast("string"), "tn", "fp", "fn", "tp"))
    assert daily == [(10, "2026-02-25", 0, 0, 1, 0), (10, "2026-03-01", 0, 1, 0, 1),
                     (11, "2026-03-02", 1, 0, 0, 0), (11, "2026-03-04", 0, 0, 0, 1)]

    scores_feed.run_report_stream(spark, f"{base}/table", f"{base}/report", f"{base}/report_ckpt")
    streamed = rows_of(spark.read.parquet(f"{base}/report"))
    batch = rows_of(metrics.classification_report(
        metrics.dedupe_scored(landed), by=["run_id"]))
    assert streamed == batch


@pytest.fixture(scope="module", params=["one file", "folder of files"])
def score_table(request, spark, tmp_path_factory):
    """The score feed as ``account_scores.parquet``, which may be a file or a folder."""
    folder = tmp_path_factory.mktemp("scores")
    rows = spark.createDataFrame([row for batch in feed_rows() for row in batch], scores_feed.SCORE_SCHEMA)
    if request.param == "folder of files":
        rows.repartition(3).write.parquet(f"{folder}/account_scores.parquet")
    else:
        rows.coalesce(1).write.parquet(f"{folder}/parts")
        part = next(f for f in os.listdir(folder / "parts") if f.endswith(".parquet"))
        os.replace(folder / "parts" / part, folder / "account_scores.parquet")
    return str(folder)


def test_daily_confusion_of_a_stored_table(spark, score_table):
    assert scores_feed.stream_ingest_scores(spark, score_table).count() == 6
    daily = scores_feed.stream_daily_confusion(spark, score_table)
    assert rows_of(daily) == rows_of(scores.daily_confusion_counts(spark, score_table))
    assert daily.count() == 4


def test_run_report_of_a_stored_table(spark, score_table):
    report = scores_feed.stream_run_report(spark, score_table)
    assert rows_of(report) == rows_of(scores.classification_report_by_run(spark, score_table))


def test_a_report_updates_the_state_of_its_stream_once(spark, tmp_path, monkeypatch):
    rows = [row for batch in feed_rows() for row in batch[:2]]
    spark.createDataFrame(rows, scores_feed.SCORE_SCHEMA).write.parquet(f"{tmp_path}/table")
    files, report = [], metrics.classification_report
    monkeypatch.setattr(metrics, "classification_report", lambda df, **options: files.append(df.inputFiles()) or report(df, **options))
    scores_feed.run_report_stream(spark, f"{tmp_path}/table", f"{tmp_path}/report", f"{tmp_path}/checkpoint")
    assert files and all(files)  # the report reads stored counts, not the stream


@pytest.fixture(scope="module")
def applicants(spark):
    # made-up applicants: every fifth is repeated at the end, every seventh lacks a feature, one arrives weeks late
    t = dt.datetime(2026, 3, 1)
    rows = [(i, t, t + dt.timedelta(hours=i, days=60 * (i == 20)), float(i % 10), None if i % 7 == 0 else i) for i in range(40)]
    model = fit_gbt(spark.createDataFrame([(float(i % 10), i, int(i % 10 > 5)) for i in range(60)], "x double, z bigint, y int"), ["x", "z"], "y", 2)
    return rows + rows[::5], model


@pytest.mark.parametrize("cuts", [[48], [10, 20, 30, 48], [1, 2, 45, 48]])
def test_each_account_has_one_status_however_files_are_cut(spark, applicants, tmp_path, cuts):
    rows, model = applicants
    landing, out, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "out", "checkpoint"))
    schema = "account_id bigint, submitted_at timestamp, received_at timestamp, x double, z bigint"
    whole = spark.createDataFrame(rows, schema)
    for start, end in zip([0, *cuts], cuts):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(landing)
        status = accounts_feed.score_landing_files(spark, landing, whole.schema, model, out, checkpoint)
    found = {r.account_id: r for r in status.collect()}
    assert status.count() == len(found) == 40
    assert {i: r.null_features for i, r in found.items() if r.status == "quarantined"} == {i: "z" for i in range(0, 40, 7)}
    want = {r.account_id: r.probability for r in model.predict(whole.where("z is not null"), ["account_id"]).collect()}
    assert {i: r.probability for i, r in found.items() if r.status == "scored"} == want


def test_new_accounts_stored_as_a_folder_are_scored(spark, applicants, tmp_path, monkeypatch):
    rows, model = applicants
    spark.createDataFrame(rows, "account_id bigint, submitted_at timestamp, received_at timestamp, x double, z bigint") \
        .repartition(3).write.parquet(f"{tmp_path}/new_accounts.parquet")
    monkeypatch.setattr(account_jobs, "train_accounts", lambda spark, folder, out: model.save(spark, f"{out}/trained_model"))
    scored = accounts_feed.stream_score_new_accounts(spark, str(tmp_path))
    assert sorted(r.account_id for r in scored.collect()) == [i for i in range(40) if i % 7]
