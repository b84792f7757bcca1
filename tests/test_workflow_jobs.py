import os

import pytest

from kiln.operators.mllib_gbt import GbtModel
from kiln.plans import jobs
from kiln.sources import split_folders
from kiln.sources.tables import ACCOUNT_FEATURES

FEW_TREES = jobs.Settings(n_estimators=3)
LABEL = "default payment next month"


@pytest.fixture()
def upload_root(tmp_path):
    # made-up upload folder of 80 accounts and one malformed line; a limit below 300 means default
    folder = tmp_path / "root" / "bank" / "a"
    folder.mkdir(parents=True)
    lines = [f"{i},{i * 10},{20 + i % 7},{int(i * 10 < 300)}" for i in range(1, 81)]
    (folder / "part1.csv").write_text(
        "\n".join([",X1,X2,Y", f"ID,LIMIT_BAL,AGE,{LABEL}", *lines, "81,free text, with, commas,0"]) + "\n")
    return str(tmp_path / "root")


def supports(report):
    return {r["row"]: r["support"] for r in report.collect()}


def stored(spark, path):
    return sorted(split_folders.read_split(spark, path, default_type="double").collect())


def test_single_job_saves_a_model_once(spark, upload_root, tmp_path):
    model_dir = str(tmp_path / "model")
    report = jobs.train_job(spark, upload_root, "bank/a", model_dir, FEW_TREES)
    support = supports(report)
    assert support["accuracy"] == 20 == support["0"] + support["1"]
    assert all(0 <= r[c] <= 1 for r in report.collect() for c in ("precision", "recall", "f1") if r[c] is not None)
    assert spark.read.parquet(f"{model_dir}/quarantine").count() == 1
    assert spark.read.parquet(f"{model_dir}/training_metrics").collect()[0]["rows"] == 60
    with pytest.raises(FileExistsError):
        jobs.train_job(spark, upload_root, "bank/a", model_dir, FEW_TREES)


def test_stopped_run_resumes_to_the_same_folders(spark, upload_root, tmp_path):
    whole = jobs.run_pipeline(spark, upload_root, "bank/a", str(tmp_path / "whole"), FEW_TREES)
    sides = {side: stored(spark, path) for side, path in (("train", whole.train_dir), ("test", whole.test_dir))}
    assert (len(sides["train"]), len(sides["test"])) == (60, 20)
    assert spark.read.parquet(str(tmp_path / "whole" / "quarantine")).count() == 1

    # stopped after the train folder: the test folder holds one file of a run that never finished
    out = tmp_path / "stopped"
    jobs.prepare_step(spark, upload_root, "bank/a", f"{out}/train", f"{out}/unused", f"{out}/quarantine", FEW_TREES)
    (out / "test").mkdir()
    (out / "test" / "part-0.csv").write_text(f"LIMIT_BAL,AGE,{LABEL}\n1,1,1\n")
    kept = sorted(os.listdir(out / "train"))
    resumed = jobs.run_pipeline(spark, upload_root, "bank/a", str(out), FEW_TREES, resume=True)
    assert sorted(os.listdir(out / "train")) == kept
    assert stored(spark, resumed.train_dir) == sides["train"]
    assert stored(spark, resumed.test_dir) == sides["test"]
    assert supports(resumed.report) == supports(whole.report)

    # both folders complete: the uploads are not read again
    again = jobs.run_pipeline(spark, "/no/such/folder", "bank/a", str(out), FEW_TREES, overwrite=True, resume=True)
    assert supports(again.report) == supports(whole.report)


def test_reloaded_model_scores_alike_and_needs_every_feature(spark, tmp_path):
    rows = spark.createDataFrame([(i, float(i), float(i % 3), int(i > 20)) for i in range(40)],
                                 "id bigint, x double, z double, y bigint")
    model = jobs.fit_gbt(rows, ["x", "z"], "y", 3)
    model.save(spark, str(tmp_path / "m"))
    loaded = GbtModel.load(spark, str(tmp_path / "m"))
    assert sorted(loaded.predict(rows, ["id"]).collect()) == sorted(model.predict(rows, ["id"]).collect())
    with pytest.raises(ValueError, match="missing"):
        loaded.predict(rows.drop("z"), ["id"])
    with pytest.raises(FileNotFoundError):
        GbtModel.load(spark, str(tmp_path / "none"))


HEADER = ",".join(["ID", *(c.upper() for c in ACCOUNT_FEATURES), LABEL])


@pytest.fixture()
def many_folders(tmp_path):
    # made-up upload folders: two whole ones, one of a single row, one of a single class, one without most features
    def row(i, label=None):
        return ",".join(map(str, [i, i * 10, *[(i * k) % 7 for k in range(1, len(ACCOUNT_FEATURES))], int(i % 40 < 12) if label is None else label]))

    folders = {
        "bank/a": [row(i) for i in range(1, 81)] + ["81,free text, with, commas,0", row(82).replace(",820,", ",,")],
        "bank/b": [row(i) for i in range(1, 42)],
        "bank/one": [row(1)],
        "bank/same": [row(i, 0) for i in range(1, 20)],
    }
    for name, lines in folders.items():
        folder = tmp_path / "root" / name
        folder.mkdir(parents=True)
        (folder / "data.csv").write_text("\n".join([",X1,Y", HEADER, *lines]) + "\n")
    small = tmp_path / "root" / "bank" / "small"
    small.mkdir()
    (small / "data.csv").write_text(f",X1,Y\nID,LIMIT_BAL,{LABEL}\n1,10,0\n2,20,1\n")
    return str(tmp_path / "root")


def test_one_model_for_all_folders(spark, many_folders, tmp_path):
    out = str(tmp_path / "all")
    run = jobs.train_on_all_folders(spark, many_folders, out, FEW_TREES)
    found = {r.folder: r for r in run.report.collect()}
    sizes = {f: (r.rows, r.usable, r.test_rows) for f, r in found.items()}
    assert sizes == {"bank/a": (81, 80, 20), "bank/b": (41, 41, 11), "bank/one": (1, 1, 1), "bank/same": (19, 19, 5), "bank/small": (2, 0, 0)}
    assert all(r.correct <= r.test_rows and r.test_positives <= r.test_rows for r in found.values())
    assert (len(stored(spark, run.train_dir)), len(stored(spark, run.test_dir))) == (104, 37)
    aside = {(r.folder, r.reason): r["count"] for r in spark.read.parquet(f"{out}/set_aside").groupBy("folder", "reason").count().collect()}
    assert aside == {("bank/a", "empty_field"): 1, ("bank/small", "missing_column"): 2}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    assert jobs.load_saved_model(spark, f"{out}/model").features == ACCOUNT_FEATURES


def test_hundreds_of_folders_train(spark, tmp_path):
    # made-up upload folders
    for i in range(480):
        folder = tmp_path / "root" / f"bank{i}"
        folder.mkdir(parents=True)
        lines = [f"{k},{(k * (i + 3)) % 11},{k % 2}" for k in range(12)]
        (folder / "data.csv").write_text("\n".join([",X1,Y", f"ID,LIMIT_BAL,{LABEL}", *lines]) + "\n")
    report = jobs.train_every_folder(spark, str(tmp_path / "root"), str(tmp_path / "each"), jobs.Settings(n_estimators=2))
    sizes = {r.folder: (r.status, r.support) for r in report.where("row = 'accuracy'").collect()}
    assert len(sizes) > 400 and set(sizes.values()) == {("ok", 3)}
    assert report.select("folder").distinct().count() == 480


def test_a_saved_model_stops_a_new_run_before_it_writes(spark, upload_root, tmp_path):
    out = tmp_path / "run"
    jobs.run_pipeline(spark, upload_root, "bank/a", str(out), FEW_TREES)
    before = sorted(os.listdir(out / "train"))
    with pytest.raises(FileExistsError):
        jobs.run_pipeline(spark, upload_root, "bank/a", str(out), FEW_TREES)
    assert sorted(os.listdir(out / "train")) == before
