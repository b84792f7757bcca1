import os

import pytest

from kiln.plans import jobs
from kiln.sources import split_folders


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as handle:
        handle.write(text)


@pytest.fixture()
def upload_root(tmp_path):
    # made-up upload files: padded values, 5e+05, CRLF, an empty field, a bad line and an empty last line
    root = str(tmp_path / "root")
    write(f"{root}/bank/a/part1.csv",
          ",X1,X2,Y\r\nID,LIMIT_BAL,AGE,default payment next month\r\n1, 20000 ,24,1\r\n2,5e+05,26,0\r\n\r\n")
    write(f"{root}/bank/a/part2.csv",
          ",X1,X2,Y\nID,LIMIT_BAL,AGE,default payment next month\n3,90000,,0\n4,free text, with, commas,0\n"
          "5,1000,2.5,1\n")
    write(f"{root}/bank/a/_ignored.csv", "not,a,csv\n")
    return root


def test_null_feature_fails_training(spark, upload_root, tmp_path):
    with pytest.raises(ValueError, match="null"):
        jobs.train_job(spark, upload_root, "bank/a", str(tmp_path / "model")).collect()
    assert not os.path.exists(tmp_path / "model" / "trained_model")


def test_split_folder_forms_read_the_same(spark, tmp_path):
    df = spark.createDataFrame([(i, float(i) * 10, i % 2) for i in range(1, 41)], "id bigint, x double, y bigint")
    parts = str(tmp_path / "parts")
    split_folders.write_split(df.repartition(3), parts, "id")
    lone = tmp_path / "lone"
    lone.mkdir()
    with open(lone / "data.csv", "w") as handle:
        handle.write("y,x\n" + "".join(f"{i % 2},{float(i) * 10}\n" for i in range(1, 41)))
    a = split_folders.read_split(spark, parts, {"x": "double", "y": "bigint"}).select("x", "y")
    b = split_folders.read_split(spark, str(lone), {"x": "double", "y": "bigint"}).select("x", "y")
    assert sorted(a.collect()) == sorted(b.collect())
    info = split_folders.describe_split_folder(spark, parts).collect()[0]
    assert info["rows"] == 40 and info["files"] >= 1 and info["header"] == "x,y"
    assert split_folders.folder_complete(spark, parts)
    assert not split_folders.folder_complete(spark, str(lone))
