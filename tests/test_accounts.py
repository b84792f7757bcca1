import pytest

from kiln.operators import split
from kiln.plans import accounts, reference_sql
from tests.conftest import assert_same_rows, rows_of, sf_dir

VIEWS = {
    "train_test_split": accounts.split_accounts,
    "split_sizes": accounts.split_sizes,
    "dataset_shape": accounts.dataset_shape,
    "drop_row_id": accounts.drop_row_id,
    "label_and_features": accounts.label_and_features,
    "feature_vector": accounts.feature_vector,
    "split_without_id": accounts.split_without_id,
}


@pytest.mark.parametrize("name", sorted(VIEWS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_view_matches_sql(spark, name, sf):
    folder = sf_dir(sf)
    assert_same_rows(VIEWS[name](spark, folder), reference_sql(name), folder)


def test_split_ignores_partitioning(spark):
    df = accounts.accounts(spark, sf_dir("sf0.01"))
    a = split.train_test_split(df, 0.25, 42, id_col="account_id").where("is_test").select("account_id")
    b = split.train_test_split(df.repartition(7), 0.25, 42, id_col="account_id").where("is_test").select("account_id")
    assert rows_of(a) == rows_of(b)


def test_split_refines_large_boundary_bucket(spark, monkeypatch):
    df = accounts.accounts(spark, sf_dir("sf0.01"))
    want = rows_of(split.train_test_split(df, 0.25, 42, id_col="account_id").where("is_test").select("account_id"))
    monkeypatch.setattr(split, "BOUNDARY_BUCKET_ROWS", 10)
    monkeypatch.setattr(split, "PREFIX_STEP", 1)
    got = rows_of(split.train_test_split(df, 0.25, 42, id_col="account_id").where("is_test").select("account_id"))
    assert got == want


def test_ratio_edge_cases(spark):
    df = spark.range(1, 101).withColumnRenamed("id", "account_id")
    assert split.train_test_split(df, 0.07, 42, id_col="account_id").where("is_test").count() == 8
    for bad in (0.0, 1.0):
        with pytest.raises(ValueError):
            split.train_test_split(df, bad, 42, id_col="account_id")
    with pytest.raises(ValueError):
        split.train_test_split(df.limit(1), 0.25, 42, id_col="account_id")
    with pytest.raises(ValueError):
        split.train_test_split(df.limit(0), 0.25, 42, id_col="account_id")


def test_ids_one_to_ten_sort_by_hash(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "id_")
    got = split.train_test_split(df, 0.25, 42, id_col="id_").where("is_test").select("id_")
    assert sorted(r[0] for r in got.collect()) == [5, 6, 8]


def test_copies_kept_without_id(spark):
    # made-up rows: one row repeated 5 times plus distinct rows
    rows = [(1, 2.0)] * 5 + [(i, float(i)) for i in range(2, 12)]
    df = spark.createDataFrame(rows, "a bigint, b double")
    out = split.split_without_id(df, 0.25, 42)
    assert out.count() == 15
    assert out.where("is_test").count() == 4
    assert sorted(r[0] for r in out.where("a = 1").select("copy").collect()) == [1, 2, 3, 4, 5]


def test_bernoulli_split_is_repeatable_and_near_share(spark):
    folder = sf_dir("sf0.01")
    a = rows_of(accounts.bernoulli_split(spark, folder))
    b = rows_of(accounts.bernoulli_split(spark, folder))
    assert a == b
    n = sum(r[1] for r in a)
    test = [r for r in a if r[0] == "test"][0][1]
    assert abs(test - 0.25 * n) <= 4 * (n * 0.25 * 0.75) ** 0.5 + 1


def test_drop_id_errors_name_column(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="nope"):
        accounts.features.drop_id(df, "nope")


def test_validate_training_input(spark):
    out = {(r["table"], r["column"]): r for r in accounts.validate_training_input(spark, sf_dir("sf0.01")).collect()}
    assert all(r["ok"] for (t, _), r in out.items() if t == "credit_accounts")
    assert out[("new_accounts", "default_payment_next_month")]["type"] is None
    assert not out[("new_accounts", "submitted_at")]["ok"]
    assert out[("new_accounts", "submitted_at")]["type"] == "timestamp"
