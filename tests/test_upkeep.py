"""Cross-validation, model versions, scoring runs, drift and late outcomes."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import drift
from kiln.operators.mllib_gbt import fit_gbt
from kiln.plans import outcomes, reference_sql
from kiln.sources import versions
from tests.conftest import assert_same_rows, rows_of, sf_dir


@pytest.fixture(scope="module")
def accounts(spark):
    # made-up accounts: a low limit mostly means default; every tenth row is a copy
    rows = [(i, float(i * 37 % 100), float(i % 7), int(i * 37 % 100 < 30 or i % 23 == 0)) for i in range(300)]
    return spark.createDataFrame(rows + rows[::10], "account_id bigint, x double, z double, y bigint").cache()


def fold(account_id):
    return 1 + int(hashlib.md5(f"42:{account_id}".encode()).hexdigest()[:8], 16) % 5


def expected_drift(before, now, bins=10):
    known = np.sort([v for v in before if v is not None])
    cuts = sorted({known[-(-k * len(known) // bins) - 1] for k in range(1, bins)}) if len(known) else []
    place = lambda v: -1 if v is None else sum(v > c for c in cuts)
    total = 0.0
    for b in range(-1, len(cuts) + 1):
        shares = [max(sum(place(v) == b for v in values) / len(values), 0.0001) for values in (now, before)]
        total += (shares[0] - shares[1]) * np.log(shares[0] / shares[1])
    return total


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["backfill_outcomes", "quality_by_holder_group"])
def test_outcome_reports_match_sql(spark, name, sf):
    assert_same_rows(getattr(outcomes, name)(spark, sf_dir(sf)), reference_sql(name), sf_dir(sf))


def test_a_second_backfill_changes_nothing(spark, tmp_path):
    t, root = dt.datetime(2026, 3, 1), str(tmp_path / "scores")
    # made-up scores: a copy, an unknown account, a label that differs from the account's outcome
    rows = [(1, 9, 100, None, 1, 0.9, t, t), (1, 9, 100, None, 1, 0.9, t, t), (2, 9, 101, 0, 0, 0.2, t, t), (3, 9, 999, None, 0, 0.1, t, t)]
    scores = spark.createDataFrame(rows, "score_id bigint, run_id bigint, account_id bigint, label bigint, prediction bigint, probability double, scored_at timestamp, received_at timestamp")
    known = spark.createDataFrame([(100, 1), (100, 1), (101, 1)], "account_id bigint, outcome bigint")
    assert rows_of(outcomes.backfill(scores, known, root)) == [(9, 3, 1, 1, 1.0, 1.0)]
    stored = rows_of(outcomes.completed_scores(spark, root, scores.schema).select("score_id", F.coalesce("label", F.lit(-1))))
    assert stored == [(1, 1), (2, 0), (3, -1)]
    assert rows_of(outcomes.backfill(scores, known, root)) == [(9, 3, 0, 1, 1.0, 1.0)]
    assert versions.version_in_use(spark, root) == 1
    more = known.union(spark.createDataFrame([(999, 1)], known.schema))
    assert rows_of(outcomes.backfill(scores, more, root)) == [(9, 3, 1, 0, 1.0, pytest.approx(2 / 3, abs=1e-6))]
    assert versions.version_in_use(spark, root) == 2
