import numpy as np
import pytest
from kiln.plans import accounts, boosting, reference_sql
from tests.conftest import assert_same_rows, sf_dir


def test_first_split_matches_sql(spark):
    folder = sf_dir("sf0.01")
    assert_same_rows(boosting.first_boosting_split(spark, folder), reference_sql("first_boosting_split"), folder)
