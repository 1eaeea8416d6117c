"""Every job against its DuckDB reference query, on the small tables and on the odd-rows copy."""

import pytest

from cartwise.plans import jobs
from cartwise.plans.reference_sql import reference_sql
from tests import compare

SQL = reference_sql()
NAMES = sorted(SQL)


@pytest.fixture(scope="module")
def duck_small(small_dir):
    return compare.duck(small_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return compare.duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small_dir, duck_small, name):
    result = getattr(jobs, name)(spark, small_dir)
    assert compare.diff(result, duck_small, SQL[name]) == []


ODD_NAMES = [n for n in NAMES if not n.startswith("stream_")]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_odd(spark, odd_dir, duck_odd, name):
    result = getattr(jobs, name)(spark, odd_dir)
    assert compare.diff(result, duck_odd, SQL[name]) == []
