"""Every job that has reference SQL returns exactly what DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.plans.reference_sql import reference_sql, sql_names
from tests.compare import diff


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_on_small_tables(spark, small_dir, name):
    assert diff(getattr(jobs, name)(spark, small_dir), small_dir, reference_sql(name)) is None
