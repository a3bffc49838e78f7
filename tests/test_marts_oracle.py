"""Marts against independently written DuckDB statements on the test tables."""

from __future__ import annotations

import pytest

from martlet import jobs
from martlet.sql_oracle import oracle_sql
from tests.conftest import assert_same_rows, data_dir, run_oracle

MARTS = ["daily_sales", "customer_months", "monthly_metrics", "rfm_base", "rfm_cut_points",
         "rfm", "customer_activity", "first_purchase", "cohort_retention", "category_monthly"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_oracle(spark, name, scale):
    folder = data_dir(scale)
    cols, rows = run_oracle(folder, oracle_sql(name))
    assert_same_rows(getattr(jobs, name)(spark, folder), cols, rows)
