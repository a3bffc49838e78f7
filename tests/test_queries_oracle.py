"""Every query with an oracle statement matches it on the test tables and the odd tables."""

from __future__ import annotations

import pytest

from martlet import jobs
from martlet.sql_oracle import oracle_names
from tests.conftest import assert_same_rows, data_dir, run_oracle

# Marts are covered in test_marts_oracle; streamed and written tables in their own tests.
SKIP = {"warehouse_build_sample", "daily_sales", "customer_months", "monthly_metrics", "rfm_base", "rfm_cut_points",
        "rfm", "customer_activity", "first_purchase", "cohort_retention", "category_monthly"}
NAMES = [n for n in oracle_names() if n not in SKIP and callable(getattr(jobs, n, None))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle(spark, name, scale):
    folder = data_dir(scale)
    cols, rows = run_oracle(folder, oracle_names()[name])
    assert_same_rows(getattr(jobs, name)(spark, folder), cols, rows)
