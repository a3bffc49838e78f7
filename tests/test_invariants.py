"""Invariants that tie the marts together, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.operators import cohorts, reports, rfm as rfm_ops, sales, summaries
from martlet.plans.tables import Warehouse
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark):
    return Warehouse(spark, raw_dir=data_dir(request.param))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_items_agree_across_marts(wh):
    n = wh.fact.count()
    assert _total(wh.daily_sales, "items") == n
    assert _total(wh.monthly_metrics, "items") == n
    assert _total(wh.rfm, "frequency") == n


def test_cohort_sizes_sum_to_scored_customers(wh):
    cells = wh.cohort_retention
    sizes = cells.where("month_index = 0").agg(F.sum("cohort_size")).first()[0]
    assert sizes == wh.rfm.count()
    assert cells.where("month_index = 0 and retention_rate <> 100").count() == 0
    assert cells.where("active_customers > cohort_size or month_index < 0").count() == 0


def test_repeat_customers_within_customers(wh):
    assert wh.monthly_metrics.where("repeat_customers > customers").count() == 0
    assert wh.monthly_metrics.where("repurchase_rate < 0 or repurchase_rate > 100").count() == 0


@pytest.mark.parametrize("name,col", [("segment_share", "customer_share"),
                                      ("channel_share", "gmv_share")])
def test_shares_sum_to_100(wh, name, col):
    source = wh.rfm if name == "segment_share" else wh.daily_sales
    total = _total(getattr(summaries, name)(source), col)
    assert abs(total - 100) <= 0.01 * 4


def test_segment_profile_and_age_shares(wh):
    assert abs(_total(reports.segment_profile(wh.rfm), "spend_share") - 100) <= 0.04
    profile = reports.age_group_profile(wh.rfm, wh.customers)
    top = profile.orderBy(F.col("cum_share").desc()).first()
    assert top["cum_share"] == 100.0


def test_repartitioning_changes_nothing(wh):
    shuffled = wh.fact.repartition(13, "article_id")
    assert rows_of(sales.daily_sales(shuffled)) == rows_of(wh.daily_sales)
    assert rows_of(sales.monthly_metrics(shuffled)) == rows_of(wh.monthly_metrics)
    assert rows_of(rfm_ops.rfm(shuffled)) == rows_of(wh.rfm)
    assert rows_of(cohorts.cohort_retention(shuffled)) == rows_of(wh.cohort_retention)
