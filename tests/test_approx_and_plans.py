"""Approximate operators within their error bounds, and the shape of key plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.operators import approx, rfm as rfm_ops, sales
from martlet.plans.tables import Warehouse
from martlet.sources.tables import read_fact, write_fact
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, raw_dir=data_dir("sf0.1"))


def _within(approx_n: int, exact_n: int, rel: float) -> bool:
    if exact_n < 50:
        return abs(approx_n - exact_n) <= 1
    return abs(approx_n - exact_n) <= rel * exact_n


def test_daily_sales_approx_bounds(wh):
    exact = {(r["date"], r["channel"]): r for r in sales.daily_sales(wh.fact).collect()}
    est = approx.daily_sales_approx(wh.fact).collect()
    assert len(est) == len(exact)
    for col in ("customers", "articles"):
        close = [_within(r[col], exact[(r["date"], r["channel"])][col], 0.05) for r in est]
        assert sum(close) >= 0.95 * len(est)
        assert all(_within(r[col], exact[(r["date"], r["channel"])][col], 0.10) for r in est)
    for r in est:
        e = exact[(r["date"], r["channel"])]
        assert (r["gmv"], r["items"], r["avg_price"]) == (e["gmv"], e["items"], e["avg_price"])


def test_monthly_customers_approx_bounds(wh):
    est = {(r["month_date"], r["channel"]): r for r in
           approx.monthly_customers_approx(wh.fact).collect()}
    exact = {(r["month_date"], r["channel"]): r["customers"]
             for r in sales.monthly_metrics(wh.fact).collect()}
    exact[(None, None)] = wh.fact.select("customer_id").distinct().count()
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key]["customers"] - n) <= 0.02 * n


def test_rfm_cut_points_approx_ranks(wh):
    base = rfm_ops.rfm_base(wh.fact).persist()
    est = {r["measure"]: r for r in rfm_ops.rfm_cut_points_approx(base).collect()}
    for measure in rfm_ops.MEASURES:
        values = sorted(r[0] for r in base.select(measure).collect() if r[0] is not None)
        k = len(values)
        for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            v = est[measure][q]
            lo = next(i for i, x in enumerate(values) if x >= v)
            hi = max(i for i, x in enumerate(values) if x <= v)
            target = p * (k - 1)
            assert lo - 0.01 * k <= target <= hi + 0.01 * k
    base.unpersist()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["daily_sales", "monthly_metrics", "rfm", "cohort_retention",
                                  "category_monthly", "age_group_spend", "channel_gaps",
                                  "metric_query", "totals"])
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@contextlib.contextmanager
def _no_auto_broadcast(spark):
    """Turn off Spark's own size-based broadcast so only explicit hints remain."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def test_catalogue_is_broadcast_and_pruned(spark):
    with _no_auto_broadcast(spark):
        plan = _plan(jobs.category_monthly(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "ReadSchema: struct<article_id:string,product_group_name:string,department_name:string>" in plan


def test_large_catalogue_falls_back_to_shuffled_join(spark, wh):
    with _no_auto_broadcast(spark):
        plan = _plan(sales.category_monthly(wh.fact, wh.articles, max_broadcast_rows=10))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_both_catalogue_join_paths_agree(spark):
    from tests.conftest import rows_of
    wh = Warehouse(spark, raw_dir=data_dir("odd"))
    assert rows_of(sales.category_monthly(wh.fact, wh.articles)) == \
        rows_of(sales.category_monthly(wh.fact, wh.articles, max_broadcast_rows=10))


def test_fact_date_range_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "fact")
    write_fact(Warehouse(spark, raw_dir=data_dir("sf0.001")).fact, path)
    plan = _plan(read_fact(spark, path, start="2020-01-10", end="2020-01-20"))
    assert "PartitionFilters: [isnotnull(t_month" in plan
    assert "PushedFilters: [IsNotNull(t_dat), GreaterThanOrEqual(t_dat" in plan


def test_cohort_retention_shuffles_fact_once(spark):
    plan = _plan(jobs.cohort_retention(spark, data_dir("sf0.01")))
    assert plan.count("hashpartitioning(customer_id") == 1


@pytest.mark.parametrize("mart", ["daily_sales", "category_monthly", "monthly_metrics"])
def test_marts_shuffle_no_customer_ids_as_text(spark, mart):
    table = getattr(Warehouse(spark, raw_dir=data_dir("sf0.01")), mart)
    plan = table._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("customer_id#" in line for line in shuffled)


def test_days_and_customers_without_values(spark):
    fact = spark.createDataFrame(
        [(None, "a", "x", 1.0, 1), (None, "b", "x", None, 1), ("2020-01-31", "a", "x", 1.0, 1), ("2020-01-31", "a", "y", 1.5, 1),
         ("2020-01-01", None, "y", 2.0, None)], "t_dat string, customer_id string, article_id string, price double, sales_channel_id int",
    ).withColumn("t_dat", F.to_date("t_dat"))
    found = {(str(r["date"]), r["channel"], *r[2:]) for r in sales.daily_sales(fact).collect()}
    assert found == {("None", 1, 1.0, 2, 2, 1, 1.0), ("2020-01-31", 1, 2.5, 2, 1, 2, 1.25), ("2020-01-01", None, 2.0, 1, 0, 1, 2.0)}
