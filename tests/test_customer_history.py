"""Segment history, purchase forecast and the audit of raw transactions."""

from __future__ import annotations

import datetime as dt

from martlet import jobs
from martlet.operators.segment_history import month_ends
from martlet.sources import audit
from tests.conftest import data_dir


def test_month_ends():
    days = month_ends("2019-11", "2020-02-29")
    assert days == [dt.date(2019, 11, 30), dt.date(2019, 12, 31), dt.date(2020, 1, 31), dt.date(2020, 2, 29)]


def test_who_arrives_in_a_segment_starts_the_next_step_there(spark, sf001):
    rows = jobs.segment_transitions(spark, sf001).collect()
    arrived, started = {}, {}
    for r in rows:
        arrived[r["to_date"], r["to_segment"]] = arrived.get((r["to_date"], r["to_segment"]), 0) + r["customers"]
        if r["from_segment"] != "new":
            started[r["from_date"], r["from_segment"]] = started.get((r["from_date"], r["from_segment"]), 0) + r["customers"]
    first, last = min(d for d, _ in started), max(d for d, _ in arrived)
    assert {k: v for k, v in arrived.items() if k[0] != last} == {k: v for k, v in started.items() if k[0] != first}


def test_forecast_ranks_buyers_first(spark):
    rows = jobs.purchase_forecast(spark, data_dir("sf0.01")).toPandas()
    assert rows["customer_id"].is_unique and rows["probability"].between(0, 1).all()
    buyers, b = rows["bought"], rows["bought"].mean()
    rank = rows["probability"].rank()
    auc = (rank[buyers].sum() - buyers.sum() * (buyers.sum() + 1) / 2) / (buyers.sum() * (~buyers).sum())
    assert auc >= 0.8
    assert ((rows["probability"] - buyers) ** 2).mean() <= 0.9 * b * (1 - b)


def test_audit_replaces_its_quarantine_table(spark, tmp_path):
    # Made-up rows: a good one, one that fails every check, and one without a price.
    rows = spark.createDataFrame([("c1", "a1", 0.5, 1), ("x", "x", None, 3), ("c1", "a1", float("nan"), 2)],
                                 "customer_id string, article_id string, price double, sales_channel_id int")
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    articles = spark.createDataFrame([("a1",)], "article_id string")
    path = str(tmp_path / "quarantine")
    for _ in range(2):
        found = {r["check_name"]: (r["failed_rows"], r["gmv"])
                 for r in audit.transaction_audit(rows, customers, articles, path).collect()}
        assert found == {"unknown_customer": (1, None), "unknown_article": (1, None), "missing_price": (2, None),
                         "unnamed_channel": (1, None)}
        kept = {r["customer_id"]: r["failed_checks"] for r in spark.read.parquet(path).collect()}
        assert kept == {"x": list(audit.CHECKS), "c1": ["missing_price"]}
