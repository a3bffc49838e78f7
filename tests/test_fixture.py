"""A nine-sale hand-worked example that pins the metric definitions.

The rows below are made up for the test. As-of date 2020-03-31. They cover a
cohort crossing a year boundary, a duplicate row that makes a repeat customer,
an unknown article, an unknown customer, a month without sales and recency 0.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.operators import audiences, cohorts, reports, rfm, sales, summaries
from martlet.plans import dashboard
from martlet.sources.clean import clean_articles, clean_customers, clean_transactions

AS_OF = "2020-03-31"
SALES = [
    ("2019-12-31", "c2", "a1", 20.0, 2),
    ("2020-01-01", "c2", "a3", 4.0, 2),
    ("2020-01-05", "c1", "a1", 10.0, 1),
    ("2020-01-05", "c1", "a1", 10.0, 1),
    ("2020-01-10", "c3", "a9", 6.0, 1),
    ("2020-01-20", "c1", "a2", 5.0, 2),
    ("2020-03-01", "c4", "a3", 2.0, 2),
    ("2020-03-15", "c5", "a2", 8.0, 2),
    ("2020-03-31", "c1", "a2", 15.0, 2),
]
CUSTOMERS = [("c1", 1, "ACTIVE", 24.0), ("c2", None, "ACTIVE", 25.0), ("c3", 1, None, None),
             ("c4", None, "INACTIVE", -3.0), ("c6", None, "ACTIVE", 45.0)]
ARTICLES = [("a1", "Tops", "D1"), ("a2", "Tops", "D2"), ("a3", "Swim", "D3"), ("a4", "Swim", "D3")]
ARTICLE_TEXT = ["prod_name", "product_type_name", "graphical_appearance_name",
                "colour_group_name", "perceived_colour_value_name",
                "perceived_colour_master_name", "index_name", "index_group_name",
                "section_name", "garment_group_name", "detail_desc"]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(dt.datetime.fromisoformat(d), c, a, p, ch) for d, c, a, p, ch in SALES]
    raw = spark.createDataFrame(
        rows, "t_dat timestamp_ntz, customer_id string, article_id string, price double, "
              "sales_channel_id int")
    return clean_transactions(raw)


@pytest.fixture(scope="module")
def customers(spark):
    raw = spark.createDataFrame(
        [(c, fn, None, s, None, age, "p") for c, fn, s, age in CUSTOMERS],
        "customer_id string, FN int, Active int, club_member_status string, "
        "fashion_news_frequency string, age double, postal_code string")
    return clean_customers(raw)


@pytest.fixture(scope="module")
def articles(spark):
    raw = spark.createDataFrame(
        [(a, i, g, dpt) + tuple("x" for _ in ARTICLE_TEXT) + (1.0,)
         for i, (a, g, dpt) in enumerate(ARTICLES)],
        "article_id string, product_code bigint, product_group_name string, "
        "department_name string, " + ", ".join(f"{c} string" for c in ARTICLE_TEXT)
        + ", extra double")
    return clean_articles(raw)


@pytest.fixture(scope="module")
def scored(fact):
    return rfm.rfm(fact, AS_OF)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict()
            for r in df.collect()}


def test_monthly_metrics(fact):
    got = by_key(sales.monthly_metrics(fact), "month_date", "channel")
    want = {
        (dt.date(2019, 12, 1), 2): (20.0, 1, 1, 0, 0.0),
        (dt.date(2020, 1, 1), 1): (26.0, 3, 2, 1, 50.0),
        (dt.date(2020, 1, 1), 2): (9.0, 2, 2, 0, 0.0),
        (dt.date(2020, 3, 1), 2): (25.0, 3, 3, 0, 0.0),
    }
    assert set(got) == set(want)
    for key, (gmv, items, cust, rep, rate) in want.items():
        row = got[key]
        assert (row["gmv"], row["items"], row["customers"], row["repeat_customers"],
                row["repurchase_rate"]) == (gmv, items, cust, rep, rate)


def test_rfm_cut_points_and_scores(fact, scored):
    cuts = by_key(rfm.rfm_cut_points(rfm.rfm_base(fact, AS_OF)), "measure")
    assert (cuts["recency_days"]["q1"], cuts["recency_days"]["q2"],
            cuts["recency_days"]["q3"]) == (16.0, 30.0, 81.0)
    assert (cuts["frequency"]["q1"], cuts["frequency"]["q2"], cuts["frequency"]["q3"]) == (1, 1, 2)
    assert (cuts["monetary"]["q1"], cuts["monetary"]["q2"], cuts["monetary"]["q3"]) == (6, 8, 24)
    got = by_key(scored, "customer_id")
    want = {"c1": (0, 4, 40.0, "444", "high_value"), "c2": (90, 2, 24.0, "133", "regular"),
            "c3": (81, 1, 6.0, "211", "at_risk"), "c4": (30, 1, 2.0, "311", "regular"),
            "c5": (16, 1, 8.0, "412", "regular")}
    assert {k: (v["recency_days"], v["frequency"], v["monetary"], v["rfm_score"], v["segment"])
            for k, v in got.items()} == want


def test_cohort_retention(fact):
    got = {(r["cohort_ym"], r["month_index"]): (r["active_customers"], r["cohort_size"],
                                                r["retention_rate"])
           for r in cohorts.cohort_retention(fact).collect()}
    assert got == {("2019-12", 0): (1, 1, 100.0), ("2019-12", 1): (1, 1, 100.0),
                   ("2020-01", 0): (2, 2, 100.0), ("2020-01", 2): (1, 2, 50.0),
                   ("2020-03", 0): (2, 2, 100.0)}


def test_totals_against_summed_customers(fact):
    monthly = sales.monthly_metrics(fact)
    got = {r["metric"]: r["value"] for r in summaries.totals(fact, monthly).collect()}
    assert got == {"gmv": "80.0000", "items": "9", "customers": "5"}
    kpi = dashboard.chart_frame("kpi_customers", {"monthly_metrics": monthly}.get).collect()
    assert kpi[0]["customers"] == 8


def test_two_unweighted_means_differ(fact):
    monthly = sales.monthly_metrics(fact)
    kpi = dashboard.chart_frame("kpi_repurchase_rate", {"monthly_metrics": monthly}.get)
    assert kpi.collect()[0]["repurchase_rate"] == 12.5
    assert summaries.repurchase_overview(monthly).collect()[0]["avg_rate"] == 8.33


def test_daily_and_category_marts(fact, articles):
    assert sales.daily_sales(fact).count() == 8
    category = sales.category_monthly(fact, articles)
    assert category.count() == 6
    assert category.agg(F.sum("gmv")).collect()[0][0] == 74.0


def test_audiences(scored, customers):
    ages = {r["age_group"]: r["spend_share"]
            for r in audiences.age_group_spend(scored, customers).collect()}
    assert ages == {"18_24": 55.56, "25_34": 33.33, "unknown": 11.11}
    groups = {r["audience"]: r["spend_share"]
              for r in audiences.member_news_spend(scored, customers).collect()}
    assert groups == {"member/subscribed": 55.56, "member/unsubscribed": 33.33,
                      "non_member/subscribed": 8.33, "non_member/unsubscribed": 2.78}


def test_channel_gaps(fact):
    gaps = {(r["month_date"], r["channel"])
            for r in reports.channel_gaps(sales.monthly_metrics(fact)).collect()}
    assert gaps == {(dt.date(2019, 12, 1), 1), (dt.date(2020, 2, 1), 1),
                    (dt.date(2020, 3, 1), 1), (dt.date(2020, 2, 1), 2)}


def test_customer_segment_profile_keeps_unknown_customers(scored, customers):
    rows = by_key(audiences.customer_segment_profile(scored, customers), "customer_id")
    assert rows["c5"]["age_group"] is None and rows["c5"]["audience"] is None
    assert rows["c4"]["age_group"] == "unknown"
    assert rows["c3"]["audience"] == "non_member/subscribed"
