"""Analyses of customers and articles on small made-up sales, by hand or against a plain version."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from martlet import jobs
from martlet.operators import approx, catalogue, cohorts, markdowns, newsletter, paths, sessions
from tests.conftest import data_dir, run_oracle


def fact_of(spark, rows: list[tuple]):
    """Rows ``(day, customer, article, price, channel)`` as a fact table."""
    return spark.createDataFrame([(dt.date.fromisoformat(d), *rest) for d, *rest in rows],
                                 "t_dat date, customer_id string, article_id string, price double, sales_channel_id int")


def catalogue_of(spark, rows: list[tuple]):
    names = ["article_id", "index_group_name", "index_name", "section_name", "department_name", "product_group_name"]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def test_survival_counts_those_still_waiting(spark):
    # a returns after 10 days, b after 20, c waits since 15 days, d buys after the last day.
    rows = [("2020-01-01", "a"), ("2020-01-01", "a"), ("2020-01-11", "a"), ("2020-01-05", "b"), ("2020-01-25", "b"),
            ("2020-01-16", "c"), ("2020-02-03", "d")]
    got = cohorts.repurchase_survival(fact_of(spark, [(d, c, "x", 1.0, 1) for d, c in rows]), as_of="2020-01-31")
    assert sorted(map(tuple, got.collect())) == [("2020-01", 10, 3, 1, pytest.approx(2 / 3)), ("2020-01", 20, 1, 1, 0.0)]


def test_sessions_end_after_a_gap_and_run_past_midnight(spark):
    day = dt.datetime(2020, 1, 1)
    at = [(23, 0), (23, 0), (23, 29), (23, 58), (24, 27), (24, 57), (25, 26)]
    rows = [(day + dt.timedelta(hours=h, minutes=m), "a", 0.25 if m else None, 1) for h, m in at]
    rows += [(day, "a", 1.0, 2), (day, "b", float("nan"), 1)]
    sold = spark.createDataFrame(rows, "t_dat timestamp_ntz, customer_id string, price double, sales_channel_id int")
    got = {(r["customer_id"], r["session_start"].hour, r["minutes"], r["items"], r["spend"])
           for r in sessions.shopping_sessions(sold.repartition(4)).collect()}
    assert got == {("a", 23, 87.0, 5, 0.75), ("a", 0, 29.0, 2, 0.5), ("b", 0, 0.0, 1, None)}


def test_markdowns_compare_with_the_last_selling_day(spark):
    rows = [("2020-01-01", "z", 1.0), ("2020-02-10", "a", 1.0), ("2020-02-10", "a", 2.0), ("2020-02-20", "a", None),
            ("2020-03-01", "a", 0.9), ("2020-03-28", "a", 0.85), ("2020-03-29", "a", 0.7), ("2020-04-30", "z", 1.0)]
    got = markdowns.markdown_response(fact_of(spark, [(d, "c", a, p, 2) for d, a, p in rows])).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["markdown_date"])] == [
        ("a", 2, dt.date(2020, 3, 1), 1.0, 0.9, 3, 2), ("a", 2, dt.date(2020, 3, 29), 0.85, 0.7, 2, 1)]


def test_customers_count_once_at_every_level(spark):
    articles = catalogue_of(spark, [("1", "G", "I", "S", "D1", "P"), ("2", "G", "I", "S", "D2", "P"), ("3", "G", "I", "T", "D1", "P")])
    fact = fact_of(spark, [("2020-01-01", c, a, 0.5, 1) for c, a in ("a1", "a2", "a3", "b1", "b1", "c9")])
    got = {tuple(r) for r in catalogue.catalogue_hierarchy(fact, articles).collect()}
    assert got == {(0, None, None, None, None, 2, 5, 2.5), (1, "G", None, None, None, 2, 5, 2.5), (2, "G", "I", None, None, 2, 5, 2.5),
                   (3, "G", "I", "S", None, 2, 4, 2.0), (3, "G", "I", "T", None, 1, 1, 0.5), (4, "G", "I", "S", "D1", 2, 3, 1.5),
                   (4, "G", "I", "S", "D2", 1, 1, 0.5), (4, "G", "I", "T", "D1", 1, 1, 0.5)}


def test_period_customers_are_close_to_exact(spark, sf001):
    exact = run_oracle(sf001, """
        WITH day AS (SELECT unnest(generate_series(min(t_dat::DATE), max(t_dat::DATE), INTERVAL 1 DAY))::DATE AS d FROM transactions_train)
        SELECT d - 29, d, count(DISTINCT customer_id) FROM day LEFT JOIN transactions_train ON t_dat::DATE BETWEEN d - 29 AND d GROUP BY d""")[1]
    got = {(r["from_date"], r["to_date"]): r["customers"] for r in jobs.period_customers(spark, sf001).collect()}
    assert len(got) == len(exact)
    for first, last, n in exact:
        assert abs(got[first, last] - n) <= (1 if n < 50 else 0.05 * n)


def test_periods_of_any_length(spark):
    days = approx.customers_by_day(fact_of(spark, [("2020-01-01", "a", "x", 1.0, 1), ("2020-01-03", "a", "x", 1.0, 1),
                                                   ("2020-01-03", "b", "x", 1.0, 2)]))
    asked = [("2020-01-01", "2020-01-03"), ("2020-01-01", "2020-01-03"), ("2020-01-02", "2020-01-02"), ("2019-01-01", "2020-01-02")]
    periods = spark.createDataFrame([tuple(map(dt.date.fromisoformat, p)) for p in asked], "from_date date, to_date date")
    assert sorted(r["customers"] for r in approx.period_customers(days, periods).collect()) == [0, 1, 2]


def test_paths_match_a_search_through_all(spark):
    rng = random.Random(8)
    held = {f"c{i}": [(d, rng.choice("ABC")) for d in sorted(rng.choices(range(1, 6), k=rng.randint(1, 6)))] for i in range(20)}
    articles = catalogue_of(spark, [(d, "G", "I", "S", d, "P") for d in "ABC"])
    fact = fact_of(spark, [(f"2020-01-0{day}", c, d, 1.0, 1) for c, days in held.items() for day, d in days])

    def follows(days: list[tuple], path: tuple) -> bool:
        last = 0
        for step in path:
            last = min((day for day, d in days if d == step and day > last), default=None)
            if last is None:
                return False
        return True

    counts = {p: sum(follows(days, p) for days in held.values())
              for n in range(1, 6) for p in itertools.product("ABC", repeat=n)}
    want = {p: (n, pytest.approx(100 * n / counts[p[:-1]])) for p, n in counts.items() if len(p) > 1 and n >= 4}
    got = {tuple(r["path"]): (r["customers"], r["next_share"]) for r in paths.purchase_paths(fact, articles, "0.2").collect()}
    assert got == want and len(got) >= 5


def test_newsletter_effect_and_its_range(spark):
    rng = np.random.default_rng(3)
    people = [(f"c{i}", float(rng.gamma(2)), int(rng.integers(2)), "ACTIVE" if i % 3 else None, float(rng.choice([20, 30, 40])))
              for i in range(600)]

    def effects(extra: float) -> dict:
        fact = fact_of(spark, [("2020-01-01", c, "x", round(m, 2) + extra * fn, 1) for c, m, fn, *_ in people])
        customers = spark.createDataFrame([(c, fn, s, int(age)) for c, _, fn, s, age in people],
                                          "customer_id string, FN int, club_member_status string, age int")
        return {r["member"]: r for r in newsletter.newsletter_effect(fact, customers).collect()}

    found, raised = effects(0.0), effects(5.0)
    for member, r in found.items():
        rows = [(m, fn, age) for _, m, fn, s, age in people if (s == "ACTIVE") == (member == "member")]

        def effect(rows: list[tuple]) -> float:
            without = {a: [m for m, fn, age in rows if age == a and not fn] for a in (20, 30, 40)}
            return float(np.mean([m - np.mean(without[age]) for m, fn, age in rows if fn and without[age]]))

        draws = [effect([rows[i] for i in rng.integers(0, len(rows), len(rows))]) for _ in range(400)]
        low, high = np.percentile(draws, [2.5, 97.5])
        assert r["matched"] == sum(fn for _, fn, _ in rows) and r["effect"] == pytest.approx(effect(rows), abs=0.01)
        assert abs(r["effect_low"] - low) < (high - low) / 5 and abs(r["effect_high"] - high) < (high - low) / 5
        assert raised[member]["effect"] == pytest.approx(r["effect"] + 5)


def test_lifetime_value_ranks_customers_and_meets_the_total(spark):
    rows = jobs.customer_lifetime_value(spark, data_dir("sf0.01")).toPandas()
    assert rows["customer_id"].is_unique and not rows.isna().any().any()
    assert (rows["expected"] >= 0).all() and (rows["expected_year"] >= rows["expected"]).all()
    assert abs(rows["expected"].sum() / rows["actual"].sum() - 1) <= 0.25
    fifth = len(rows) // 5
    best = rows.sort_values("actual", ascending=False)["actual"][:fifth].sum()
    assert rows.sort_values("expected", ascending=False)["actual"][:fifth].sum() >= 0.78 * best


def test_lifetime_value_of_few_customers(spark):
    from martlet.operators.lifetime_value import customer_lifetime_value
    fact = fact_of(spark, [("2020-01-01", "a", "x", 2.0, 1), ("2020-03-01", "b", "x", None, 1), ("2020-04-01", "a", "x", 3.0, 1),
                           ("2020-04-01", "new", "x", 3.0, 1)])
    got = {r["customer_id"]: r for r in customer_lifetime_value(fact).collect()}
    assert set(got) == {"a", "b"} and got["a"]["actual"] == 3.0 and got["a"]["expected"] > got["b"]["expected"] >= 0
