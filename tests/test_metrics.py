"""The declarative metric layer and verification of saved chart specs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from martlet.plans import dashboard, metrics
from martlet.plans.metrics import Filter, MetricSpecError, metric, parse_spec


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up daily rows for the test, with one all-NULL row.
    rows = [(dt.date(2020, 1, d), ch, float(d * ch), d % 3, f"s{d % 2}")
            for d in range(1, 29) for ch in (1, 2)]
    rows.append((dt.date(2020, 2, 1), None, None, None, None))
    return spark.createDataFrame(rows, "date date, channel int, gmv double, items int, seg string")


def test_parse_spec_normalisation():
    spec = parse_spec(json.dumps({
        "groupby": "seg", "metric": {"expressionType": "SIMPLE", "column": {"column_name": "gmv"},
                                     "aggregate": "SUM", "label": "g"},
        "adhoc_filters": [{"expressionType": "SQL", "clause": "WHERE", "sqlExpression": "1=1"},
                          {"expressionType": "SIMPLE", "clause": "HAVING", "subject": "g",
                           "operator": ">", "comparator": 1},
                          {"expressionType": "SIMPLE", "clause": "WHERE", "subject": "seg",
                           "comparator": "s1"}],
        "row_limit": 0}), "pie")
    assert spec.groupby == ["seg"] and spec.metrics == [metric("gmv", "SUM", "g")]
    assert spec.filters == [Filter("seg", "==", "s1")] and spec.row_limit == 1000
    heat = parse_spec({"x_axis": "a", "y_axis": "b", "groupby": ["c"]}, "heatmap_v2")
    assert heat.groupby == ["a", "b"]
    assert parse_spec(None).metrics == []
    with pytest.raises(MetricSpecError):
        parse_spec('{"metrics": [')


def test_metric_query_orders_and_limits(sales):
    out = metrics.metric_query(sales, [metric("gmv", "SUM", "gmv"), metric("items", "AVG", "avg")],
                               ["channel"], row_limit=1)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["channel"] == 2
    assert rows[0]["gmv"] == float(sum(d * 2 for d in range(1, 29)))


def test_metric_filter_operators(sales):
    def count(*filters):
        return metrics.metric_filter(sales, list(filters)).count()
    assert count(Filter("channel", "IN", [1])) == 28
    assert count(Filter("channel", "NOT IN", [1])) == 28
    assert count(Filter("channel", "IS NULL")) == 1
    assert count(Filter("gmv", ">=", 50), Filter("channel", "==", 2)) == 4
    with pytest.raises(Exception):
        count(Filter("seg", "<=", 2))
    with pytest.raises(MetricSpecError):
        count(Filter("nope", "==", 1))


def test_metric_timeseries_buckets_months(sales):
    out = metrics.metric_timeseries(sales, [metric("items", "SUM", "items")], "date", "P1M",
                                    time_range="2020-01-01 : 2020-02-01")
    assert [(r["date"], r["items"]) for r in out.collect()] == \
        [(dt.date(2020, 1, 1), 2 * sum(d % 3 for d in range(1, 29)))]


def test_unsupported_aggregate_fails(sales):
    with pytest.raises(MetricSpecError):
        metrics.metric_query(sales, [metric("gmv", "MEDIAN", "m")])


def test_verify_specs_reports_each_outcome(spark, sales):
    # Made-up saved specs: valid, valid but empty, broken JSON, unknown dataset, no metrics.
    good = {"metrics": [{"expressionType": "SIMPLE", "column": {"column_name": "gmv"},
                         "aggregate": "SUM", "label": "g"}], "groupby": ["channel"]}
    empty = dict(good, adhoc_filters=[{"expressionType": "SIMPLE", "clause": "WHERE",
                                       "subject": "channel", "operator": "==", "comparator": 9}])
    specs = spark.createDataFrame([
        (1, "ok", "daily_sales", "table", json.dumps(good)),
        (2, "empty", "daily_sales", "table", json.dumps(empty)),
        (3, "broken", "daily_sales", "table", '{"metrics": ['),
        (4, "no dataset", "daily_sales_v0", "table", json.dumps(good)),
        (5, "no metrics", "daily_sales", "table", None),
    ], "spec_id long, chart_name string, dataset string, viz_type string, params string")
    out = {r["spec_id"]: r for r in
           dashboard.verify_specs(spark, specs, {"daily_sales": sales}).collect()}
    assert (out[1]["status"], out[1]["row_count"]) == ("OK", 3)
    assert (out[2]["status"], out[2]["row_count"]) == ("OK", 0)
    for failing in (3, 4, 5):
        assert out[failing]["status"] == "FAIL" and out[failing]["row_count"] is None
        assert out[failing]["error"]
    chosen = dashboard.verify_specs(spark, specs, {"daily_sales": sales}, spec_ids=[2, 4])
    assert sorted((r["spec_id"], r["status"]) for r in chosen.collect()) == [(2, "OK"), (4, "FAIL")]


def test_dashboard_verify_on_saved_specs(spark, sf001):
    from martlet import jobs
    rows = jobs.dashboard_verify(spark, sf001).collect()
    specs = spark.read.parquet(f"{sf001}/chart_specs.parquet")
    assert len(rows) == specs.count()
    by_id = {r["spec_id"]: r for r in rows}
    assert all(r["status"] in ("OK", "FAIL") for r in rows)
    for r in rows:
        assert (r["row_count"] is None) == (r["status"] == "FAIL")
    bad_json = [r["spec_id"] for r in specs.collect() if r["params"] and not _parses(r["params"])]
    assert bad_json and all(by_id[i]["status"] == "FAIL" for i in bad_json)


def test_verified_row_counts_are_those_of_each_query(spark, odd):
    from martlet.plans.tables import Warehouse
    warehouse = Warehouse(spark, raw_dir=odd)
    datasets = {name: warehouse.table(name).persist() for name in dashboard.DATASET_NAMES}
    specs = spark.read.parquet(f"{odd}/chart_specs.parquet")
    outcomes = {r["spec_id"]: r for r in dashboard.verify_specs(spark, specs, datasets).collect()}
    passed = [r for r in specs.collect() if outcomes[r["spec_id"]]["status"] == "OK"]
    assert len(passed) > 5
    for r in passed:
        query = metrics.run_spec(datasets[r["dataset"]], parse_spec(r["params"], r["viz_type"]))
        assert outcomes[r["spec_id"]]["row_count"] == query.count(), r
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = dashboard.verify_specs(spark, specs, datasets).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
        for df in datasets.values():
            df.unpersist()
    assert {r["spec_id"]: r["row_count"] for r in lenient} == {i: r["row_count"] for i, r in outcomes.items()}


def test_charts_of_like_parts_share_their_checks_and_passes(spark, sales, monkeypatch):
    # Made-up charts: every pair of filters with every choice of dimensions.
    where = [{"expressionType": "SIMPLE", "clause": "WHERE", "subject": c, "operator": op, "comparator": v}
             for c, op, v in (("channel", "==", 2), ("items", ">", 0), ("gmv", "<", 20), ("seg", "IS NULL", None))]
    saved = [{"metric": {"column": {"column_name": column}, "aggregate": "AVG"}, "groupby": by, "adhoc_filters": [a, b]}
             for a in where for b in where for by in ([], ["seg"], ["items", "channel"], ["channel", "items"])
             for column in ("gmv", "items")]
    specs = spark.createDataFrame([(i, str(i), "daily", "table", json.dumps(p)) for i, p in enumerate(saved)],
                                  "spec_id long, chart_name string, dataset string, viz_type string, params string")
    checked, run_spec, alone = [], dashboard.run_spec, []
    monkeypatch.setattr(dashboard, "run_spec", lambda *a, **k: checked.append(a) or run_spec(*a, **k))
    monkeypatch.setattr(dashboard, "_answer", lambda *a: alone.append(a))
    out = {r["spec_id"]: r["row_count"] for r in dashboard.verify_specs(spark, specs, {"daily": sales}, parallelism=1).collect()}
    assert len(checked) < 12 and not alone
    rows = [r.asDict() for r in sales.collect()]
    passes = {"channel": lambda v: v == 2, "items": lambda v: v is not None and v > 0, "gmv": lambda v: v is not None and v < 20,
              "seg": lambda v: v is None}
    for i, p in enumerate(saved):
        left = [r for r in rows if all(passes[f["subject"]](r[f["subject"]]) for f in p["adhoc_filters"])]
        assert out[i] == (len({tuple(r[d] for d in p["groupby"]) for r in left}) if p["groupby"] else 1), p


def test_filter_values_must_be_of_the_columns_kind(sales):
    # What the rows hold doesn't matter: no row of an empty table could fail.
    empty = sales.limit(0)
    for column, value in (("seg", 2), ("date", 2), ("gmv", "high"), ("date", "soon"), ("items", True)):
        with pytest.raises(MetricSpecError, match="can't be compared"):
            metrics.filter_condition(empty, Filter(column, "==", value))
        with pytest.raises(MetricSpecError, match="can't be compared"):
            metrics.filter_condition(empty, Filter(column, "IN", [value]))
    assert metrics.metric_filter(sales, [Filter("date", "<", "2020-01-03"), Filter("channel", "==", "2")]).count() == 2


def test_a_failing_chart_leaves_the_others_of_its_pass(spark, sales):
    # Made-up charts; the dataset raises an error as soon as column "bad" is read.
    from pyspark.sql import functions as F
    broken = sales.withColumn("bad", F.when(F.col("channel") == 2, F.raise_error(F.lit("broken"))).cast("int"))
    rows = [(i, str(i), "daily", "table", json.dumps({"groupby": [by], "metric": {
        "column": {"column_name": "gmv"}, "aggregate": "SUM"}})) for i, by in enumerate(["seg", "bad", "channel", "date"])]
    specs = spark.createDataFrame(rows, "spec_id long, chart_name string, dataset string, viz_type string, params string")
    out = {r["spec_id"]: (r["status"], r["row_count"])
           for r in dashboard.verify_specs(spark, specs, {"daily": broken}).collect()}
    assert out == {0: ("OK", 3), 1: ("FAIL", None), 2: ("OK", 3), 3: ("OK", 29)}


def test_an_odd_row_limit_affects_only_its_own_chart(spark, sales):
    # Made-up charts with limits as dashboards save them: text, a fraction, nonsense.
    metric = {"column": {"column_name": "gmv"}, "aggregate": "SUM"}
    limits = ["2", 2.0, 2, 0, None, "x", 2.5, -1, [3]]
    rows = [(i, str(i), "daily", "table", json.dumps({"groupby": "date", "metric": metric, "row_limit": limit}))
            for i, limit in enumerate(limits)]
    specs = spark.createDataFrame(rows, "spec_id long, chart_name string, dataset string, viz_type string, params string")
    out = {r["spec_id"]: (r["status"], r["row_count"]) for r in dashboard.verify_specs(spark, specs, {"daily": sales}).collect()}
    assert out == {**{i: ("OK", 2) for i in range(3)}, 3: ("OK", 29), 4: ("OK", 29), **{i: ("FAIL", None) for i in range(5, 9)}}


def test_a_metric_that_fails_on_a_value_fails_its_charts(spark, sales):
    # Made-up charts; reading column "bad" raises an error for some rows, which a filter can leave out.
    from pyspark.sql import functions as F
    broken = sales.withColumn("bad", F.when(F.col("channel") == 2, F.raise_error(F.lit("broken"))).cast("int"))
    metric = {"column": {"column_name": "bad"}, "aggregate": "AVG"}
    other = {"expressionType": "SIMPLE", "clause": "WHERE", "subject": "channel", "operator": "!=", "comparator": 2}
    rows = [(i, str(i), "daily", "table", json.dumps(p)) for i, p in enumerate([
        {"metric": metric}, {"metric": metric, "groupby": "seg"}, {"metric": metric, "adhoc_filters": [other]}])]
    specs = spark.createDataFrame(rows, "spec_id long, chart_name string, dataset string, viz_type string, params string")
    out = {r["spec_id"]: (r["status"], r["row_count"]) for r in dashboard.verify_specs(spark, specs, {"daily": broken}).collect()}
    assert out == {0: ("FAIL", None), 1: ("FAIL", None), 2: ("OK", 1)}


def _parses(text: str) -> bool:
    try:
        json.loads(text)
    except json.JSONDecodeError:
        return False
    return True


def test_dashboard_refresh_matches_each_chart(spark, sf001):
    from martlet import jobs
    refreshed = {r["chart"]: r["row_count"] for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert set(refreshed) == {c.key for c in dashboard.CHARTS}
    for key, rows in refreshed.items():
        assert getattr(jobs, key)(spark, sf001).count() == rows, key


def test_inspect_report_lines_follow_the_checks(spark, sf001):
    from martlet import jobs
    lines = jobs.inspect_report(spark, sf001).collect()
    per_check = {}
    for r in lines:
        per_check[r["check"]] = per_check.get(r["check"], 0) + 1
    expected = [jobs.totals, jobs.channel_share, jobs.month_range, jobs.edge_months,
                jobs.segment_spend, jobs.segment_share, jobs.retention_overview,
                jobs.repurchase_overview, jobs.top_product_groups]
    assert per_check == {i + 1: f(spark, sf001).count() for i, f in enumerate(expected)}
    gmv = next(r["line"] for r in lines if r["check"] == 1 and r["line"].startswith("gmv"))
    total = {r["metric"]: r["value"] for r in jobs.totals(spark, sf001).collect()}["gmv"]
    assert gmv == f"gmv | {total}"
