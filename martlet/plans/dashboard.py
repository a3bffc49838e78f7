"""The sales dashboard: fifteen saved charts, spec verification and refresh.

Each chart is a query of :mod:`martlet.plans.metrics` on one dataset. Charts
without a row limit return every row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StringType, StructField, StructType

from martlet.functions.numeric import money
from martlet.plans.metrics import (
    DEFAULT_ROW_LIMIT, Metric, MetricSpec, MetricSpecError, aggregate_column, filter_condition, metric,
    parse_spec, run_spec, unique_metrics, with_percent,
)
from martlet.plans.tables import DATASETS, TABLES


@dataclass(frozen=True)
class Chart:
    key: str
    title: str
    dataset: str
    viz_type: str
    spec: MetricSpec
    # (metric label, percentage column) for charts that show each slice's share.
    percent: tuple[str, str] | None = None
    bucket_time: bool = field(default=False)


def _query(*totals: tuple[str, str], by: Sequence[str] = (), limit: int | None = None,
           monthly: str | None = None) -> MetricSpec:
    """A query for ``(column, aggregate)`` or ``(column, aggregate, label)`` totals; the label defaults to the column."""
    return MetricSpec([metric(t[0], t[1], t[-1] if len(t) > 2 else t[0]) for t in totals], list(by), row_limit=limit,
                      time_column=monthly, time_grain="P1M" if monthly else None)


CHARTS: tuple[Chart, ...] = (
    Chart("kpi_gmv", "Total GMV", "monthly_metrics", "big_number_total", _query(("gmv", "SUM"))),
    Chart("kpi_items", "Items sold", "monthly_metrics", "big_number_total", _query(("items", "SUM"))),
    Chart("kpi_customers", "Monthly active customers, summed", "monthly_metrics", "big_number_total",
          _query(("customers", "SUM"))),
    Chart("kpi_repurchase_rate", "Mean monthly repurchase rate (%)", "monthly_metrics", "big_number_total",
          _query(("repurchase_rate", "AVG"))),
    Chart("gmv_trend", "Monthly GMV", "monthly_metrics", "echarts_timeseries_bar",
          _query(("gmv", "SUM"), monthly="month_date"), bucket_time=True),
    Chart("items_customers_trend", "Monthly items and customers", "monthly_metrics", "echarts_timeseries_bar",
          _query(("items", "SUM"), ("customers", "SUM"), monthly="month_date"), bucket_time=True),
    Chart("channel_gmv", "GMV by channel", "monthly_metrics", "pie",
          _query(("gmv", "SUM"), by=["channel"], limit=10), percent=("gmv", "gmv_pct")),
    Chart("segment_customers", "Customers by segment", "rfm", "pie",
          _query(("customer_id", "COUNT_DISTINCT", "customers"), by=["segment"], limit=10),
          percent=("customers", "customers_pct")),
    Chart("segment_contribution", "Spend by segment", "rfm", "pie",
          _query(("monetary", "SUM"), by=["segment"], limit=10), percent=("monetary", "monetary_pct")),
    Chart("retention_heatmap", "Monthly retention", "cohort_retention", "heatmap_v2",
          _query(("retention_rate", "AVG"), by=["month_index", "cohort_ym"])),
    Chart("category_top10", "Top product groups by GMV", "category_monthly", "treemap_v2",
          _query(("gmv", "SUM"), by=["product_group"], limit=10)),
    Chart("category_month_detail", "Monthly sales by product group", "category_monthly", "table",
          _query(("gmv", "SUM"), ("items", "SUM"), by=["month", "product_group"], limit=20)),
    Chart("rfm_summary", "RFM segment summary", "rfm", "table",
          _query(("customer_id", "COUNT_DISTINCT", "customers"), ("monetary", "SUM"),
                 ("frequency", "AVG", "avg_frequency"), by=["segment"], limit=10)),
    Chart("age_group_sales", "Spend by age band", "age_group_spend", "pie",
          _query(("spend", "SUM"), by=["age_group"], limit=10), percent=("spend", "spend_pct")),
    Chart("audience_table", "Membership by news subscription", "member_news_spend", "table",
          _query(("customers", "SUM"), ("spend", "SUM"), ("spend_share", "SUM"), ("spend_per_customer", "SUM"),
                 by=["audience"], limit=10)),
)
CHARTS_BY_KEY = {c.key: c for c in CHARTS}


def run_chart(chart: Chart, dataset: DataFrame) -> DataFrame:
    """Run one saved chart over its dataset."""
    out = run_spec(dataset, chart.spec, bucket_time=chart.bucket_time)
    if chart.percent:
        out = with_percent(out, *chart.percent)
    return out


def chart_frame(key: str, datasets: Callable[[str], DataFrame]) -> DataFrame:
    """A dashboard chart by key, reading its dataset through ``datasets(name)``."""
    chart = CHARTS_BY_KEY[key]
    return run_chart(chart, datasets(chart.dataset))


VERIFY_SCHEMA = StructType([
    StructField("spec_id", LongType()), StructField("chart_name", StringType()),
    StructField("status", StringType()), StructField("row_count", LongType()),
    StructField("error", StringType()),
])
DATASET_NAMES = tuple(TABLES) + tuple(DATASETS)


#: Filters whose outcomes are told together in one pass over a dataset, and those that one number holds.
FILTERS, BITS = 480, 60


@dataclass(frozen=True)
class _Question:
    """What a chart computes: how many rows it has before its limit depends on its dimensions and filters."""

    dimensions: tuple[str, ...]
    filters: tuple[str, ...]
    metrics: tuple[Metric, ...]
    conditions: tuple[Column, ...] = field(compare=False)


class _Checks:
    """Checks the charts of one dataset. What the query of an earlier chart has shown to be right isn't checked again."""

    def __init__(self, dataset: DataFrame):
        self.dataset, self.right, self.conditions = dataset, set(), {}

    def question(self, spec: MetricSpec) -> _Question:
        """The question behind a chart. Spark checks the chart's whole query here, without running it."""
        metrics, filters = unique_metrics(spec.metrics), tuple(map(repr, spec.filters))
        parts = {("metric", m.column, m.aggregate, type(m.label)) for m in metrics} | {("filter", f) for f in filters} | {
            ("dimension", repr(d)) for d in spec.groupby} | {("limit", spec.row_limit)}
        if not metrics or not parts <= self.right:
            run_spec(self.dataset, spec, ordered=False)
            self.conditions |= {text: filter_condition(self.dataset, f) for text, f in zip(filters, spec.filters, strict=True)}
            self.right |= parts
        # Neither the order of dimensions nor a metric's label changes what is computed.
        return _Question(tuple(sorted(set(spec.groupby))), filters, tuple(sorted(
            {Metric(m.column, m.aggregate, "") for m in metrics}, key=repr)), tuple(self.conditions[f] for f in filters))


def _answer(dataset: DataFrame, question: _Question) -> int:
    """The groups behind one question, after its metrics were computed."""
    passed = reduce(Column.__and__, question.conditions, F.lit(True))
    measured = dataset.select(*[F.when(passed, F.col(m.column)).alias(f"_value {i}") for i, m in enumerate(question.metrics)])
    metrics = [aggregate_column(measured, Metric(f"_value {i}", m.aggregate, f"_value {i}"))
               for i, m in enumerate(question.metrics) if m.aggregate != "COUNT_DISTINCT"]  # counting can't fail on a value
    if metrics:
        measured.agg(*metrics).first()
    # A chart without dimensions has one row, whatever its filters leave.
    return dataset.agg(F.count_distinct(F.when(passed, F.struct(*question.dimensions)))).first()[0] if question.dimensions else 1


def _answers(dataset: DataFrame, questions: Sequence[_Question]) -> dict[_Question, int]:
    """:func:`_answer` for many questions in two passes, however many there are.

    Each row gets a bit for every filter that it passes. Sums are first taken of the
    rows with equal bits, and groups are the combinations of dimensions and bits;
    both are far fewer than rows, and only they are compared with the questions.
    """
    spark = dataset.sparkSession
    filters = {text: c for q in questions for text, c in zip(q.filters, q.conditions, strict=True)}
    bits = {text: divmod(i, BITS) for i, text in enumerate(filters)}
    words = [f"_passed {i}" for i in range(len(bits) // BITS + 1)]
    passed = [reduce(Column.bitwiseOR, [F.when(filters[text], F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
                                        for text, (at, bit) in bits.items() if at == i], F.lit(0).cast("long")).alias(word)
              for i, word in enumerate(words)]

    def asked(keys: Sequence[tuple], names: str) -> DataFrame:
        """A row for each key, whose last part are filters, with the bits that they need."""
        rows = [(i, *key[:-1], *(sum({1 << bits[f][1] for f in key[-1] if bits[f][0] == at}) for at in range(len(words))))
                for i, key in enumerate(keys)]
        return F.broadcast(spark.createDataFrame(rows, ", ".join([names, *(f"`_needed {i}` long" for i in range(len(words)))])))

    fits = reduce(Column.__and__, [F.col(word).bitwiseAND(F.col(f"_needed {i}")) == F.col(f"_needed {i}")
                                   for i, word in enumerate(words)])
    columns = sorted({m.column for q in questions for m in q.metrics if m.aggregate != "COUNT_DISTINCT"})
    if columns:
        whole = {c: isinstance(dataset.schema[c].dataType, IntegralType) for c in columns}
        sums = dataset.select(*columns, *passed).groupBy(*words).agg(*[
            a for i, c in enumerate(columns) for a in (F.sum(c if whole[c] else money(c)).alias(f"_sum {i}"), F.count(c).alias(f"_count {i}"))])
        totals = [a for i in range(len(columns)) for a in (F.sum(f"_sum {i}").alias(f"_sum {i}"), F.sum(f"_count {i}").alias(f"_count {i}"))]
        by_filters = sums.join(asked([(f,) for f in {q.filters for q in questions}], "_filters int"), fits).groupBy("_filters").agg(*totals)
        by_filters.select("_filters", *[F.try_divide(f"_sum {i}", f"_count {i}") for i in range(len(columns))],
                          *[f"_sum {i}" for i in range(len(columns))]).collect()
    sets = {d: i for i, d in enumerate({q.dimensions for q in questions if q.dimensions})}
    if not sets:
        return dict.fromkeys(questions, 1)
    dimensions = sorted({d for s in sets for d in s})
    keys = list({(sets[q.dimensions], q.filters) for q in questions if q.dimensions})
    each = F.array(*[F.struct(F.lit(i).alias("_set"), *[(F.col(d) if d in s else F.lit(None).cast(dataset.schema[d].dataType)).alias(d)
                                                        for d in dimensions]) for s, i in sets.items()])
    groups = dataset.select(*dimensions, *passed).distinct().select(*words, F.inline(each)).distinct()
    wanted = asked(keys, "_question int, _wanted int")
    found = dict(groups.join(wanted, (F.col("_set") == F.col("_wanted")) & fits).select("_question", *dimensions).distinct()
                 .groupBy("_question").count().collect())
    counts = {key: found.get(i, 0) for i, key in enumerate(keys)}
    return {q: counts[sets[q.dimensions], q.filters] if q.dimensions else 1 for q in questions}


def _group_counts(dataset: DataFrame, questions: Sequence[_Question]) -> dict[_Question, int | Exception]:
    """The groups behind every question, counted together, after all its metrics were computed over ``dataset``.

    If that fails, each half of the questions is asked on its own, until the failing
    ones are found.
    """
    try:
        if len(questions) == 1:
            return {questions[0]: _answer(dataset, questions[0])}
        if len({f for q in questions for f in q.filters}) <= FILTERS:
            return _answers(dataset, questions)
    except Exception as exc:
        if len(questions) == 1:
            return {questions[0]: exc}
    half = len(questions) // 2
    return _group_counts(dataset, questions[:half]) | _group_counts(dataset, questions[half:])


def _failure(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".strip()


def verify_specs(spark: SparkSession, specs: DataFrame, datasets: Mapping[str, DataFrame],
                 parallelism: int = 8, spec_ids: Sequence[int] | None = None) -> DataFrame:
    """Verify every saved chart spec (or only ``spec_ids``): ``OK`` with its row count
    or ``FAIL`` with the error.

    Spark checks the query of each chart and computes its metrics. How many rows it
    returns depends only on its dimensions, filters and limit, so all charts of a
    dataset are computed and counted together. A failing spec never stops the others. ``specs``
    holds a row per saved chart and is read on the driver, which builds the queries.
    """
    if spec_ids is not None:
        specs = specs.where(F.col("spec_id").isin(list(spec_ids)))
    outcomes, asked = [], {}
    # Checking a query takes the columns of its dataset, not the plan behind them.
    checks = {name: _Checks(spark.createDataFrame([], df.schema)) for name, df in datasets.items()}

    def check(row: Row) -> tuple[Row, int, _Question] | tuple[Row, None, Exception]:
        try:
            if row["dataset"] not in datasets:
                raise MetricSpecError(f"unknown dataset {row['dataset']!r}")
            spec = parse_spec(row["params"], row["viz_type"], default_limit=DEFAULT_ROW_LIMIT)
            return row, spec.row_limit, checks[row["dataset"]].question(spec)
        except Exception as exc:
            return row, None, exc

    def count(name: str) -> dict[_Question, int | Exception]:
        return _group_counts(datasets[name], sorted({question for _, _, question in asked[name]}, key=lambda q: q.filters))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for row, limit, found in pool.map(check, specs.select(
                "spec_id", "chart_name", "dataset", "viz_type", "params").collect()):
            if isinstance(found, Exception):
                outcomes.append((row["spec_id"], row["chart_name"], "FAIL", None, _failure(found)))
            else:
                asked.setdefault(row["dataset"], []).append((row, limit, found))
        counted = dict(zip(asked, pool.map(count, asked), strict=True))
    for name, charts in asked.items():
        for row, limit, question in charts:
            groups = counted[name][question]
            failed = isinstance(groups, Exception)
            outcomes.append((row["spec_id"], row["chart_name"], *(
                ("FAIL", None, _failure(groups)) if failed else ("OK", min(groups, limit), None))))
    return spark.createDataFrame(outcomes, VERIFY_SCHEMA)


def dashboard_summary(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Recompute the fifteen charts: ``chart, title, dataset, viz_type, row_count``."""
    parts = []
    for chart in CHARTS:
        frame = run_chart(chart, datasets[chart.dataset])
        parts.append(frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(chart.key).alias("chart"), F.lit(chart.title).alias("title"),
            F.lit(chart.dataset).alias("dataset"), F.lit(chart.viz_type).alias("viz_type"),
            "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
