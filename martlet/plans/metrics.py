"""Declarative metric queries: a chart's saved description turned into a DataFrame.

A metric spec names labelled metrics (``SUM``, ``AVG`` or ``COUNT_DISTINCT`` of
a column), zero or more dimensions, simple filters, a row limit and optionally a
time column with a grain. :func:`metric_query` and :func:`metric_timeseries`
build the plan ``filter -> groupBy -> agg -> orderBy -> limit``; Spark pushes the
filters into the scan of the dataset. Nothing is parsed beyond the JSON of the
saved description.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, FractionalType, IntegralType, StringType, TimestampNTZType,
    TimestampType,
)

from martlet.functions.numeric import money, money_sum
from martlet.functions.windows import all_rows

AGGREGATES = ("SUM", "AVG", "COUNT_DISTINCT")
DEFAULT_ROW_LIMIT = 1000
HEATMAPS = ("heatmap_v2", "echarts_heatmap")
# ISO-8601 durations accepted as time grains, with the unit they truncate to.
TIME_GRAINS = {"P1D": "day", "P1W": "week", "P1M": "month", "P3M": "quarter", "P1Y": "year"}


class MetricSpecError(ValueError):
    """A metric spec cannot be run: bad JSON, unknown column, unsupported aggregate..."""


@dataclass(frozen=True)
class Metric:
    column: str
    aggregate: str
    label: str


@dataclass(frozen=True)
class Filter:
    column: str
    operator: str = "=="
    value: object = None


@dataclass
class MetricSpec:
    """A normalised chart query."""

    metrics: list[Metric] = field(default_factory=list)
    groupby: list[str] = field(default_factory=list)
    filters: list[Filter] = field(default_factory=list)
    row_limit: int | None = DEFAULT_ROW_LIMIT
    time_column: str | None = None
    time_grain: str | None = None
    time_range: str | None = None


def metric(column: str, aggregate: str, label: str | None = None) -> Metric:
    return Metric(column, aggregate.upper(), label or f"{aggregate.lower()}_{column}")


def _decoded(params: str | dict | None) -> dict:
    try:
        saved = json.loads(params) if isinstance(params, str) else params or {}
    except json.JSONDecodeError as exc:
        raise MetricSpecError(f"params are not valid JSON: {exc}") from exc
    if not isinstance(saved, dict):
        raise MetricSpecError("params must be a JSON object")
    return saved


def _saved_metric(saved: object) -> Metric:
    match saved:
        case {"expressionType": kind} if kind != "SIMPLE":
            raise MetricSpecError(f"only SIMPLE metrics are supported, not {kind}")
        case {"column": {"column_name": str(column)}} if column:
            return metric(column, str(saved.get("aggregate") or ""), saved.get("label"))
    raise MetricSpecError(f"metric names no column: {saved!r}")


def _dimensions(saved: dict, viz_type: str | None) -> list[str]:
    axes = [saved[axis] for axis in ("x_axis", "y_axis") if saved.get(axis)]
    if axes and viz_type in HEATMAPS:
        return axes
    names = saved.get("groupby") or []
    return [names] if isinstance(names, str) else list(names)


def _row_limit(value: object, default: int | None) -> int | None:
    """A saved limit as a whole number, also if it was written as text or a fraction of 0."""
    try:
        limit = float(value or 0)
    except (TypeError, ValueError):
        limit = -1.0
    if limit < 0 or not limit.is_integer():
        raise MetricSpecError(f"row_limit must be a whole number, not {value!r}")
    return int(limit) or default


def parse_spec(params: str | dict | None, viz_type: str | None = None,
               default_limit: int | None = DEFAULT_ROW_LIMIT) -> MetricSpec:
    """The query of a saved chart description (JSON text or a dict; NULL is an empty one).

    Heatmaps are grouped by their axes where they name any, other charts by
    ``groupby``. A single ``metric`` counts where ``metrics`` is empty. Filters
    other than ``SIMPLE`` ones of clause ``WHERE`` are ignored. A missing or zero
    ``row_limit`` means ``default_limit``.
    """
    saved = _decoded(params)
    single = [saved["metric"]] if saved.get("metric") else []
    where = [f for f in saved.get("adhoc_filters") or []
             if (f.get("expressionType"), f.get("clause")) == ("SIMPLE", "WHERE")]
    spec = MetricSpec(metrics=[_saved_metric(m) for m in saved.get("metrics") or single],
                      groupby=_dimensions(saved, viz_type),
                      filters=[Filter(f.get("subject"), f.get("operator") or "==", f.get("comparator")) for f in where],
                      row_limit=_row_limit(saved.get("row_limit"), default_limit),
                      time_column=saved.get("granularity_sqla"), time_grain=saved.get("time_grain_sqla"))
    if saved.get("time_range") != "No filter":
        spec.time_range = saved.get("time_range")
    return spec


def _check_columns(df: DataFrame, names: Sequence[str], what: str) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MetricSpecError(f"unknown {what} column(s): {', '.join(map(str, missing))}")


def aggregate_column(df: DataFrame, m: Metric) -> Column:
    """The aggregate expression of one metric, labelled.

    Sums and means of fractional columns are exact decimal sums, so the result
    does not depend on how rows are spread over tasks.
    """
    _check_columns(df, [m.column], "metric")
    if m.aggregate not in AGGREGATES:
        raise MetricSpecError(f"unsupported aggregate {m.aggregate!r} on {m.column}")
    dtype = df.schema[m.column].dataType
    c = F.col(m.column)
    if m.aggregate == "COUNT_DISTINCT":
        out = F.countDistinct(c)
    elif m.aggregate == "SUM":
        if isinstance(dtype, IntegralType):
            out = F.sum(c).cast("long")
        elif isinstance(dtype, (FractionalType, DecimalType)):
            out = money_sum(c).cast("double")
        else:
            raise MetricSpecError(f"cannot SUM non-numeric column {m.column}")
    else:
        if isinstance(dtype, IntegralType):
            out = F.avg(c)
        elif isinstance(dtype, (FractionalType, DecimalType)):
            out = F.try_divide(F.sum(money(c)), F.count(c).cast(DecimalType(20, 0))).cast("double")
        else:
            raise MetricSpecError(f"cannot AVG non-numeric column {m.column}")
    return out.alias(m.label)


def _comparable(dtype: DataType, value: object) -> bool:
    """Whether a filter value is of its column's kind; text may write out a number or a date."""
    if value is None:
        return True
    if isinstance(dtype, (StringType, BooleanType)) or isinstance(value, bool):
        return isinstance(value, bool if isinstance(dtype, BooleanType) else str)
    temporal = isinstance(dtype, (DateType, TimestampType, TimestampNTZType))
    if not isinstance(value, str):
        return isinstance(value, dt.date if temporal else (int, float))
    try:
        dt.datetime.fromisoformat(value) if temporal else float(value)
    except ValueError:
        return False
    return True


def filter_condition(df: DataFrame, f: Filter) -> Column:
    """Boolean condition of one simple filter.

    A value of another kind than its column (a number for a text or date column,
    say) is an error whatever the rows hold and the session's settings are.
    """
    _check_columns(df, [f.column], "filter")
    c, dtype = F.col(f.column), df.schema[f.column].dataType
    op = (f.operator or "==").upper()
    if op in ("IS NULL", "IS NOT NULL"):
        return c.isNull() if op == "IS NULL" else c.isNotNull()
    if op in ("LIKE", "ILIKE"):
        return c.like(str(f.value)) if op == "LIKE" else c.ilike(str(f.value))
    values = f.value if isinstance(f.value, (list, tuple)) else [f.value]
    for value in values:
        if not _comparable(dtype, value):
            raise MetricSpecError(f"{f.column} is of type {dtype.simpleString()} and can't be compared with {value!r}")
    # Text that writes out a number or a date is read as the column's type.
    literals = [F.lit(v).cast(dtype) if isinstance(v, str) else F.lit(v) for v in values]
    if op in ("IN", "NOT IN"):
        return c.isin(*literals) if op == "IN" else ~c.isin(*literals)
    if len(literals) != 1:
        raise MetricSpecError(f"operator {f.operator} takes one value, not {len(literals)}")
    v = literals[0]
    comparisons = {"==": c == v, "=": c == v, "!=": c != v, "<>": c != v,
                   "<": c < v, "<=": c <= v, ">": c > v, ">=": c >= v}
    if op in comparisons:
        return comparisons[op]
    raise MetricSpecError(f"unsupported filter operator {f.operator!r}")


def metric_filter(df: DataFrame, filters: Sequence[Filter]) -> DataFrame:
    """Apply simple filters (AND-ed) before aggregation."""
    out = df
    for f in filters:
        out = out.where(filter_condition(df, f))
    return out


def unique_metrics(metrics: Sequence[Metric]) -> list[Metric]:
    """The first metric of each label."""
    seen, out = set(), []
    for m in metrics:
        if m.label not in seen:
            seen.add(m.label)
            out.append(m)
    return out


def metric_query(df: DataFrame, metrics: Sequence[Metric], groupby: Sequence[str] = (),
                 row_limit: int | None = DEFAULT_ROW_LIMIT,
                 filters: Sequence[Filter] = (), ordered: bool = True) -> DataFrame:
    """Labelled metrics by zero or more dimensions, top ``row_limit`` rows.

    Rows are ordered by the first metric descending, then the dimensions
    ascending with NULLs last, so the limit keeps a well-defined set
    (``ordered=False`` skips the ordering when only the row count matters). A
    metric label repeated in the spec is computed once.
    """
    metrics = unique_metrics(metrics)
    if not metrics:
        raise MetricSpecError("spec has no metrics")
    dims = list(groupby)
    _check_columns(df, dims, "dimension")
    aggs = [aggregate_column(df, m) for m in metrics]
    base = metric_filter(df, filters)
    out = base.groupBy(*dims).agg(*aggs) if dims else base.agg(*aggs)
    if ordered:
        order = [F.col(metrics[0].label).desc_nulls_last()] + [F.col(d).asc_nulls_last()
                                                                 for d in dims]
        out = out.orderBy(*order)
    if row_limit:
        out = out.limit(int(row_limit))
    return out


def _range_bounds(time_range: str) -> tuple[str | None, str | None]:
    """``'start : end'`` as a half-open range; either side may be empty."""
    if ":" not in time_range:
        raise MetricSpecError(f"time range must be 'start : end', got {time_range!r}")
    start, end = (s.strip() for s in time_range.split(" : ", 1)) if " : " in time_range \
        else (s.strip() for s in time_range.split(":", 1))
    return start or None, end or None


def metric_timeseries(df: DataFrame, metrics: Sequence[Metric], time_column: str,
                      grain: str = "P1M", time_range: str | None = None,
                      groupby: Sequence[str] = (), filters: Sequence[Filter] = (),
                      row_limit: int | None = None) -> DataFrame:
    """Metrics per time bucket of ``time_column`` (and dimensions), oldest first.

    ``grain`` is an ISO-8601 duration among ``P1D, P1W, P1M, P3M, P1Y``; a
    ``time_range`` of ``'start : end'`` keeps ``start <= t < end``.
    """
    if grain not in TIME_GRAINS:
        raise MetricSpecError(f"unsupported time grain {grain!r}")
    _check_columns(df, [time_column], "time")
    metrics = unique_metrics(metrics)
    if not metrics:
        raise MetricSpecError("spec has no metrics")
    base = metric_filter(df, filters)
    if time_range:
        start, end = _range_bounds(time_range)
        if start:
            base = base.where(F.col(time_column) >= F.lit(start).cast("timestamp"))
        if end:
            base = base.where(F.col(time_column) < F.lit(end).cast("timestamp"))
    bucket = F.date_trunc(TIME_GRAINS[grain], F.col(time_column)).cast("date").alias(time_column)
    dims = list(groupby)
    _check_columns(df, dims, "dimension")
    out = base.groupBy(bucket, *dims).agg(*[aggregate_column(df, m) for m in metrics])
    out = out.orderBy(F.col(time_column).asc(), *[F.col(d).asc_nulls_last() for d in dims])
    if row_limit:
        out = out.limit(int(row_limit))
    return out


def run_spec(df: DataFrame, spec: MetricSpec, bucket_time: bool = False,
             ordered: bool = True) -> DataFrame:
    """Run a normalised spec; with ``bucket_time`` a time column and grain group too."""
    if bucket_time and spec.time_column and spec.time_grain:
        return metric_timeseries(df, spec.metrics, spec.time_column, spec.time_grain,
                                 spec.time_range, spec.groupby, spec.filters, spec.row_limit)
    return metric_query(df, spec.metrics, spec.groupby, spec.row_limit, spec.filters, ordered)


def with_percent(df: DataFrame, metric_label: str, pct_label: str) -> DataFrame:
    """Add each row's percentage of the metric's total over the returned rows."""
    total = F.sum(money(metric_label)).over(all_rows()).cast("double")
    return df.withColumn(pct_label,
                         F.try_divide(F.lit(100.0) * F.col(metric_label).cast("double"), total))

