"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

Every job reads the raw Parquet tables of ``raw_dir`` (``transactions_train``,
``customers``, ``articles`` and, for dashboard jobs, ``chart_specs``), derives
what it needs with Spark and returns a DataFrame without collecting it. Jobs
that write tables put them in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import (
    affinity, approx, audiences, catalogue, cohorts, forecast, lifetime_value, markdowns, newsletter, paths, reports,
    rfm as rfm_ops, sales, segment_history, sessions, suggestions, summaries,
)
from martlet import session
from martlet.plans import dashboard, metrics, warehouse
from martlet.plans.tables import TABLES, Warehouse
from martlet.sources import audit, clean, raw
from martlet.sources.tables import read_fact, write_fact
from martlet.streaming import fact as fact_stream, totals as kept


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse(spark, raw_dir=raw_dir)


# --- sources and cleaning ----------------------------------------------------------

def load_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count and missing required columns of each raw input."""
    return raw.load_raw(spark, raw_dir)


def prefix_sample(spark: SparkSession, raw_dir: str, n: int = 0) -> DataFrame:
    """The first ``n`` raw transaction rows in file order (all rows when ``n`` is 0)."""
    return raw.prefix_sample(raw.read_raw(spark, raw_dir, raw.TRANSACTIONS), n)


def clean_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 15-column article dimension."""
    return clean.clean_articles(raw.read_raw(spark, raw_dir, raw.ARTICLES))


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer dimension with filled flags and usable ages."""
    return clean.clean_customers(raw.read_raw(spark, raw_dir, raw.CUSTOMERS))


def clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five-column fact, every raw row kept."""
    return clean.clean_transactions(raw.read_raw(spark, raw_dir, raw.TRANSACTIONS))


# --- marts -------------------------------------------------------------------

def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day and channel: GMV, items, distinct customers and articles, mean price."""
    return _wh(spark, raw_dir).daily_sales


def customer_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item count and unrounded spend per month, channel and customer."""
    return sales.customer_months(_wh(spark, raw_dir).fact)


def monthly_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month and channel: GMV, items, customers, repeat customers, repurchase rate."""
    return _wh(spark, raw_dir).monthly_metrics


def rfm_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: recency in days, item count and spend, as of 2020-09-22."""
    return _wh(spark, raw_dir).rfm_base


def rfm_cut_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact quartile cut points of recency, frequency and monetary."""
    return rfm_ops.rfm_cut_points(_wh(spark, raw_dir).rfm_base)


def rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """RFM scores and value segment for every purchasing customer."""
    return _wh(spark, raw_dir).rfm


def customer_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct months in which each customer bought anything."""
    return cohorts.customer_activity(_wh(spark, raw_dir).fact)


def first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's first active month (the cohort)."""
    return cohorts.first_purchase(_wh(spark, raw_dir).fact)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers of each first-purchase cohort in each later month."""
    return _wh(spark, raw_dir).cohort_retention


def category_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, product group and department: GMV, items, distinct customers."""
    return _wh(spark, raw_dir).category_monthly


def age_group_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, spend and spend share per age band."""
    return _wh(spark, raw_dir).age_group_spend


def member_news_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and spend by club membership crossed with news subscription."""
    return _wh(spark, raw_dir).member_news_spend


def customer_segment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchasing customer: segment, spend, age band and audience."""
    wh = _wh(spark, raw_dir)
    return audiences.customer_segment_profile(wh.rfm, wh.customers)


def flag_crosstab(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer counts by membership status crossed with the news flag."""
    return audiences.flag_crosstab(_wh(spark, raw_dir).customers)


# --- summary checks ------------------------------------------------------------

def totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GMV (4 places), items and true distinct customers, as text rows."""
    wh = _wh(spark, raw_dir)
    return summaries.totals(wh.fact, wh.monthly_metrics)


def channel_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each channel's percentage of GMV with a readable name."""
    return summaries.channel_share(_wh(spark, raw_dir).daily_sales)


def month_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last month with sales and the number of months."""
    return summaries.month_range(_wh(spark, raw_dir).monthly_metrics)


def edge_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Channel-summed totals of the first and last three months."""
    return summaries.edge_months(_wh(spark, raw_dir).monthly_metrics)


def segment_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and spend per RFM segment, highest spend first."""
    return summaries.segment_spend(_wh(spark, raw_dir).rfm)


def segment_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Percentage of scored customers per RFM segment."""
    return summaries.segment_share(_wh(spark, raw_dir).rfm)


def retention_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Minimum, maximum and mean retention over all cohort cells."""
    return summaries.retention_overview(_wh(spark, raw_dir).cohort_retention)


def repurchase_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Statistics of the channel-averaged monthly repurchase rate."""
    return summaries.repurchase_overview(_wh(spark, raw_dir).monthly_metrics)


def top_product_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eight product groups with the most catalogue articles."""
    return summaries.top_product_groups(_wh(spark, raw_dir).articles)


# --- report analyses -------------------------------------------------------------

def unit_price_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total GMV, items and mean price per item."""
    return reports.unit_price_check(_wh(spark, raw_dir).fact)


def peak_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three months with the highest GMV."""
    return reports.peak_months(_wh(spark, raw_dir).monthly_metrics)


def items_per_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items per customer in each month."""
    return reports.items_per_customer(_wh(spark, raw_dir).monthly_metrics)


def monthly_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month's GMV growth against the same month a year earlier."""
    return reports.monthly_yoy(_wh(spark, raw_dir).monthly_metrics)


def period_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GMV growth, first half of 2020 against the first half of 2019."""
    return reports.period_growth(_wh(spark, raw_dir).monthly_metrics)


def channel_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GMV growth per channel between two September-to-August years."""
    return reports.channel_growth(_wh(spark, raw_dir).monthly_metrics)


def category_repurchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repurchase rate per month and product group."""
    wh = _wh(spark, raw_dir)
    return sales.category_repurchase(wh.fact, wh.articles)


def channel_switchers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who bought online and in a store within a month, and their share."""
    return sales.channel_switchers(_wh(spark, raw_dir).fact)


def channel_growth_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GMV growth per channel, split into customers, orders per customer and spend per order."""
    return reports.channel_growth_drivers(_wh(spark, raw_dir).fact)


def segment_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers moving between RFM segments from one month end to the next."""
    return segment_history.segment_transitions(_wh(spark, raw_dir).fact)


def winback_targets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers now at risk, with the best segment they had and when they last had it."""
    return segment_history.winback_targets(_wh(spark, raw_dir).fact)


def cohort_mix_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retention of each cohort beside what its mix of customers would lead one to expect."""
    wh = _wh(spark, raw_dir)
    return cohorts.cohort_mix_effect(wh.fact, wh.customers)


def department_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of departments bought together, with their lift over chance."""
    wh = _wh(spark, raw_dir)
    return affinity.department_affinity(wh.fact, wh.articles)


def purchase_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer's chance of buying again within 30 days, and whether they did."""
    return forecast.purchase_forecast(_wh(spark, raw_dir).fact)


def transaction_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing raw transactions per check; the rows themselves go to ``transaction_quarantine`` in the shared folder."""
    return audit.transaction_audit(*(raw.read_raw(spark, raw_dir, t) for t in (raw.TRANSACTIONS, raw.CUSTOMERS,
                                                                               raw.ARTICLES)),
                                   f"{session.shared_dir(spark)}/transaction_quarantine")


def repurchase_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each cohort's customers take to buy again, those still waiting included."""
    return cohorts.repurchase_survival(_wh(spark, raw_dir).fact)


def shopping_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Online purchases grouped into visits with their length, items and spend."""
    return sessions.shopping_sessions(raw.read_raw(spark, raw_dir, raw.TRANSACTIONS))


def markdown_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales in the four weeks before and after an article's price drops."""
    return markdowns.markdown_response(_wh(spark, raw_dir).fact)


def catalogue_hierarchy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact customers, items and GMV at every level of the catalogue."""
    wh = _wh(spark, raw_dir)
    return catalogue.catalogue_hierarchy(wh.fact, wh.articles)


def category_success(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether a product group lives on bestsellers, on a season or on its whole range."""
    wh = _wh(spark, raw_dir)
    return catalogue.category_success(wh.fact, wh.articles)


def period_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers of the 30 days up to every day, from stored daily summaries."""
    summaries = session.written(approx.customers_by_day(_wh(spark, raw_dir).fact), "customers-by-day")
    return approx.period_customers(summaries, approx.trailing_periods(summaries))


def purchase_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders in which at least a tenth of all customers buy from departments."""
    wh = _wh(spark, raw_dir)
    return paths.purchase_paths(wh.fact, wh.articles)


def newsletter_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much more subscribers spend than like customers without the newsletter, with an error range."""
    wh = _wh(spark, raw_dir)
    return newsletter.newsletter_effect(wh.fact, wh.customers)


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast spend of every customer in the half year and year after 2020-03-22."""
    return lifetime_value.customer_lifetime_value(_wh(spark, raw_dir).fact)


def article_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten articles for every customer that they haven't bought and may buy next."""
    return suggestions.article_suggestions(_wh(spark, raw_dir).fact)


def channel_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month and channel cells without sales, with their estimated share."""
    return reports.channel_gaps(_wh(spark, raw_dir).monthly_metrics)


def age_group_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Age bands with spend share, spend per customer and cumulative share."""
    wh = _wh(spark, raw_dir)
    return reports.age_group_profile(wh.spend, wh.customers)


def newsletter_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per membership status: subscription rate and spend uplift of subscribers."""
    wh = _wh(spark, raw_dir)
    return reports.newsletter_uplift(wh.spend, wh.customers)


def segment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per RFM segment: customer share, mean item count, spend share."""
    return reports.segment_profile(_wh(spark, raw_dir).rfm)


def retention_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean retention per month since first purchase."""
    return reports.retention_curve(_wh(spark, raw_dir).cohort_retention)


def cohort_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mature cohorts ranked by mean retention."""
    return reports.cohort_ranking(_wh(spark, raw_dir).cohort_retention)


def category_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product group: catalogue size, GMV, GMV per article and ranks."""
    wh = _wh(spark, raw_dir)
    return reports.category_efficiency(wh.articles, wh.category_monthly)


# --- warehouse -------------------------------------------------------------------------

def _work_dir(spark: SparkSession, purpose: str) -> str:
    return session.new_work_dir(spark, purpose)


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full build into a fresh folder; row count of each of the eight tables."""
    return warehouse.build_warehouse(spark, raw_dir, _work_dir(spark, "warehouse"))


def warehouse_build_sample(spark: SparkSession, raw_dir: str, n: int = 0) -> DataFrame:
    """Build on the first ``n`` transaction rows in file order (all rows when 0)."""
    return warehouse.build_warehouse(spark, raw_dir, _work_dir(spark, "warehouse"), sample=n)


def marts_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build once, then rewrite only the marts from the stored fact and dimensions."""
    out_dir = _work_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, raw_dir, out_dir)
    return warehouse.refresh_marts(spark, raw_dir, out_dir)


def fact_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the cleaned fact in its lookup layout (replace mode) and read it back."""
    out = f"{_work_dir(spark, 'fact')}/fact_transaction"
    write_fact(clean.clean_transactions(raw.read_raw(spark, raw_dir, raw.TRANSACTIONS)), out)
    return read_fact(spark, out)


def table_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count of each of the eight warehouse tables, derived from the raw inputs."""
    return warehouse.table_counts(warehouse.warehouse_tables(_wh(spark, raw_dir)))


def register_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the eight tables and two audience datasets as views; their row counts."""
    return warehouse.register_views(spark, _wh(spark, raw_dir))


# --- dashboard ---------------------------------------------------------------------

def _chart(key: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return dashboard.chart_frame(key, _wh(spark, raw_dir).table)
    run.__name__ = key
    run.__doc__ = f"Dashboard chart: {dashboard.CHARTS_BY_KEY[key].title}."
    return run


kpi_gmv = _chart("kpi_gmv")
kpi_items = _chart("kpi_items")
kpi_customers = _chart("kpi_customers")
kpi_repurchase_rate = _chart("kpi_repurchase_rate")
gmv_trend = _chart("gmv_trend")
items_customers_trend = _chart("items_customers_trend")
channel_gmv = _chart("channel_gmv")
segment_customers = _chart("segment_customers")
segment_contribution = _chart("segment_contribution")
retention_heatmap = _chart("retention_heatmap")
category_top10 = _chart("category_top10")
category_month_detail = _chart("category_month_detail")
rfm_summary = _chart("rfm_summary")
age_group_sales = _chart("age_group_sales")
audience_table = _chart("audience_table")


def _stored_datasets(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Build the warehouse once and expose its tables and datasets by name."""
    out_dir = _work_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, raw_dir, out_dir)
    stored = Warehouse(spark, stored_dir=out_dir)
    names = dashboard.DATASET_NAMES
    return {n: (spark.read.parquet(f"{out_dir}/{n}") if n in TABLES else stored.table(n))
            for n in names}


def dashboard_verify(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run every saved chart spec of ``chart_specs`` and record its outcome.

    The marts and audience datasets the specs read are derived once from the raw
    tables and kept (memory, spilling to disk) while the specs run, so no spec
    re-derives them and the fact is never rewritten just to check charts.
    """
    wh = _wh(spark, raw_dir)
    datasets = {n: wh.table(n) for n in dashboard.DATASET_NAMES}
    kept = [datasets[n].persist() for n in dashboard.DATASET_NAMES
            if n not in ("fact_transaction", "dim_customer", "dim_article")]
    try:
        return dashboard.verify_specs(spark, raw.read_raw(spark, raw_dir, raw.CHART_SPECS),
                                      datasets)
    finally:
        for df in kept:
            df.unpersist()


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the warehouse, register the datasets and recompute the fifteen charts."""
    datasets = _stored_datasets(spark, raw_dir)
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)
    return dashboard.dashboard_summary(spark, {n: spark.table(n) for n in datasets})


def metric_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A declarative metric spec: customers, spend and mean items per RFM segment and
    recency score, top 20 by customers."""
    spec = metrics.MetricSpec(
        [metrics.metric("customer_id", "COUNT_DISTINCT", "customers"), metrics.metric("monetary", "SUM", "monetary"),
         metrics.metric("frequency", "AVG", "avg_frequency")],
        groupby=["segment", "r_score"], row_limit=20)
    return metrics.run_spec(_wh(spark, raw_dir).rfm, spec)


def metric_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GMV and items by channel over store-channel days with at least ten items:
    filters apply before aggregating."""
    spec = metrics.MetricSpec(
        [metrics.metric("gmv", "SUM", "gmv"), metrics.metric("items", "SUM", "items")], groupby=["channel"],
        filters=[metrics.Filter("channel", "IN", [2]), metrics.Filter("items", ">=", 10)])
    return metrics.run_spec(_wh(spark, raw_dir).daily_sales, spec)


def metric_timeseries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily sales bucketed to months per channel: GMV, items and mean daily customers."""
    return metrics.metric_timeseries(
        _wh(spark, raw_dir).daily_sales,
        [metrics.metric("gmv", "SUM", "gmv"), metrics.metric("items", "SUM", "items"),
         metrics.metric("customers", "AVG", "avg_daily_customers")],
        time_column="date", grain="P1M", groupby=["channel"])


def inspect_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nine summary checks as text lines."""
    wh = _wh(spark, raw_dir)
    return summaries.inspect_report(wh.fact, wh.daily_sales, wh.monthly_metrics, wh.rfm,
                                    wh.cohort_retention, wh.articles)


# --- streaming -----------------------------------------------------------------------

def fact_incremental_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the transaction files into the fact table, exactly once; read it back."""
    work = _work_dir(spark, "fact-stream")
    return fact_stream.load_fact_stream(spark, raw_dir, f"{work}/fact_transaction",
                                      f"{work}/checkpoint")


def daily_sales_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily sales from totals that arriving files are added to."""
    return kept.brought_up_to_date(spark, kept.DAILY_SALES, raw_dir, _work_dir(spark, "daily-stream"))


def monthly_metrics_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly metrics from totals that arriving files are added to."""
    return kept.brought_up_to_date(spark, kept.MONTHLY_METRICS, raw_dir, _work_dir(spark, "monthly-stream"))


def rfm_base_upsert(spark: SparkSession, raw_dir: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """The per-customer table after merging every arrived file into it, about ``batch_bytes`` of files at a time."""
    return kept.brought_up_to_date(spark, kept.RFM_BASE, raw_dir, _work_dir(spark, "rfm-upsert"), max_bytes_per_trigger=batch_bytes)


def lapse_alerts_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who haven't bought for 90 days, kept right while files arrive in any order."""
    return kept.brought_up_to_date(spark, kept.LAPSE_ALERTS, raw_dir, _work_dir(spark, "lapses"))


# --- approximate -----------------------------------------------------------------------

def daily_sales_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily sales with sketched distinct customer and article counts."""
    return approx.daily_sales_approx(_wh(spark, raw_dir).fact)


def monthly_customers_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sketched distinct customers per month and channel and over the whole period."""
    return approx.monthly_customers_approx(_wh(spark, raw_dir).fact)


def rfm_cut_points_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartile cut points of recency, frequency and monetary."""
    return approx.rfm_cut_points_approx(_wh(spark, raw_dir).rfm_base)
