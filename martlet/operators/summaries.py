"""Summary checks printed after a build, for comparison with the dashboard.

Each check is a small aggregation over a mart (only :func:`totals` reads the
fact). Windows without a partition appear only over already aggregated rows
whose count is bounded by the calendar or the category list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.labels import channel_name_of
from martlet.functions.numeric import cents, money, money_sum, price_sum, ratio_round
from martlet.functions.windows import all_rows



def totals(fact: DataFrame, monthly: DataFrame) -> DataFrame:
    """Three text rows: exact GMV to 4 places, items, and true distinct customers."""
    gmv = fact.agg(F.round(price_sum("price"), 4).cast("string").alias("value")) \
        .select(F.lit("gmv").alias("metric"), "value")
    items = monthly.agg(F.sum("items").cast("long").cast("string").alias("value")) \
        .select(F.lit("items").alias("metric"), "value")
    customers = fact.agg(F.countDistinct("customer_id").cast("string").alias("value")) \
        .select(F.lit("customers").alias("metric"), "value")
    return gmv.unionByName(items).unionByName(customers)


def channel_share(daily: DataFrame, names: dict[int, str] | None = None) -> DataFrame:
    """Each channel's share of GMV from the rounded daily values, as a number and as text."""
    per_channel = daily.groupBy("channel").agg(F.sum(cents("gmv")).alias("_cents"))
    share = ratio_round("_cents", F.sum("_cents").over(all_rows()), 2)
    return per_channel.select(
        "channel", channel_name_of(F.col("channel"), names).alias("channel_name"),
        share.alias("gmv_share")) \
        .withColumn("gmv_share_text", F.format_string("%.2f%%", F.col("gmv_share")))


def month_range(monthly: DataFrame) -> DataFrame:
    """First and last month with sales and the number of distinct months."""
    return monthly.agg(F.min("month_date").alias("first_month"),
                       F.max("month_date").alias("last_month"),
                       F.countDistinct("month_date").alias("months"))


def month_totals(monthly: DataFrame) -> DataFrame:
    """Channel-summed GMV (exact cents), items and per-channel customers per month."""
    return monthly.groupBy("month_date").agg(
        F.sum(cents("gmv")).alias("gmv_cents"),
        F.sum("items").cast("long").alias("items"),
        F.sum("customers").cast("long").alias("customers"))


def from_cents(c: F.Column) -> F.Column:
    """Whole cents back to a money double."""
    return (c.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")).cast("double")


def edge_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Channel-summed totals of the first ``n`` and last ``n`` months, each month once."""
    per_month = month_totals(monthly)
    first = F.row_number().over(Window.orderBy(F.col("month_date").asc()))
    last = F.row_number().over(Window.orderBy(F.col("month_date").desc()))
    return (per_month.withColumn("_a", first).withColumn("_z", last)
            .where((F.col("_a") <= n) | (F.col("_z") <= n))
            .select("month_date", from_cents(F.col("gmv_cents")).alias("gmv"),
                    "items", "customers"))


def segment_spend(rfm: DataFrame) -> DataFrame:
    """Customers and exact spend per segment, highest spend first."""
    return (rfm.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money_sum("monetary").alias("_m"))
            .select("segment", "customers", F.col("_m").cast("double").alias("monetary"))
            .orderBy(F.col("monetary").desc_nulls_last(), F.col("segment").asc_nulls_last()))


def segment_share(rfm: DataFrame) -> DataFrame:
    """Percentage of scored customers per segment, largest first."""
    return (rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .select("segment", "customers",
                    ratio_round("customers", F.sum("customers").over(all_rows()), 2)
                    .alias("customer_share"))
            .orderBy(F.col("customers").desc(), F.col("segment").asc_nulls_last()))


def retention_overview(cohorts: DataFrame) -> DataFrame:
    """Minimum, maximum and unweighted mean retention over all cohort cells."""
    return cohorts.agg(F.min("retention_rate").alias("min_rate"),
                       F.max("retention_rate").alias("max_rate"),
                       ratio_round(F.sum(cents("retention_rate")),
                                   F.count("retention_rate") * 100, 2, scale=1).alias("avg_rate"))


def repurchase_overview(monthly: DataFrame) -> DataFrame:
    """Statistics over months of the channel-averaged monthly repurchase rate."""
    per_month = monthly.groupBy("month_date").agg(
        F.avg(money("repurchase_rate")).alias("r"))
    return per_month.agg(
        F.round(F.min("r"), 2).cast("double").alias("min_rate"),
        F.round(F.max("r"), 2).cast("double").alias("max_rate"),
        F.round(F.avg("r"), 2).cast("double").alias("avg_rate"))


def top_product_groups(articles: DataFrame, n: int = 8) -> DataFrame:
    """Product groups with the most catalogue articles, sold or not."""
    return (articles.groupBy("product_group_name").agg(F.count(F.lit(1)).alias("articles"))
            .orderBy(F.col("articles").desc(), F.col("product_group_name").asc_nulls_last())
            .limit(n))


def _as_lines(check: int, title: str, df: DataFrame) -> DataFrame:
    """Render a summary's rows as text lines ``check, title, line``."""
    text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
                                for c in df.columns])
    return df.select(F.lit(check).alias("check"), F.lit(title).alias("title"),
                     text.alias("line"))


def inspect_report(fact: DataFrame, daily: DataFrame, monthly: DataFrame, rfm: DataFrame,
                   cohorts: DataFrame, articles: DataFrame) -> DataFrame:
    """The nine summary checks as text lines, for printing after a build."""
    parts = [
        ("totals", totals(fact, monthly)),
        ("channel share of GMV", channel_share(daily).select("channel_name", "gmv_share_text")),
        ("month range", month_range(monthly)),
        ("first and last three months", edge_months(monthly)),
        ("RFM segments by spend", segment_spend(rfm)),
        ("RFM segment shares", segment_share(rfm)),
        ("retention overview", retention_overview(cohorts)),
        ("repurchase overview", repurchase_overview(monthly)),
        ("top product groups", top_product_groups(articles)),
    ]
    out = None
    for i, (title, df) in enumerate(parts, start=1):
        lines = _as_lines(i, title, df)
        out = lines if out is None else out.unionByName(lines)
    return out


def print_report(report: DataFrame) -> None:
    """Print the report (a few dozen lines) grouped by check."""
    current = None
    for row in report.orderBy("check").collect():
        if row["check"] != current:
            current = row["check"]
            print(f"\n== {row['check']}. {row['title']}")
        print("  " + row["line"])
