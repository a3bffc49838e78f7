"""Analyses of the written report: growth, gaps, audience value and cohort quality.

All inputs are marts; money sums are exact sums of the marts' 2-place values,
carried as whole cents so that every growth rate and share is rounded exactly.
Growth is ``100 * (current - base) / base``, NULL when the base is missing or
zero. Windows without a partition run only over per-month, per-band, per-cohort
or per-group rows, whose number does not grow with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import ym_number
from martlet.functions.labels import age_group_of, member_of
from martlet.functions.numeric import (
    cents, growth_round, mean_round, price_sum, ratio_round, round_half_away,
)
from martlet.operators.summaries import from_cents, month_totals
from martlet.functions.windows import all_rows



def unit_price_check(fact: DataFrame) -> DataFrame:
    """Total GMV (2 places), items, and GMV per item (4 places) over the whole fact."""
    agg = fact.agg(price_sum("price").alias("_s"), F.count(F.lit(1)).alias("items"))
    return agg.select(round_half_away("_s", 2).alias("gmv"), "items",
                      mean_round("_s", "items", 4).alias("unit_price"))


def peak_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with the highest channel-summed GMV."""
    return (month_totals(monthly)
            .orderBy(F.col("gmv_cents").desc_nulls_last(), F.col("month_date").asc())
            .limit(n)
            .select("month_date", from_cents(F.col("gmv_cents")).alias("gmv")))


def items_per_customer(monthly: DataFrame) -> DataFrame:
    """Items per (per-channel) customer in each month, 2 places."""
    return month_totals(monthly).select(
        "month_date", "items", "customers",
        ratio_round("items", "customers", 2, scale=1).alias("items_per_customer"))


def monthly_yoy(monthly: DataFrame) -> DataFrame:
    """GMV growth of each month against the same calendar month a year earlier.

    The prior month is found by date (12 calendar months back), never by
    position, so a missing month gives NULL rather than a wrong base.
    """
    cur = month_totals(monthly).select("month_date", "gmv_cents")
    prior = cur.select(F.add_months("month_date", 12).alias("month_date"),
                       F.col("gmv_cents").alias("prior_cents"))
    return (cur.join(prior, "month_date", "left")
            .select("month_date", from_cents(F.col("gmv_cents")).alias("gmv"),
                    from_cents(F.col("prior_cents")).alias("gmv_prior"),
                    growth_round("gmv_cents", "prior_cents").alias("yoy_growth")))


def _in(col: F.Column, period: tuple[str, str]) -> F.Column:
    start, end = period
    return (col >= F.lit(start).cast("date")) & (col <= F.lit(end).cast("date"))


FIRST_HALF_2019 = ("2019-01-01", "2019-06-30")
FIRST_HALF_2020 = ("2020-01-01", "2020-06-30")
YEAR_2018_19 = ("2018-09-01", "2019-08-31")
YEAR_2019_20 = ("2019-09-01", "2020-08-31")


def period_growth(monthly: DataFrame, base: tuple[str, str] = FIRST_HALF_2019,
                  current: tuple[str, str] = FIRST_HALF_2020,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """GMV in two inclusive month ranges and the growth between them."""
    md = F.col("month_date")
    sums = [F.sum(F.when(_in(md, base), cents("gmv"))).alias("_b"),
            F.sum(F.when(_in(md, current), cents("gmv"))).alias("_c")]
    agg = monthly.groupBy(*by).agg(*sums) if by else monthly.agg(*sums)
    return agg.select(*by, from_cents(F.col("_b")).alias("base_gmv"),
                      from_cents(F.col("_c")).alias("current_gmv"),
                      growth_round("_c", "_b").alias("growth"))


def channel_growth(monthly: DataFrame, base: tuple[str, str] = YEAR_2018_19,
                   current: tuple[str, str] = YEAR_2019_20) -> DataFrame:
    """GMV growth per channel between two September-to-August years."""
    return period_growth(monthly, base, current, by=("channel",))


def channel_growth_drivers(fact: DataFrame, base: tuple[str, str] = YEAR_2018_19,
                           current: tuple[str, str] = YEAR_2019_20) -> DataFrame:
    """GMV growth per channel, split into customers, orders per customer and spend per order.

    An order is what a customer bought in the channel on one day. Channels without
    a row in one of the periods have no growth.
    """
    day = F.col("t_dat")
    period = F.when(_in(day, base), "base").when(_in(day, current), "now")
    customers = (fact.withColumns({"channel": F.col("sales_channel_id"), "period": period}).where("period is not null")
                 .groupBy("channel", "customer_id", "period")
                 .agg(price_sum("price").alias("spend"), F.countDistinct("t_dat").alias("orders")))
    totals = customers.groupBy("channel").agg(*[
        F.sum(F.when(F.col("period") == p, value)).alias(f"{name}_{p}") for p in ("base", "now")
        for name, value in (("gmv", F.col("spend")), ("customers", F.lit(1)), ("orders", F.col("orders")))])

    def change(now: F.Column, before: F.Column) -> F.Column:
        return F.round(F.try_divide(F.lit(100.0) * (now - before), before), 2) + F.lit(0.0)

    gmv, before = F.col("gmv_now").cast("double"), F.col("gmv_base").cast("double")
    old, new = F.col("orders_base") * F.col("customers_now"), F.col("orders_now") * F.col("customers_base")
    both = F.col("orders_base").isNotNull() & F.col("orders_now").isNotNull()
    return totals.select("channel", *[F.when(both, value).alias(name) for name, value in (
        ("gmv_growth", change(gmv, before)),
        ("customers_growth", growth_round("customers_now", "customers_base")),
        ("orders_per_customer_growth", growth_round(new, old)),
        ("spend_per_order_growth", change(gmv / F.col("orders_now"), before / F.col("orders_base"))))])


def channel_gaps(monthly: DataFrame) -> DataFrame:
    """Month x channel cells with no sales inside the data's span, with the estimated
    share of the channel each misses (mean observed month / observed total).

    The grid is built per channel by expanding the span into its months, so no
    cross product is formed; the span comes from a window over one row per channel.
    """
    per_channel = monthly.groupBy("channel").agg(
        F.min("month_date").alias("_first"), F.max("month_date").alias("_last"),
        F.sum(cents("gmv")).alias("_cents"), F.count("gmv").alias("_months"))
    span = per_channel.select(
        "channel", "_cents", "_months",
        F.min("_first").over(all_rows()).alias("_start"),
        F.max("_last").over(all_rows()).alias("_end"))
    grid = span.select("channel", "_cents", "_months", F.explode(
        F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month_date"))
    gaps = grid.join(monthly.select("month_date", "channel"), ["month_date", "channel"],
                     "left_anti")
    # mean / total = (total / months) / total, rounded exactly.
    return gaps.select("month_date", "channel",
                       ratio_round("_cents", F.col("_cents") * F.col("_months"), 2)
                       .alias("est_share"))


def _bands(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    dim = customers.select("customer_id", "age")
    return (rfm.select("customer_id", "monetary").join(dim, "customer_id")
            .groupBy(age_group_of(F.col("age")).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(cents("monetary")).alias("_cents")))


def age_group_profile(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Age bands with spend share, spend per customer and cumulative share by spend."""
    bands = _bands(rfm, customers)
    total = F.sum("_cents").over(all_rows())
    running = F.sum("_cents").over(
        Window.orderBy(F.col("_cents").desc_nulls_last(), F.col("age_group").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return bands.select(
        "age_group", "customers",
        round_half_away(F.col("_cents").cast("decimal(38,0)") / 100, 0).alias("spend"),
        ratio_round("_cents", total, 2).alias("spend_share"),
        ratio_round("_cents", F.col("customers") * 100, 2, scale=1).alias("spend_per_customer"),
        ratio_round(running, total, 2).alias("cum_share"))


def newsletter_uplift(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Per membership value: subscription rate, spend per customer on each side, uplift."""
    dim = customers.select("customer_id", "club_member_status", "FN")
    joined = rfm.select("customer_id", "monetary").join(dim, "customer_id")
    sub = F.col("FN") == 1
    agg = joined.groupBy(member_of(F.col("club_member_status")).alias("member")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(sub).alias("_n1"),
        F.count_if(~sub).alias("_n0"),
        F.sum(F.when(sub, cents("monetary"))).alias("_s1"),
        F.sum(F.when(~sub, cents("monetary"))).alias("_s0"))
    s1, s0 = F.col("_s1").cast("decimal(38,0)"), F.col("_s0").cast("decimal(38,0)")
    n1, n0 = F.col("_n1").cast("decimal(38,0)"), F.col("_n0").cast("decimal(38,0)")
    return agg.select(
        "member", "customers",
        ratio_round("_n1", "customers", 2).alias("subscribed_rate"),
        ratio_round("_s1", n1 * 100, 2, scale=1).alias("spend_subscribed"),
        ratio_round("_s0", n0 * 100, 2, scale=1).alias("spend_unsubscribed"),
        # (s1/n1 - s0/n0) / (s0/n0) = (s1*n0 - s0*n1) / (s0*n1)
        ratio_round(s1 * n0 - s0 * n1, s0 * n1, 2).alias("uplift"))


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: share of customers, mean item count and share of spend."""
    agg = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").alias("_f"),
        F.sum(cents("monetary")).alias("_cents"))
    return agg.select(
        "segment", "customers",
        ratio_round("customers", F.sum("customers").over(all_rows()), 2).alias("customer_share"),
        ratio_round("_f", "customers", 2, scale=1).alias("avg_frequency"),
        ratio_round("_cents", F.sum("_cents").over(all_rows()), 2).alias("spend_share"))


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Unweighted mean retention per month index over the cohorts that have a cell."""
    return cohorts.groupBy("month_index").agg(
        F.count(F.lit(1)).alias("cohorts"),
        ratio_round(F.sum(cents("retention_rate")), F.count("retention_rate") * 100, 2,
                    scale=1).alias("avg_retention"))


def cohort_ranking(cohorts: DataFrame, min_months: int = 12) -> DataFrame:
    """Rank cohorts at least ``min_months`` older than the last active month by mean
    retention (month 0 included); equal means share a rank."""
    with_month = cohorts.withColumn("_m", ym_number(F.col("cohort_ym")))
    last = F.max(F.col("_m") + F.col("month_index")).over(all_rows())
    per_cohort = (with_month.withColumn("_last", last)
                  .groupBy("cohort_ym", "_m", "_last")
                  .agg(F.sum(cents("retention_rate")).alias("_cents"),
                       F.count("retention_rate").alias("_cells")))
    mature = per_cohort.where(F.col("_m") <= F.col("_last") - min_months)
    mean = F.col("_cents").cast("decimal(20,0)") / F.col("_cells").cast("decimal(10,0)")
    return (mature.withColumn("_mean", mean).select(
        "cohort_ym",
        ratio_round("_cents", F.col("_cells") * 100, 2, scale=1).alias("avg_retention"),
        F.rank().over(Window.orderBy(F.col("_mean").desc())).cast("int").alias("retention_rank")))


def category_efficiency(articles: DataFrame, category: DataFrame) -> DataFrame:
    """Per catalogue product group: size, GMV, GMV per article and both ranks."""
    size = articles.groupBy(F.col("product_group_name").alias("product_group")) \
        .agg(F.count(F.lit(1)).alias("articles"))
    gmv = category.groupBy("product_group").agg(F.sum(cents("gmv")).alias("_cents"))
    joined = size.join(gmv, "product_group", "left") \
        .withColumn("_cents", F.coalesce(F.col("_cents"), F.lit(0)))
    return joined.select(
        "product_group", "articles",
        from_cents(F.col("_cents")).alias("gmv"),
        ratio_round("_cents", F.col("articles") * 100, 4, scale=1).alias("gmv_per_article"),
        F.rank().over(Window.orderBy(F.col("articles").desc())).cast("int").alias("rank_articles"),
        F.rank().over(Window.orderBy(F.col("_cents").desc())).cast("int").alias("rank_gmv"))
