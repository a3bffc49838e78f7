"""Approximate distinct counts and quantiles for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task builds a fixed-size sketch per group and sketches merge, so no set of ids
is ever materialised. Money and item counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import month_start
from martlet.functions.numeric import mean_round, price_sum, round_half_away
from martlet.operators.rfm import rfm_cut_points_approx

__all__ = ["customers_by_day", "daily_sales_approx", "monthly_customers_approx", "period_customers",
           "rfm_cut_points_approx", "trailing_periods"]


def daily_sales_approx(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily sales per channel with sketched customer and article counts.

    ``rsd`` is the sketch's relative standard deviation (0.005 keeps counts below
    50 within one of the exact count); GMV, items and the mean price are exact.
    """
    return (fact.groupBy(F.col("t_dat").alias("date"),
                         F.col("sales_channel_id").alias("channel"))
            .agg(price_sum("price").alias("_spend"),
                 F.count(F.lit(1)).alias("items"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("article_id", rsd).alias("articles"),
                 F.count("price").alias("_priced"))
            .select("date", "channel", round_half_away("_spend", 2).alias("gmv"), "items",
                    "customers", "articles", mean_round("_spend", "_priced", 2).alias("avg_price")))


def monthly_customers_approx(fact: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Sketched distinct customers per month and channel, plus one all-period row.

    Both groupings come from one pass over the fact (grouping sets); the
    all-period row has NULL month and channel.
    """
    keyed = fact.select(month_start(F.col("t_dat")).alias("month_date"),
                        F.col("sales_channel_id").alias("channel"), "customer_id")
    return (keyed.groupingSets([["month_date", "channel"], []], "month_date", "channel")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.approx_count_distinct("customer_id", rsd).alias("customers"))
            .select("month_date", "channel", "items", "customers"))


def customers_by_day(fact: DataFrame, precision: int = 14) -> DataFrame:
    """``day`` and a ``sketch`` of its customers: the summary that :func:`period_customers` reads.

    A sketch takes up to 2^``precision`` bytes, whatever the number of customers. At 14
    its counts are off by 0.8 percent as a rule, and nearly exact for small sets.
    """
    return fact.groupBy(F.col("t_dat").alias("day")).agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))


def trailing_periods(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day covered by ``summaries`` the period of ``days`` that ends with it."""
    ends = summaries.agg(F.sequence(F.min("day"), F.max("day")).alias("ends")).select(F.explode("ends").alias("to_date"))
    return ends.select(F.date_sub("to_date", days - 1).alias("from_date"), "to_date")


def period_customers(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct customers of every period (``from_date`` to ``to_date``, both included), from daily summaries alone.

    A customer of several days counts once: the sketches of a period's days are
    merged, not their counts. Periods without sales have 0; repeated ones come back once.
    """
    periods = periods.select("from_date", "to_date").distinct()
    days = periods.select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("day"))
    return (days.join(summaries, "day").groupBy("from_date", "to_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))
            .join(periods, ["from_date", "to_date"], "right")
            .select("from_date", "to_date", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))
