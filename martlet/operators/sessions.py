"""Online purchases grouped into shopping visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.numeric import price_sum

ONLINE = 1


def _merged(visits: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join visits of equal ``keys`` that begin less than the gap after the one before has ended."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    before = F.lag("session_end").over(order)
    opens = before.isNull() | (F.col("session_start") >= before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    return (visits.withColumn("_opens", opens.cast("long"))
            .withColumn("_session", F.sum("_opens").over(order))
            .groupBy(*keys, "_session").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                            F.sum("items").alias("items"), F.sum("spend").alias("spend")))


def shopping_sessions(transactions: DataFrame, gap_minutes: int = 30, channel: int = ONLINE) -> DataFrame:
    """One row per visit: raw online rows of a customer, each less than the gap after the one before.

    ``minutes`` lie between the first and last purchase. Visits are formed within
    each day first and then joined across midnight, so a customer with a large share
    of all rows is spread over as many tasks as there are days.
    """
    moment = F.col("t_dat").cast("timestamp_ntz")
    moments = (transactions.where(F.col("sales_channel_id") == channel)
               .groupBy("customer_id", F.to_date(moment).alias("_day"), moment.alias("session_start"))
               .agg(F.count(F.lit(1)).alias("items"), price_sum("price").alias("spend"))
               .withColumn("session_end", F.col("session_start")))
    visits = _merged(_merged(moments, ["customer_id", "_day"], gap_minutes), ["customer_id"], gap_minutes)
    seconds = (F.col("session_end") - F.col("session_start")).cast("interval second").cast("decimal(20,6)")
    return visits.select("customer_id", "session_start", "session_end", (seconds.cast("double") / 60).alias("minutes"),
                         F.col("items").cast("long").alias("items"), F.col("spend").cast("double").alias("spend"))
