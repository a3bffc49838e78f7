"""How an article's sales respond when its price drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.numeric import money


def markdown_response(fact: DataFrame, drop_percent: int = 10, days: int = 28) -> DataFrame:
    """One row per article, channel and day on which the price fell by ``drop_percent`` or more.

    A day's price is the middle one of its prices, the lower of two; days without a
    price are passed over. ``items_before`` and ``items_after`` count all sales in
    the ``days`` before the markdown and in those that begin with it. Markdowns for
    which the data doesn't cover both periods are left out.
    """
    priced = fact.withColumn("_price", F.when(~F.isnan("price"), F.col("price")))
    daily = priced.groupBy("article_id", F.col("sales_channel_id").alias("channel"), "t_dat").agg(
        F.count(F.lit(1)).alias("items"), F.expr("percentile_disc(0.5) within group (order by _price)").alias("price_after"))
    first, last = fact.agg(F.min("t_dat"), F.max("t_dat")).first()
    by_day = Window.partitionBy("article_id", "channel").orderBy(F.datediff("t_dat", F.lit("1970-01-01").cast("date")))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    changes = daily.select(
        "article_id", "channel", F.col("t_dat").alias("markdown_date"),
        F.last("price_after", ignorenulls=True).over(earlier).alias("price_before"), "price_after",
        F.coalesce(F.sum("items").over(by_day.rangeBetween(-days, -1)), F.lit(0)).alias("items_before"),
        F.sum("items").over(by_day.rangeBetween(0, days - 1)).alias("items_after"))
    return changes.where(
        (F.col("price_after") < F.col("price_before"))
        & (money("price_after") * 100 <= money("price_before") * (100 - drop_percent))
        & (F.date_sub("markdown_date", days) >= F.lit(first)) & (F.date_add("markdown_date", days - 1) <= F.lit(last)))
