"""Sales marts: daily sales, customer months, monthly metrics and category sales.

All of them aggregate the fact table, which holds one row per item sold; rows
are never deduplicated, since identical rows are separate sales. Aggregations
combine partial results inside each task before any shuffle, so a customer or
article holding a large share of all rows costs one row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import month_start, ym_label
from martlet.functions.ids import packed, unpacked
from martlet.functions.numeric import mean_round, price_sum, ratio_round, round_half_away
from martlet.operators.joins import fits_broadcast


def _items() -> F.Column:
    """Row count: every item sold, repeats and NULL prices included."""
    return F.count(F.lit(1))


def _on_days(rows: DataFrame, who: Column, label: str) -> DataFrame:
    """A row per day, channel and ``who`` active on it. Only a month's days, as bits, are shuffled with each ``who``."""
    month = F.trunc("t_dat", "month").alias("month")
    held = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("days", d) == 1)
    # Rows without a day make a day of their own.
    days = F.when(F.col("month").isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.transform(held, lambda d: F.date_add("month", d - 1)))
    return (rows.where(who.isNotNull()).groupBy(month, F.col("sales_channel_id").alias("channel"), who.alias("who"))
            .agg(F.expr("bit_or(shiftleft(1, day(t_dat)))").alias("days"))
            .select(F.explode(days).alias("date"), "channel", F.lit(1).alias(label)))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per day and channel: GMV, items, distinct customers and articles, mean price.

    ``gmv`` is the exact sum of prices rounded to 2 places (NULL prices skipped);
    ``items`` counts every row; ``avg_price`` is the mean of non-NULL prices.
    """
    sold = (fact.groupBy(F.col("t_dat").alias("date"), F.col("sales_channel_id").alias("channel"))
            .agg(price_sum("price").alias("spend"), _items().alias("items"), F.count("price").alias("priced")))
    parts = sold.unionByName(_on_days(fact, packed("customer_id"), "customers"), allowMissingColumns=True).unionByName(
        _on_days(fact, F.col("article_id"), "articles"), allowMissingColumns=True)
    return (parts.groupBy("date", "channel")
            .agg(F.sum("spend").alias("_spend"), F.sum("items").alias("items"), F.count("customers").alias("customers"),
                 F.count("articles").alias("articles"), F.sum("priced").alias("_priced"))
            .select("date", "channel",
                    round_half_away("_spend", 2).alias("gmv"),
                    "items", "customers", "articles",
                    mean_round("_spend", "_priced", 2).alias("avg_price")))


def _customer_month_spend(fact: DataFrame) -> DataFrame:
    """Item count and exact spend per month, channel and packed customer id (decimal spend)."""
    return (fact.groupBy(month_start(F.col("t_dat")).alias("month_date"),
                         F.col("sales_channel_id").alias("channel"),
                         packed("customer_id").alias("customer"))
            .agg(_items().alias("n"), price_sum("price").alias("spend")))


def customer_months(fact: DataFrame) -> DataFrame:
    """Item count ``n`` and unrounded spend ``customer_gmv`` per month, channel, customer."""
    return _customer_month_spend(fact).select(
        "month_date", "channel", unpacked("customer").alias("customer_id"), "n",
        F.col("spend").cast("double").alias("customer_gmv"))


def monthly_metrics(fact: DataFrame, min_items: int = 2) -> DataFrame:
    """Per month and channel: GMV, items, customers, repeat customers, repurchase rate.

    A repeat customer bought at least ``min_items`` items in that same month and
    channel; one item in each channel is not a repeat. The rate is
    ``100 * repeat_customers / customers`` rounded half up to 2 places.
    """
    per_customer = _customer_month_spend(fact)
    return (per_customer.groupBy("month_date", "channel")
            .agg(F.sum("spend").alias("_spend"),
                 F.sum("n").alias("items"),
                 F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= min_items).alias("repeat_customers"))
            .select("month_date", "channel",
                    round_half_away("_spend", 2).alias("gmv"),
                    F.col("items").cast("long").alias("items"),
                    "customers",
                    F.col("repeat_customers").cast("long").alias("repeat_customers"),
                    ratio_round("repeat_customers", "customers", 2)
                    .alias("repurchase_rate")))


def category_monthly(fact: DataFrame, articles: DataFrame,
                     max_broadcast_rows: int | None = None) -> DataFrame:
    """Per month, product group and department: GMV, items and distinct customers.

    Only articles known to the catalogue count (inner join on the exact
    ``article_id`` text). Pairs of group and department get numbers. Customers are
    counted from the set of numbers each of them bought from in a month, so an id
    is shuffled once a month and not once a category. A catalogue within the
    broadcast limit is sent to every task; a larger one is joined with the sales
    summed by month and article, and with the customers.
    """
    names = ["product_group_name", "department_name"]
    catalogue = articles.select("article_id", *names)
    small = fits_broadcast(catalogue, max_broadcast_rows)
    categories = catalogue.select(*[F.col(n).alias(f"_{n}") for n in names]).distinct().withColumn(
        "category", F.row_number().over(Window.orderBy(*[f"_{n}" for n in names])))
    if small:
        categories = F.broadcast(categories)
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]
    known = catalogue.join(categories, same[0] & same[1]).select("article_id", "category")
    month = month_start(F.col("t_dat")).alias("month_date")
    sold = fact.select(month, "article_id", "price")
    if small:
        known = F.broadcast(known)
        totals = sold.join(known, "article_id").groupBy("month_date", "category").agg(
            price_sum("price").alias("spend"), _items().alias("items"))
    else:
        totals = (sold.groupBy("month_date", "article_id").agg(price_sum("price").alias("spend"), _items().alias("items"))
                  .join(known, "article_id").select("month_date", "category", "spend", "items"))
    customers = (fact.where("customer_id IS NOT NULL").select(month, "article_id", packed("customer_id").alias("customer"))
                 .join(known, "article_id").groupBy("month_date", "customer").agg(F.collect_set("category").alias("categories"))
                 .select("month_date", F.explode("categories").alias("category"), F.lit(1).alias("customers")))
    return (totals.unionByName(customers, allowMissingColumns=True).groupBy("month_date", "category")
            .agg(F.sum("spend").alias("_spend"), F.sum("items").alias("items"), F.count("customers").alias("customers"))
            .join(categories, "category")
            .select(ym_label(F.col("month_date")).alias("month"), "month_date",
                    F.col("_product_group_name").alias("product_group"), F.col("_department_name").alias("department"),
                    round_half_away("_spend", 2).alias("gmv"), "items", "customers"))


def category_repurchase(fact: DataFrame, articles: DataFrame, min_items: int = 2) -> DataFrame:
    """Per month and product group: customers, repeat customers and repurchase rate.

    A repeat customer bought at least ``min_items`` items of that group in that
    month through one channel. Articles unknown to the catalogue don't count.
    """
    catalogue = articles.select("article_id", F.col("product_group_name").alias("product_group"))
    if fits_broadcast(catalogue):
        catalogue = F.broadcast(catalogue)
    return (fact.select(month_start(F.col("t_dat")).alias("month_date"), "article_id", "customer_id",
                        "sales_channel_id")
            .join(catalogue, "article_id")
            .groupBy("month_date", "product_group", "customer_id", "sales_channel_id").agg(_items().alias("n"))
            .groupBy("month_date", "product_group", "customer_id").agg(F.max("n").alias("n"))
            .groupBy("month_date", "product_group")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= min_items).alias("repeat_customers"))
            .withColumn("repurchase_rate", ratio_round("repeat_customers", "customers", 2)))


def channel_switchers(fact: DataFrame, channels: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per month: customers, those active in both ``channels``, and their share in percent."""
    first, second = (F.bool_or(F.col("sales_channel_id").eqNullSafe(c)) for c in channels)
    return (fact.groupBy(month_start(F.col("t_dat")).alias("month_date"), "customer_id")
            .agg((first & second).alias("switched"))
            .groupBy("month_date")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("switched").alias("switchers"))
            .withColumn("switcher_share", ratio_round("switchers", "customers", 2)))
