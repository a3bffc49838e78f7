"""The catalogue's hierarchy: sales and exact customers at every level, and why product groups earn what they do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.numeric import pct, price_sum
from martlet.operators.joins import fits_broadcast

#: Catalogue columns from the widest level to the narrowest, and their names in the result.
LEVELS = {"index_group_name": "index_group", "index_name": "index_name", "section_name": "section",
          "department_name": "department"}


def _known(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``fact`` with the columns of ``catalogue``, without articles that it doesn't have."""
    return fact.join(F.broadcast(catalogue) if fits_broadcast(catalogue) else catalogue, "article_id")


def catalogue_hierarchy(fact: DataFrame, articles: DataFrame) -> DataFrame:
    """Customers, items and GMV of every node, from the whole range (level 0) to its departments (level 4).

    A customer counts once in every node that they bought from. Sales are first
    reduced to a row per customer and department. With a customer's rows together,
    all levels follow without another shuffle by customer.
    """
    names = list(LEVELS.values())
    catalogue = articles.select("article_id", *[F.col(c).alias(n) for c, n in LEVELS.items()])
    bought = (_known(fact.select("customer_id", "article_id", "price"), catalogue).groupBy("customer_id", *names)
              .agg(F.count(F.lit(1)).alias("items"), price_sum("price").alias("spend")))
    level = F.explode(F.sequence(F.lit(0), F.lit(len(names)))).alias("level")
    nodes = (bought.repartition("customer_id").select("*", level)
             .select("customer_id", "level", "items", "spend",
                     *[F.when(F.col("level") > i, F.col(n)).alias(n) for i, n in enumerate(names)]))
    totals = [F.sum("items").cast("long").alias("items"), F.sum("spend").alias("spend")]
    return (nodes.groupBy("customer_id", "level", *names).agg(*totals)
            .groupBy("level", *names).agg(F.count(F.lit(1)).alias("customers"), *totals)
            .select("level", *names, "customers", "items", F.col("spend").cast("double").alias("gmv")))


def category_success(fact: DataFrame, articles: DataFrame, first_day: str = "2018-09-23", last_day: str = "2020-09-22",
                     bestsellers: int = 10, season: int = 3) -> DataFrame:
    """Per product group, its GMV per article and what it rests on, in percent.

    ``sold_share`` of its articles were sold between the two days.
    ``bestseller_share`` of its GMV comes from the ``bestsellers`` percent of its
    articles that sold best, and ``season_share`` from its ``season`` strongest
    calendar months, equal months of several years taken together.
    """
    catalogue = articles.select("article_id", F.col("product_group_name").alias("product_group"))
    sold = (_known(fact.where(F.col("t_dat").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), catalogue)
            .groupBy("product_group", "article_id", F.month("t_dat").alias("month"))
            .agg(F.coalesce(price_sum("price"), F.lit(0)).alias("spend")))

    def strongest(by: str, most: F.Column) -> DataFrame:
        """GMV of each group's best ``by``: as many as ``most`` says."""
        best = Window.partitionBy("product_group").orderBy(F.desc("spend"))
        return (sold.groupBy("product_group", by).agg(F.sum("spend").alias("spend")).join(sizes, "product_group")
                .withColumn("_rank", F.row_number().over(best)).groupBy("product_group")
                .agg(F.sum(F.when(F.col("_rank") <= most, F.col("spend"))).alias(f"top_{by}"),
                     F.count(F.lit(1)).alias(f"all_{by}"), F.sum("spend").alias(f"gmv_{by}")))

    sizes = F.broadcast(catalogue.groupBy("product_group").agg(F.count(F.lit(1)).alias("articles")))
    top = F.ceil(F.col("articles") * bestsellers / F.lit(100))
    gmv = F.coalesce("gmv_article_id", F.lit(0))
    return (sizes.join(strongest("article_id", top), "product_group", "left")
            .join(strongest("month", F.lit(season)), "product_group", "left")
            .select("product_group", (gmv.cast("double") / F.col("articles")).alias("gmv_per_article"),
                    pct(F.coalesce("all_article_id", F.lit(0)), "articles").alias("sold_share"),
                    pct("top_article_id", F.nullif(gmv, F.lit(0))).alias("bestseller_share"),
                    pct("top_month", F.nullif(gmv, F.lit(0))).alias("season_share")))
