"""Departments that are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.windows import all_rows
from martlet.operators.joins import fits_broadcast


def department_affinity(fact: DataFrame, articles: DataFrame) -> DataFrame:
    """Pairs of departments with the baskets that hold both and their lift over chance.

    A basket is what one customer bought in one channel on one day. Baskets are
    reduced to their set of departments, and equal sets are counted before pairs are
    formed, so the pairs depend on the catalogue and not on how much a customer buys.
    """
    catalogue = articles.select("article_id", F.col("department_name").alias("department"))
    if fits_broadcast(catalogue):
        catalogue = F.broadcast(catalogue)
    sets = (fact.select("customer_id", "sales_channel_id", "t_dat", "article_id").join(catalogue, "article_id")
            .groupBy("customer_id", "sales_channel_id", "t_dat")
            .agg(F.sort_array(F.collect_set("department")).alias("held"))
            .groupBy("held").agg(F.count("*").alias("n")))
    # Each department also pairs with itself, which counts its baskets; the pair of NULLs counts all.
    counted = (sets.select("held", "n", F.posexplode(F.concat("held", F.array(F.lit(None)))).alias("at", "a"))
               .select("n", "a", F.explode(F.when(F.col("a").isNull(), F.array(F.lit(None).cast("string")))
                                           .otherwise(F.slice("held", F.col("at") + 1, F.size("held")))).alias("b"))
               .groupBy("a", "b").agg(F.sum("n").alias("baskets")))

    def own(side: str) -> F.Column:
        return F.max(F.when(F.col("a") == F.col("b"), F.col("baskets"))).over(Window.partitionBy(side))

    total = F.max(F.when(F.col("a").isNull(), F.col("baskets"))).over(all_rows())
    return (counted.withColumns({"in_a": own("a"), "in_b": own("b"), "total": total}).where("a != b")
            .select(F.col("a").alias("department_a"), F.col("b").alias("department_b"), "baskets",
                    (F.col("baskets").cast("double") * F.col("total") / (F.col("in_a").cast("double") * F.col("in_b")))
                    .alias("lift")))
