"""The orders in which many customers buy from departments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import fits_broadcast
from martlet.session import written

#: Longer than any path that can be frequent.
LONGEST = 10_000


def purchase_paths(fact: DataFrame, articles: DataFrame, min_share: str = "0.1") -> DataFrame:
    """Paths of two or more departments followed by at least ``min_share`` of all customers.

    Each department of a path is bought from on a later day than the one before,
    whatever lies between. ``next_share`` is the percentage of those who followed the
    path up to its last department. A customer's history is one row, which the
    calendar and the number of departments bound, not the number of purchases.
    """
    catalogue = articles.select("article_id", F.col("department_name").alias("department"))
    if fits_broadcast(catalogue):
        catalogue = F.broadcast(catalogue)
    days = (fact.select("customer_id", "t_dat", "article_id").join(catalogue, "article_id")
            .groupBy("customer_id", "t_dat").agg(F.collect_set("department").alias("held")))
    histories = (days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("t_dat", "held"))).alias("days"))
                 .select(F.col("days.held").alias("sequence"))).persist()
    try:
        total = histories.count()
        # As a whole number of customers, so that no rounding decides about a path.
        enough = -(-Fraction(min_share) * total // 1)
        found = PrefixSpan(minSupport=float((enough - Fraction(1, 2)) / max(total, 1)) if enough else 0.0,
                           maxPatternLength=LONGEST).findFrequentSequentialPatterns(histories)
        # Departments of one day make patterns too, but no step of a path.
        single = found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(
            F.flatten("sequence").alias("path"), F.col("freq").alias("customers"))
        single = written(single, "paths")
    finally:
        histories.unpersist()
    before = single.select(F.col("path").alias("_before"), F.col("customers").alias("_started"))
    return (single.where(F.size("path") > 1)
            .join(before, F.slice("path", 1, F.size("path") - 1) == F.col("_before"))
            .select("path", "customers", (F.lit(100.0) * F.col("customers") / F.col("_started")).alias("next_share")))
