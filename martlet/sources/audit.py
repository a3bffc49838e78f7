"""Checks of raw transactions before a build, with a quarantine table of the rows that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.labels import CHANNEL_NAMES
from martlet.functions.numeric import pct, price_sum
from martlet.operators.joins import fits_broadcast
from martlet.sources.tables import write_table

CHECKS = ("unknown_customer", "unknown_article", "missing_price", "unnamed_channel")


def _marked_unknown(rows: DataFrame, register: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a flag column ``name``: ``key`` is NULL or not in ``register``."""
    # Few ids are unknown, so they are found first and the rows needn't meet the whole register.
    unknown = rows.select(key).distinct().join(register.select(key), key, "left_anti").where(F.col(key).isNotNull())
    unknown = unknown.withColumn(name, F.lit(True))
    if fits_broadcast(unknown):
        unknown = F.broadcast(unknown)
    return rows.join(unknown, key, "left").withColumn(name, F.col(key).isNull() | F.col(name).isNotNull())


def transaction_audit(transactions: DataFrame, customers: DataFrame, articles: DataFrame, quarantine: str) -> DataFrame:
    """Failing rows, their share in percent and their GMV for every check.

    Rows that fail any check are written to ``quarantine`` in place of an earlier
    run's, unchanged, with ``failed_checks``. The input stays as it is.
    """
    columns = transactions.columns
    marked = _marked_unknown(transactions, customers, "customer_id", CHECKS[0])
    marked = _marked_unknown(marked, articles, "article_id", CHECKS[1]).withColumns({
        CHECKS[2]: F.col("price").isNull() | F.isnan("price"),
        CHECKS[3]: ~F.coalesce(F.col("sales_channel_id").isin(*CHANNEL_NAMES), F.lit(False))})
    failed = F.array_compact(F.array(*[F.when(F.col(c), c) for c in CHECKS]))
    write_table(marked.select(*columns, failed.alias("failed_checks")).where(F.size("failed_checks") > 0), quarantine)

    spark, total = transactions.sparkSession, transactions.count()
    failing = (spark.read.parquet(quarantine).select(F.explode("failed_checks").alias("check_name"), "price")
               .groupBy("check_name").agg(F.count("*").alias("n"), price_sum(F.nanvl("price", F.lit(None))).alias("gmv")))
    every = spark.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"))
    rows = F.coalesce("n", F.lit(0))
    return every.join(failing, "check_name", "left").select(
        "check_name", rows.alias("failed_rows"), pct(rows, F.lit(total)).alias("row_share"),
        F.col("gmv").cast("double").alias("gmv"))
