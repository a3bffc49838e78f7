"""Tables kept current by a stateful aggregation over arriving transaction files.

Spark keeps the running totals in its state store, exactly once: a batch repeated
after a stop begins from the totals before it. No watermark is set, so rows of any
age are added. What a table returns is worked out from the stored totals whenever
it is asked for, also while the stream goes on.

For large state, keep it on the executors' disks:
``spark.sql.streaming.stateStore.providerClass`` names Spark's RocksDB provider,
as the sessions of :mod:`martlet.session` do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from martlet.functions.dates import month_start
from martlet.functions.numeric import mean_round, price_sum, ratio_round, round_half_away
from martlet.operators.rfm import DEFAULT_AS_OF
from martlet.sources.clean import clean_transactions
from martlet.streaming.source import transaction_stream

SPEND = ["spend", "no_spend"]  # Spark stores an exact sum with a mark that it has no values


@dataclass(frozen=True)
class KeptTable:
    """A table and the totals behind it: per ``keys`` the ``stored`` columns that ``totals`` aggregates."""

    name: str
    keys: list[str]
    stored: list[str]
    totals: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame], DataFrame]


def _by_customer(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.max("t_dat"), F.count(F.lit(1)), price_sum("price"))


def _rfm_base(totals: DataFrame) -> DataFrame:
    return totals.select("customer_id", F.datediff(F.lit(DEFAULT_AS_OF).cast("date"), "last_day").alias("recency_days"),
                         "frequency", round_half_away("spend", 2).alias("monetary"))


def _by_day(rows: DataFrame) -> DataFrame:
    # A sale counts with its customer; its article only has to be known.
    sale, article = F.struct("customer_id", F.lit(None).cast("string").alias("article_id"), F.lit(1).alias("sold"), "price"), \
        F.struct(F.lit(None).cast("string").alias("customer_id"), "article_id", F.lit(None).cast("int").alias("sold"),
                 F.lit(None).cast("double").alias("price"))
    return (rows.select(F.col("t_dat").alias("date"), F.col("sales_channel_id").alias("channel"),
                        F.explode(F.array(sale, article)).alias("part")).select("date", "channel", "part.*")
            .groupBy("date", "channel", "customer_id", "article_id").agg(F.count("sold"), F.count("price"), price_sum("price")))


def _daily_sales(totals: DataFrame) -> DataFrame:
    # Every group holds one customer or one article.
    return (totals.groupBy("date", "channel")
            .agg(F.sum("spend").alias("spend"), F.sum("items").alias("items"), F.sum("priced").alias("priced"),
                 F.count("customer_id").alias("customers"), F.count("article_id").alias("articles"))
            .select("date", "channel", round_half_away("spend", 2).alias("gmv"), "items", "customers", "articles",
                    mean_round("spend", "priced", 2).alias("avg_price")))


def _by_month(rows: DataFrame) -> DataFrame:
    return (rows.select(month_start(F.col("t_dat")).alias("month_date"), F.col("sales_channel_id").alias("channel"), "customer_id",
                        "price").groupBy("month_date", "channel", "customer_id").agg(F.count(F.lit(1)), price_sum("price")))


def _monthly_metrics(totals: DataFrame, min_items: int = 2) -> DataFrame:
    return (totals.groupBy("month_date", "channel")
            .agg(F.sum("spend").alias("spend"), F.sum("n").alias("items"), F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= min_items).alias("repeat_customers"))
            .select("month_date", "channel", round_half_away("spend", 2).alias("gmv"), "items", "customers", "repeat_customers",
                    ratio_round("repeat_customers", "customers", 2).alias("repurchase_rate")))


def _active_days(rows: DataFrame) -> DataFrame:
    """A bit for every day of a month on which a customer bought."""
    return (rows.select("customer_id", month_start(F.col("t_dat")).alias("month"), F.expr("shiftleft(1, day(t_dat))").alias("day"))
            .groupBy("customer_id", "month").agg(F.bit_or("day")))


def _lapses(totals: DataFrame, days: int = 90) -> DataFrame:
    """Purchases that no other followed for ``days``, by the latest day known so far."""
    held = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("days", d) == 1)
    bought = totals.select("customer_id", F.explode(F.transform(held, lambda d: F.date_add("month", d - 1))).alias("last_purchase"))
    latest = bought.agg(F.max("last_purchase")).first()[0]
    after = F.lead("last_purchase").over(Window.partitionBy("customer_id").orderBy("last_purchase"))
    alert = F.date_add("last_purchase", days)
    return (bought.select("customer_id", "last_purchase", alert.alias("alert_date"), after.alias("returned"))
            .where((F.col("alert_date") <= F.lit(latest).cast("date"))
                   & (F.col("returned").isNull() | (F.col("returned") > F.col("alert_date")))))


RFM_BASE = KeptTable("rfm_base", ["customer_id"], ["last_day", "frequency", *SPEND], _by_customer, _rfm_base)
DAILY_SALES = KeptTable("daily_sales", ["date", "channel", "customer_id", "article_id"], ["items", "priced", *SPEND],
                        _by_day, _daily_sales)
MONTHLY_METRICS = KeptTable("monthly_metrics", ["month_date", "channel", "customer_id"], ["n", *SPEND], _by_month, _monthly_metrics)
LAPSE_ALERTS = KeptTable("lapse_alerts", ["customer_id", "month"], ["days"], _active_days, _lapses)
KEPT_TABLES = {table.name: table for table in (DAILY_SALES, MONTHLY_METRICS, RFM_BASE, LAPSE_ALERTS)}


def start_keeping(spark: SparkSession, table: KeptTable, landing: str, work_dir: str, processing_time: str | None = "1 minute",
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding the transaction files that arrive in ``landing`` to the totals of ``table``.

    Without ``processing_time`` the stream ends when all files present are added. A
    stream started again with the same ``work_dir`` goes on where it stopped. Every
    batch opens and saves the totals once, so small files are best taken together:
    ``max_bytes_per_trigger`` bounds a batch by its size, ``max_files_per_trigger`` by
    its number of files.
    """
    rows = clean_transactions(transaction_stream(spark, landing, max_files_per_trigger, max_bytes_per_trigger))
    writer = (table.totals(rows).writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", f"{work_dir}/{table.name}-totals"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def current(spark: SparkSession, table: KeptTable, work_dir: str) -> DataFrame:
    """``table`` as of the last completed batch; an error if no file has arrived yet."""
    state = spark.read.format("statestore").load(f"{work_dir}/{table.name}-totals")

    def named(part: str, names: list[str]) -> F.Column:
        """Spark names totals after their functions, alike ones alike; only their order tells them apart."""
        return F.col(part).cast(StructType([StructField(n, f.dataType) for n, f in zip(
            names, state.schema[part].dataType, strict=True)])).alias(part)

    totals = state.select(named("key", table.keys), named("value", table.stored)).select("key.*", "value.*")
    if "spend" in table.stored:
        totals = totals.withColumn("spend", F.when(~F.col("no_spend"), F.col("spend")))
    return table.result(totals)


def brought_up_to_date(spark: SparkSession, table: KeptTable, landing: str, work_dir: str,
                       max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Add every file not yet added, replace the table stored as ``<work_dir>/<name>`` and return it."""
    query = start_keeping(spark, table, landing, work_dir, None, max_files_per_trigger, max_bytes_per_trigger)
    query.awaitTermination()
    path = f"{work_dir}/{table.name}"
    now = current(spark, table, work_dir)
    now.write.mode("overwrite").parquet(path)
    return spark.read.schema(now.schema).parquet(path)
