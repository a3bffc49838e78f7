"""Writing and reading warehouse tables as Parquet folders.

The fact table is laid out for the three lookups the dashboard needs: it is
partitioned by month (directory pruning for date ranges), sorted by day and
customer inside each file (tight row-group statistics), and carries Parquet
bloom filters on ``customer_id`` and ``article_id`` so that point lookups skip
row groups without reading them. Rows are gathered by month before they are
written, so late rows in every input file don't cost a file for each task and month.

Within a month, the rows of each load lie in a folder of their own. Writing a
load again replaces just that load, which makes a repeated streaming batch
harmless.
"""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, StringType, StructField, StructType,
)

from martlet.functions.ids import packed, unpacked
from martlet.sources.clean import FACT_COLUMNS

FACT_PARTITION = "t_month"
FACT_LOAD = "load"
# Stored fact schema, partition column last; reading with it also works for an empty table.
FACT_SCHEMA = StructType([
    StructField("t_dat", DateType()), StructField("customer_id", StringType()),
    StructField("article_id", StringType()), StructField("price", DoubleType()),
    StructField("sales_channel_id", IntegerType()), StructField(FACT_PARTITION, DateType()),
])
MODES = {"replace": "overwrite", "append": "append", "overwrite": "overwrite"}


def write_table(df: DataFrame, path: str, mode: str = "replace",
                partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                bloom_columns: Sequence[str] = ()) -> None:
    """Replace or append a Parquet table folder.

    ``mode`` is ``replace`` (earlier contents removed) or ``append``. With
    ``partition_by`` a replace rewrites the whole table, not only the
    partitions present in ``df``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be 'replace' or 'append', got {mode!r}")
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        # Replace means the whole table, whatever the session's overwrite mode.
        writer = writer.option("partitionOverwriteMode", "static")
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def write_fact(fact: DataFrame, path: str, mode: str = "replace") -> None:
    """Write cleaned transactions in the month-partitioned fact layout."""
    write_table(_laid_out(fact, uuid.uuid4().hex), path, mode, partition_by=[FACT_PARTITION, FACT_LOAD],
                sort_by=["t_dat", "customer_id"],
                bloom_columns=["customer_id", "article_id"])


def _laid_out(fact: DataFrame, load: str) -> DataFrame:
    return (fact.select(*FACT_COLUMNS).withColumns({"customer_id": packed("customer_id"), FACT_PARTITION: F.trunc("t_dat", "month")})
            .hint("rebalance", FACT_PARTITION)
            .withColumns({"customer_id": unpacked("customer_id"), FACT_LOAD: F.lit(load)}))


def add_load(fact: DataFrame, path: str, load: str) -> None:
    """Add cleaned transactions to the fact as load ``load``, in place of an earlier attempt at it."""
    (_laid_out(fact, load).sortWithinPartitions(FACT_PARTITION, "t_dat", "customer_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(FACT_PARTITION, FACT_LOAD).parquet(path))


def read_fact(spark: SparkSession, path: str, start: str | None = None,
              end: str | None = None) -> DataFrame:
    """Read the fact table, optionally limited to days in ``[start, end]``.

    A day range also restricts the month partitions, so only the matching
    folders are listed and scanned.
    """
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if start is not None:
        df = df.where((F.col(FACT_PARTITION) >= F.trunc(F.lit(start).cast("date"), "month"))
                      & (F.col("t_dat") >= F.lit(start).cast("date")))
    if end is not None:
        df = df.where((F.col(FACT_PARTITION) <= F.lit(end).cast("date"))
                      & (F.col("t_dat") <= F.lit(end).cast("date")))
    return df.select(*FACT_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (an empty folder does not)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
