"""Reading arriving transaction files as a stream.

Transactions land as Parquet files in a folder. The raw folder may hold the
table as one file among other tables (``<dir>/transactions_train.parquet``) or as
a folder of files; either way only transaction files are picked up. Files may
arrive in any order and may carry rows dated long before others: no watermark
is set, so no row is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.raw import TRANSACTIONS, is_folder, table_path


def stream_location(spark: SparkSession, raw_dir: str, table: str = TRANSACTIONS) -> tuple[str, str | None]:
    """``(folder to watch, file-name pattern)`` of a raw table."""
    path = table_path(spark, raw_dir, table)
    return (path, None) if is_folder(spark, path) else (raw_dir, f"{table}*.parquet")


def transaction_stream(spark: SparkSession, raw_dir: str,
                       max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw transaction rows.

    The schema is taken once from the files already present (a file stream
    needs a fixed schema). ``max_files_per_trigger`` or ``max_bytes_per_trigger``
    bounds the size of each micro-batch; a file is never cut.
    """
    folder, pattern = stream_location(spark, raw_dir)
    batch = spark.read
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
    schema = batch.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(folder)
