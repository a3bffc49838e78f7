"""Loading arriving transaction files into the fact table, each row exactly once.

Every micro-batch is a load of its own, named after the stream and the batch, so a
batch repeated after a stop replaces itself. Progress lies in a checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martlet.sources.clean import clean_transactions
from martlet.sources.tables import add_load, read_fact
from martlet.streaming.source import transaction_stream


def start_fact_stream(spark: SparkSession, raw_dir: str, fact_path: str, checkpoint: str,
                      processing_time: str | None = "1 minute",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending arriving transaction files to the fact table, exactly once.

    Rows are cleaned like a batch build (date only, nothing filtered). Each
    micro-batch is a load of its own, named after the stream and the batch, beside
    what the table already holds; a batch repeated after a failure replaces itself.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def add(batch: DataFrame, batch_id: int) -> None:
        add_load(batch, fact_path, f"{stream}-{batch_id}")

    rows = clean_transactions(transaction_stream(spark, raw_dir, max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def load_fact_stream(spark: SparkSession, raw_dir: str, fact_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every transaction file not yet loaded, then return the fact table."""
    start_fact_stream(spark, raw_dir, fact_path, checkpoint, None, max_files_per_trigger).awaitTermination()
    return read_fact(spark, fact_path)
