"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import ensure_checkpoint_dir, new_work_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan ``<data_dir>/<table>.parquet`` through Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The copy outlives the executors that wrote it, and what is built on it
    doesn't repeat the work above it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved`, as a compressed table: for intermediate data of the input's size."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df``, a saved table of a few numbers a row, marked for broadcast if it has at most ``max_rows`` rows.

    A larger one stays unmarked, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ascii_lower(text: Column | str) -> Column:
    """Column ``text`` with A-Z lower-cased and every other letter as it is."""
    # lower() is far faster than translate() and does the same to pure ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``key``: no key spans two tables.

    Callers bound the size of a group before they shuffle, so the rows held
    back are bounded too.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and keys[0] != last:
            yield pa.Table.from_batches(held)
            held = []
        last = keys[-1]
        start = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal ``keys``, and their number at the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new
