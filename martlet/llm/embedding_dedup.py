"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; a vector belongs to it if their dot
product exceeds a bound. The directions form a random product code: each is one
code word for the first half of the dimensions joined with one for the second,
so a vector finds all filters that it exceeds from two short lists of half
products instead of one test per direction. Vectors of a close pair share some
filters almost surely; only vectors that share one are compared, and every link
is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.frames import group_bounds, local_roots, read, saved, whole_groups

#: Independent codes, each on axes of its own: what one misses of a pair another finds.
CODES = 8
#: Filters of a code that a vector exceeds on average; more raise the share of close pairs found.
FILTERS_PER_CODE = 6
#: Vectors that share a filter by chance, on average.
CHANCE_PER_FILTER = 32
#: Members of a filter compared in one go; larger filters are compared block by block.
BLOCK = 2048


def _code(dim: int, share: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Axes, the code words for both halves of them, and the bound that a ``share`` of all vectors exceeds."""
    words = math.ceil(math.sqrt(FILTERS_PER_CODE / share))
    rng = np.random.default_rng([dim, seed])
    axes = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    halves = []
    for size in (dim - dim // 2, dim // 2):
        half = rng.standard_normal((words, size))
        halves.append(half / np.maximum(np.linalg.norm(half, axis=1, keepdims=True), 1e-9) / math.sqrt(2))
    # The dot product t of two random unit vectors has a density of (1 - t^2) ^ ((dim - 3) / 2).
    t = np.linspace(1, -1, 100_001)
    tail = np.cumsum((1 - t**2) ** ((max(dim, 3) - 3) / 2))
    return axes, *halves, t[np.searchsorted(tail, share * tail[-1])]


def _exceeded(unit: np.ndarray, share: float) -> pa.Array:
    """For each unit vector the numbers of all filters it exceeds, over all codes."""
    rows, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for seed in range(CODES):
        axes, first, second, bound = _code(unit.shape[1], share, seed)
        turned, step = unit @ axes, max(1, 1_000_000 // len(first))
        for at in range(0, len(unit), step):
            part = turned[at:at + step]
            a, b = part[:, :first.shape[1]] @ first.T, part[:, first.shape[1]:] @ second.T
            row, i = np.nonzero(a >= bound - b.max(axis=1, keepdims=True))
            for k in range(0, len(row), step):  # the words of the second half that complete one of the first
                pair, j = np.nonzero(b[row[k:k + step]] >= (bound - a[row, i][k:k + step])[:, None])
                rows.append(at + row[k:k + step][pair])
                numbers.append((seed * len(first) + i[k:k + step][pair]) * len(second) + j)
    row, number = np.concatenate(rows), np.concatenate(numbers).astype(np.int32)
    order = np.argsort(row, kind="stable")
    ends = np.searchsorted(row[order], np.arange(len(unit) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(number[order]))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very small and large ones in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _linked(unit: np.ndarray, block: np.ndarray, filters: pa.Array, own: int, threshold: float):
    """Pairs of one filter at or above ``threshold``, each in the first filter that both exceed."""
    near = np.triu(unit @ unit.T >= threshold, 1)
    if block[0] != block[-1] or (block != block[0]).any():
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    if len(a):
        members = np.unique(np.append(a, b))
        lists = filters.take(pa.array(members))
        number, row = lists.flatten().to_numpy(), np.repeat(members, lists.value_lengths().to_numpy())
        row, number = row[number < own], number[number < own]
        if len(row):
            ids, column = np.unique(number, return_inverse=True)
            has = np.zeros((len(unit), len(ids)), np.float32)
            has[row, column] = 1
            new = (has @ has.T)[a, b] == 0
            a, b = a[new], b[new]
    return a, b


def link_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
                 within: str = "label", threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal ``within`` whose cosine is at least ``threshold``.

    Returns one row per distinct input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (true for that smallest one).

    Vectors that are null, empty or zero, that hold null or non-finite
    components, or whose ``within`` is null link with nothing. Vectors of
    different length don't link. Fully repeated rows count once; rows that share
    an id but not a vector are separate vectors. Rows without an id link with
    nothing and have a null ``component_id`` and ``kept``. Other columns are
    ignored.
    """
    v = F.col("v")
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("v"),
                          F.col(within).alias("g"))
    usable = (F.col("id").isNotNull() & F.col("g").isNotNull() & (F.size(v) > 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = rows.select("id", "v", "g", F.coalesce(usable, F.lit(False)).alias("ok"),
                       F.xxhash64("g", "v").alias("h1"), F.hash("v", "g").alias("h2"))
    # Copies of a vector are one node that counts as many.
    copies = (rows.where("ok").groupBy("h1", "h2", "id").agg(F.first("v").alias("v"), F.first("g").alias("g"))
              .groupBy("h1", "h2").agg(F.min("id").alias("node"), F.count("*").alias("copies"),
                                       F.first("v").alias("v"), F.first("g").alias("g")))
    nodes = saved(copies)
    share = min(0.002, CHANCE_PER_FILTER / max(1, nodes.count()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                filters = _exceeded(_unit(part.column("v")), share)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, filters], [*part.schema.names, "filters"])

    schema = nodes.select("node", "copies", "v", "g").schema.simpleString()[7:-1]
    decoded = saved(nodes.select("node", "copies", "v", "g").mapInArrow(decode, f"{schema},filters:array<int>"))

    # A filter of many vectors is cut into blocks, and each pair of blocks is a group of its own.
    listed = decoded.select("*", F.size("v").alias("dim"), F.explode("filters").alias("filter"))
    large = listed.groupBy("g", "dim", "filter").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    placed = (listed.join(large, ["g", "dim", "filter"], "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.xxhash64("g", "dim", "filter", F.least("block", "other"), F.greatest("block", "other"))
                      .alias("key"), (F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")))
                      .cast("long").alias("block"), "filter", "node", "copies", "v", "filters"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            table = table.combine_chunks()
            bounds = group_bounds(table.column("key").to_numpy())
            node, copies, block, own = (table.column(c).to_numpy() for c in ("node", "copies", "block", "filter"))
            vector_column, filters = table.column("v").combine_chunks(), table.column("filters").combine_chunks()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start < 2:
                    continue
                a, b = _linked(_unit(vector_column[start:end]), block[start:end], filters[start:end],
                               own[start], threshold)
                if not len(a):
                    continue
                n = end - start
                links = (np.bincount(a, copies[start:end][b], n) + np.bincount(b, copies[start:end][a], n))
                root = local_roots(n, a, b)
                has = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[start:end][has]), pa.array(links[has].astype(np.int64)),
                     pa.array(node[start:end][root[has]])], ["node", "links", "root"])

    found = saved(placed.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(compare, "node long, links long, root long"))
    component = connected_components(found, "node", "root")
    counted = (nodes.select("h1", "h2", "node", "copies")
               .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(component, "node", "left"))
    alone = F.col("id").isNotNull() & F.col("node").isNull()
    return (rows.select("id", "ok", "h1", "h2").distinct()
            .withColumn("h2", F.when(F.col("ok"), F.col("h2")))
            .join(counted, ["h1", "h2"], "left")
            .select(F.col("id").alias("vec_id"),
                    F.when(F.col("node").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .cast("long").alias("n_links"),
                    F.when(alone, F.col("id")).otherwise(F.coalesce("component", "node")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all rows of ``embeddings`` at cosine 0.93 within a label."""
    return link_vectors(read(spark, data_dir, "embeddings"))
