"""Exact and approximate quantiles of numeric columns, computed across the cluster.

Exact quantiles need the rank of a few values among all values. Instead of
sorting all values in one task:

1. the values are counted per distinct value (a distributed aggregation whose
   result is kept for the following steps);
2. the distinct values are spread over coarse buckets whose order follows the
   values (16 buckets per doubling of magnitude, so at most a few thousand per
   column whatever the data); only per-bucket counts, bounds and sizes come to
   the driver, which finds the bucket holding each wanted rank;
3. while such a range still holds more than ``MAX_RANKED_VALUES`` distinct
   values it is cut into ``SPLIT`` equal sub-ranges and narrowed the same way,
   so no single task ever ranks an unbounded set;
4. each final range is ranked by a window partitioned by target, and the
   handful of values found there give the quantiles.

Quantile ``p`` of ``k`` sorted values ``v0..v(k-1)`` is taken at position
``p * (k - 1)``, interpolating linearly between the neighbouring values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BUCKETS_PER_OCTAVE = 16
# Distinct values one task may rank at the last step, and the fan-out of a narrowing step.
MAX_RANKED_VALUES = 1_000_000
SPLIT = 4096


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(measure, value)`` of the given columns, NULL and NaN dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"),
                               F.col(c).cast("double").alias("value"))
                      for c in columns])
    return (df.select(F.explode(pairs).alias("_p")).select("_p.*")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _bucket(value) -> F.Column:
    """A coarse key that never decreases as the value grows."""
    level = F.floor(F.log2(F.abs(value) + F.lit(1.0)) * F.lit(float(BUCKETS_PER_OCTAVE)))
    return F.when(value >= 0, level).otherwise(-level - F.lit(1))


def _schema(n: int) -> StructType:
    return StructType([StructField("measure", StringType())]
                      + [StructField(f"q{i + 1}", DoubleType()) for i in range(n)])


def _ranges(spark, targets: dict[int, tuple]) -> DataFrame:
    """Small table of target ranges: ``tid, measure, lo, hi, offset``."""
    rows = F.array(*[F.struct(F.lit(t).alias("tid"), F.lit(m).alias("measure"),
                              F.lit(lo).cast("double").alias("lo"),
                              F.lit(hi).cast("double").alias("hi"),
                              F.lit(off).cast("long").alias("offset"))
                     for t, (m, _, off, lo, hi, _) in targets.items()])
    return spark.range(1).select(F.explode(rows).alias("t")).select("t.*")


def _in_range(hist: DataFrame, ranges: DataFrame) -> DataFrame:
    """Histogram rows inside each target's value range (the range table is broadcast)."""
    r = ranges.withColumnRenamed("measure", "r_measure")
    return hist.join(F.broadcast(r), (F.col("measure") == F.col("r_measure"))
                     & (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))


def _locate(parts: list, rank: int, offset: int):
    """The part (sorted by key) holding ``rank``: (offset before it, lo, hi, distinct)."""
    for p in parts:
        if offset <= rank < offset + p["n"]:
            return offset, p["lo"], p["hi"], p["d"]
        offset += p["n"]
    raise ValueError(f"rank {rank} outside the counted values")


def exact_cut_points(df: DataFrame, columns: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75)) -> dict[str, tuple]:
    """``{column: (quantile per probability)}``; a column without values gives NULLs."""
    return measure_cut_points(_stack(df, columns), columns, probs)


def measure_cut_points(values: DataFrame, columns: Sequence[str],
                       probs: Sequence[float] = (0.25, 0.5, 0.75)) -> dict[str, tuple]:
    """Like :func:`exact_cut_points` for rows ``(measure, value)`` without NULL or NaN values."""
    spark = values.sparkSession
    hist = (values.groupBy("measure", "value")
            .agg(F.count(F.lit(1)).alias("c")).persist())
    try:
        stats = (hist.groupBy("measure", _bucket(F.col("value")).alias("key"))
                 .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"),
                      F.min("value").alias("lo"), F.max("value").alias("hi")).collect())
        by_measure: dict[str, list] = {}
        for row in sorted(stats, key=lambda r: (r["measure"], r["key"])):
            by_measure.setdefault(row["measure"], []).append(row)
        # Each wanted rank becomes a target: (measure, rank, offset, lo, hi, distinct).
        plan: dict[str, list[tuple[int, int, float]]] = {}
        targets: dict[int, tuple] = {}
        for measure, parts in by_measure.items():
            k = sum(p["n"] for p in parts)
            for p in probs:
                pos = p * (k - 1)
                lo = math.floor(pos)
                hi = min(lo + 1, k - 1)
                plan.setdefault(measure, []).append((lo, hi, pos - lo))
                for rank in (lo, hi):
                    if (measure, rank) not in {(t[0], t[1]) for t in targets.values()}:
                        targets[len(targets)] = (measure, rank, *_locate(parts, rank, 0))
        # Narrow ranges that still hold too many distinct values to rank in one task.
        while any(t[5] > MAX_RANKED_VALUES for t in targets.values()):
            wide = {tid: t for tid, t in targets.items() if t[5] > MAX_RANKED_VALUES}
            inside = _in_range(hist, _ranges(spark, wide))
            width = (F.col("hi") - F.col("lo")) / F.lit(float(SPLIT))
            sub = F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("long"),
                          F.lit(SPLIT - 1))
            rows = (inside.groupBy("tid", sub.alias("key"))
                    .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"),
                         F.min("value").alias("lo"), F.max("value").alias("hi")).collect())
            for tid, (measure, rank, offset, _, _, _) in wide.items():
                parts = sorted((r for r in rows if r["tid"] == tid), key=lambda r: r["key"])
                targets[tid] = (measure, rank, *_locate(parts, rank, offset))
        values: dict[tuple[str, int], float] = {}
        if targets:
            ranked = (_in_range(hist, _ranges(spark, targets))
                      .withColumn("last", F.col("offset") - 1 + F.sum("c").over(
                          Window.partitionBy("tid").orderBy("value")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                      .withColumn("first", F.col("last") - F.col("c") + 1))
            rank_of = F.element_at(F.create_map(*[x for tid, t in targets.items()
                                                  for x in (F.lit(tid), F.lit(t[1]))]),
                                   F.col("tid"))
            hits = ranked.where((F.col("first") <= rank_of) & (rank_of <= F.col("last"))) \
                .select("tid", "value").collect()
            for row in hits:
                measure, rank = targets[row["tid"]][:2]
                values[(measure, rank)] = row["value"]
    finally:
        hist.unpersist()
    out = {}
    for measure in columns:
        cuts = []
        for lo, hi, frac in plan.get(measure, []):
            v_lo, v_hi = values[(measure, lo)], values[(measure, hi)]
            cuts.append(v_lo if frac == 0 else v_lo + (v_hi - v_lo) * frac)
        out[measure] = tuple(cuts) if cuts else tuple(None for _ in probs)
    return out


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One row per column: ``measure`` and one double per probability, ``q1``, ``q2``...

    The few cut points are computed eagerly and returned as a small DataFrame.
    """
    cuts = exact_cut_points(df, columns, probs)
    return df.sparkSession.createDataFrame(
        [(m, *cuts[m]) for m in columns], _schema(len(probs)))


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles: each returned value's rank is within ``k / accuracy``
    of the exact rank. The sketch is merged from per-task partial sketches and its
    size depends only on ``accuracy``."""
    stacked = _stack(df, columns)
    est = stacked.groupBy("measure").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("qs"))
    names = F.array(*[F.lit(c) for c in columns])
    return (df.sparkSession.range(1).select(F.explode(names).alias("measure"))
            .join(est, "measure", "left")
            .select("measure", *[F.col("qs")[i].cast("double").alias(f"q{i + 1}")
                                 for i in range(len(probs))]))


def cut_points(quantiles: DataFrame) -> dict[str, tuple]:
    """Bring the few cut points to the driver as ``{measure: (q1, q2, ...)}``."""
    qcols = [c for c in quantiles.columns if c != "measure"]
    return {r["measure"]: tuple(r[c] for c in qcols) for r in quantiles.collect()}
