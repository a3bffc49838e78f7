"""RFM customer value: recency, frequency and monetary scores and segments.

``rfm_base`` aggregates the fact to one row per customer. Each measure is
scored 1-4 by its exact quartile cut points over all customers (every customer
counts once); recency is reversed so that recent buyers score high. The sum of
the three scores gives the segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.labels import segment_of
from martlet.functions.numeric import round_sum
from martlet.operators.quantiles import (
    approx_quantiles, cut_points, exact_cut_points, exact_quantiles,
)
from martlet.session import written

# Last day with sales in the transaction history; recency is counted back from it.
DEFAULT_AS_OF = "2020-09-22"
MEASURES = ("recency_days", "frequency", "monetary")


def rfm_base(fact: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days since the last purchase, item rows, exact spend (2 places)."""
    return (fact.groupBy("customer_id")
            .agg(F.max("t_dat").alias("_last"),
                 F.count(F.lit(1)).alias("frequency"),
                 round_sum("price", 2).alias("monetary"))
            .select("customer_id",
                    F.datediff(F.lit(as_of).cast("date"), F.col("_last"))
                    .cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def rfm_cut_points(base: DataFrame) -> DataFrame:
    """Exact quartiles of the three measures: ``measure, q1, q2, q3``."""
    return exact_quantiles(base, MEASURES)


def rfm_cut_points_approx(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error at most ``k / accuracy``) for very large bases."""
    return approx_quantiles(base, MEASURES, accuracy=accuracy)


def quartile_score(value: F.Column, cuts: tuple, reverse: bool = False) -> F.Column:
    """1 if value <= q1, 2 if <= q2, 3 if <= q3, else 4; reversed gives 5 - score.

    A value equal to a cut takes the lower score, equal cuts skip scores, and a
    NULL value (or NULL cuts) fails every test and scores 4 before reversal.
    """
    q1, q2, q3 = (F.lit(c).cast("double") for c in cuts)
    v = value.cast("double")
    score = F.when(v <= q1, 1).when(v <= q2, 2).when(v <= q3, 3).otherwise(4)
    return (F.lit(5) - score) if reverse else score


def score_rfm(base: DataFrame, cuts: dict[str, tuple]) -> DataFrame:
    """Add scores, the three-digit ``rfm_score`` and the ``segment``."""
    scored = base.select(
        "customer_id", "recency_days", "frequency", "monetary",
        quartile_score(F.col("recency_days"), cuts["recency_days"], reverse=True)
        .cast("int").alias("r_score"),
        quartile_score(F.col("frequency"), cuts["frequency"]).cast("int").alias("f_score"),
        quartile_score(F.col("monetary"), cuts["monetary"]).cast("int").alias("m_score"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        "*",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
        segment_of(total).alias("segment"))


def rfm(fact: DataFrame, as_of: str = DEFAULT_AS_OF, approximate: bool = False) -> DataFrame:
    """Scored RFM table, one row per purchasing customer.

    The fact is aggregated once a call, into a table from which both the cut points
    and the scores are taken; a later call sees rows added since. Only the quantile
    search's bounded bucket counts and the nine cut points reach the driver; the
    scores are literal comparisons inside Spark.
    """
    base = written(rfm_base(fact, as_of), "rfm-base")
    cuts = cut_points(rfm_cut_points_approx(base)) if approximate else exact_cut_points(base, MEASURES)
    return score_rfm(base, cuts)
