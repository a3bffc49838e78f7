"""How likely every customer is to buy again soon, learned from the past alone."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (30, 90, 180, 365)


def _features(fact: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """A row per customer known at ``as_of``: what they did until then, and whether they bought in the horizon."""
    age = F.datediff(F.lit(as_of), "t_dat")
    days = fact.select("customer_id", age.alias("age")).where(F.col("age") >= -horizon).distinct()
    past = F.col("age") >= 0
    rows = days.groupBy("customer_id").agg(
        F.min(F.when(past, F.col("age"))).alias("recency"), F.max(F.when(past, F.col("age"))).alias("tenure"),
        F.count_if(past).alias("visits"), F.bool_or(~past).alias("bought"),
        *[F.count_if(past & (F.col("age") < n)).alias(f"visits_{n}") for n in RECENT_DAYS]).where("visits > 0")
    # Days since the last visit, in units of the customer's usual gap between visits.
    rows = rows.withColumn("overdue", F.col("recency") * F.col("visits") / (F.col("tenure") + 30))
    inputs = ["recency", "tenure", "visits", "overdue", *(f"visits_{n}" for n in RECENT_DAYS)]
    scaled = rows.select("customer_id", "bought", F.col("bought").cast("double").alias("label"),
                         *[F.log1p(F.col(c).cast("double")).alias(c) for c in inputs])
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(scaled)


def purchase_forecast(fact: DataFrame, as_of: str = "2020-08-23", horizon: int = 30) -> DataFrame:
    """``customer_id``, ``probability`` of a purchase within ``horizon`` days of ``as_of``, and whether one came.

    The model is a logistic regression fitted one horizon earlier, where the outcome
    is already known at ``as_of``; later rows only fill ``bought``. If everybody or
    nobody bought then, all get that share (0.5 without earlier customers).
    """
    today = dt.date.fromisoformat(as_of)
    known = fact.where(F.col("t_dat") <= F.lit(today))
    past = _features(known, today - dt.timedelta(days=horizon), horizon).persist()
    try:
        share = past.agg(F.avg("label")).first()[0]
        now = _features(fact, today, horizon)
        if share in (None, 0.0, 1.0):
            return now.select("customer_id", F.lit(0.5 if share is None else share).alias("probability"), "bought")
        model = LogisticRegression(regParam=1e-4).fit(past)
    finally:
        past.unpersist()
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"), "bought")
