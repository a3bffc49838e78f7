"""What every customer will spend in the half year and year ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.numeric import price_sum
from martlet.session import written

#: Days over which a purchase loses most of its weight; each gives a sum of spend and one of visits.
FADES = (15, 45, 120, 365)
#: Half of a year, and a year back to the same season.
HALF, YEAR = 184, 365
#: Customers known half a year ago that a model needs; fewer are forecast by their own past alone.
MIN_CUSTOMERS = 100


def _histories(daily: DataFrame, today: dt.date) -> DataFrame:
    """Per customer, faded sums of what they did until ``today`` and, as features, until half a year before."""
    columns, inputs = [], {"then": [], "now": []}
    for when, day in (("then", today - dt.timedelta(days=HALF)), ("now", today)):
        age = F.datediff(F.lit(day), "t_dat")
        for fade in FADES:
            weight = F.when(age >= 0, F.exp(-age / F.lit(float(fade)))).otherwise(0.0)
            for what, amount in (("spend", F.col("spend")), ("visits", F.lit(1.0))):
                inputs[when].append(f"{when}_{what}_{fade}")
                columns.append(F.log(F.greatest(F.sum(weight * amount), F.lit(0.0)) + 0.03).alias(inputs[when][-1]))
    ahead = F.datediff("t_dat", F.lit(today))
    spent = F.col("spend").cast("double")
    rows = daily.groupBy("customer_id").agg(
        F.min(ahead).alias("_first"), F.sum(F.when(ahead.between(1 - HALF, 0), spent).otherwise(0.0)).alias("label"),
        F.sum(F.when(ahead.between(-YEAR, 0), spent).otherwise(0.0)).alias("last_year"),
        F.sum(F.when(ahead.between(1, HALF), F.col("exact"))).alias("actual"), *columns).where("_first <= 0")
    for when, names in inputs.items():
        rows = VectorAssembler(inputCols=names, outputCol=when).transform(rows).drop(*names)
    return rows


def customer_lifetime_value(fact: DataFrame, as_of: str = "2020-03-22") -> DataFrame:
    """``expected`` spend in the 184 days after ``as_of`` and ``expected_year`` in 365, with the ``actual`` half year.

    A Poisson regression on faded sums of spend and visits learns, half a year
    earlier, what customers of a history spend next, and ranks them by it. The total
    follows the season: what customers known by then spent in the same half of last
    year, changed as sales have changed since. Rows after ``as_of`` only fill
    ``actual``. Negative prices never make a forecast negative.
    """
    today = dt.date.fromisoformat(as_of)
    daily = fact.groupBy("customer_id", "t_dat").agg(F.coalesce(price_sum("price"), F.lit(0)).alias("exact")).withColumn(
        "spend", F.greatest(F.col("exact").cast("double"), F.lit(0.0)))
    rows = written(_histories(daily, today), "histories")

    ahead = F.datediff("t_dat", F.lit(today))
    first = F.min(ahead).alias("_first")
    known = daily.where(ahead <= 0).groupBy("customer_id").agg(first, *[
        F.sum(F.when(ahead.between(*days), F.col("spend")).otherwise(0.0)).alias(name) for name, days in {
            "season": (1 - YEAR, HALF - YEAR), "year": (1 - YEAR, 0), "half": (1 - HALF, 0),
            "half_before": (1 - HALF - YEAR, -YEAR)}.items()])
    totals = known.agg(*[F.sum(c).alias(c) for c in ("season", "year", "half", "half_before")],
                       F.sum(F.when(F.col("_first") <= -YEAR, F.col("season"))).alias("season_known")).first()

    learned = rows.where(F.col("_first") <= -HALF)
    usable = learned.agg(F.count(F.lit(1)), F.sum("label")).first()
    if usable[0] >= MIN_CUSTOMERS and usable[1] > 0:
        model = GeneralizedLinearRegression(family="poisson", link="log", featuresCol="then", labelCol="label",
                                            regParam=1e-3, maxIter=50).fit(learned)
        scored = model.setFeaturesCol("now").transform(rows)
    else:
        scored = rows.withColumn("prediction", F.col("last_year") * HALF / YEAR)
    scored = written(scored.select("customer_id", F.least("prediction", F.lit(1e9)).alias("prediction"), "actual"), "forecasts")
    scale, predicted = 1.0, scored.agg(F.sum("prediction")).first()[0]
    if totals and totals["season_known"] and totals["half_before"] and predicted:
        scale = totals["season_known"] * totals["half"] / totals["half_before"] / predicted
    # The year holds the half year and, in proportion, the season after it.
    rest = max(1.0, totals["year"] / totals["season"]) if totals and totals["season"] else YEAR / HALF
    expected = F.col("prediction") * scale
    return scored.select("customer_id", expected.alias("expected"), (expected * rest).alias("expected_year"),
                         F.coalesce(F.col("actual").cast("double"), F.lit(0.0)).alias("actual"))
