"""RFM segments over time: moves between segments, and lapsed customers worth winning back.

Every customer is scored at a series of as-of dates, each with its own quartile cut
points. The fact is reduced once, to a row per customer and step between two dates;
running totals over those rows give each date's recency, frequency and spend.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.labels import SEGMENTS, segment_of
from martlet.functions.numeric import price_sum, ratio_round, round_half_away
from martlet.operators.quantiles import measure_cut_points
from martlet.operators.rfm import DEFAULT_AS_OF, MEASURES, quartile_score
from martlet.session import written

NEW = "new"


def month_ends(first: str = "2018-09", as_of: str = DEFAULT_AS_OF) -> list[dt.date]:
    """The last day of every month from ``first`` that ends before ``as_of``, then ``as_of``."""
    last = dt.date.fromisoformat(as_of)
    year, month = map(int, first.split("-"))
    days = []
    while (day := dt.date(year, month, calendar.monthrange(year, month)[1])) < last:
        days.append(day)
        year, month = year + month // 12, month % 12 + 1
    return [*days, last]


def _bases(fact: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``rfm_base`` columns of every customer at every date, with ``step``, the date's number."""
    step = sum((F.when(F.col("t_dat") > F.lit(d), 1).otherwise(0) for d in dates), F.lit(0))
    partial = (fact.where(F.col("t_dat") <= F.lit(dates[-1])).groupBy("customer_id", step.alias("first_step"))
               .agg(F.max("t_dat").alias("day"), F.count(F.lit(1)).alias("n"), price_sum("price").alias("spend")))
    order = Window.partitionBy("customer_id").orderBy("first_step")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = F.element_at(F.array(*map(F.lit, dates)), F.col("step") + 1)
    totals = partial.select("customer_id", "first_step", "day", F.sum("n").over(so_far).alias("frequency"),
                            round_half_away(F.sum("spend").over(so_far), 2).alias("monetary"),
                            F.lead("first_step", 1, len(dates)).over(order).alias("next_step"))
    # The totals hold until the step of the customer's next purchase.
    return (totals.withColumn("step", F.explode(F.sequence("first_step", F.col("next_step") - 1)))
            .select("customer_id", "step", as_of.alias("as_of"), F.datediff(as_of, "day").alias("recency_days"),
                    "frequency", "monetary"))


def segment_history(fact: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """``customer_id, step, as_of, monetary, segment``: every customer at each date since their first purchase."""
    dates = sorted(dates or month_ends())
    bases = written(_bases(fact, dates), "segment-history")
    names = [f"{m} {s}" for m in MEASURES for s in range(len(dates))]
    values = bases.select(F.explode(F.array(*[
        F.struct(F.concat(F.lit(f"{m} "), "step").alias("measure"), F.col(m).cast("double").alias("value"))
        for m in MEASURES])).alias("v")).select("v.*").where("value is not null")
    cuts = measure_cut_points(values, names)

    def score(measure: str, reverse: bool = False) -> F.Column:
        at = [F.element_at(F.array(*[F.lit(cuts[f"{measure} {s}"][q]).cast("double") for s in range(len(dates))]),
                           F.col("step") + 1) for q in range(3)]
        return quartile_score(F.col(measure), at, reverse)

    total = score("recency_days", True) + score("frequency") + score("monetary")
    return bases.select("customer_id", "step", "as_of", "monetary", segment_of(total).alias("segment"))


def segment_transitions(fact: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Customers moving (or staying) between each date and the next, per pair of segments.

    Customers whose first purchase lies between the two dates come from segment
    ``new``. ``share`` is the percentage of all customers of ``from_segment`` in that
    step, rounded to 2 places.
    """
    dates = sorted(dates or month_ends())
    before = F.lag("segment", 1, NEW).over(Window.partitionBy("customer_id").orderBy("step"))
    moves = (segment_history(fact, dates).select("step", "as_of", before.alias("from_segment"), "segment")
             .where("step > 0").groupBy("step", "as_of", "from_segment", "segment").agg(F.count("*").alias("customers")))
    leaving = F.sum("customers").over(Window.partitionBy("step", "from_segment"))
    return moves.select(F.element_at(F.array(*map(F.lit, dates)), F.col("step")).alias("from_date"),
                        F.col("as_of").alias("to_date"), "from_segment", F.col("segment").alias("to_segment"),
                        "customers", ratio_round("customers", leaving).alias("share"))


def winback_targets(fact: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Customers at risk on the last date, with the best segment they ever had and when they last had it."""
    dates = sorted(dates or month_ends())
    names = [name for name, _ in SEGMENTS]  # from the lowest to the highest
    rank = F.array_position(F.array(*map(F.lit, names)), F.col("segment"))
    return (segment_history(fact, dates).groupBy("customer_id")
            .agg(F.max(F.struct(rank.alias("rank"), "as_of")).alias("peak"),
                 F.max(F.struct("step", "segment", "monetary")).alias("now"))
            .where(F.col("now.segment") == names[0])
            .select("customer_id", F.element_at(F.array(*map(F.lit, names)), F.col("peak.rank").cast("int"))
                    .alias("peak_segment"), F.col("peak.as_of").alias("last_held"), "now.monetary"))
