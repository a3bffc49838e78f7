"""Whether the newsletter raises spend: subscribers beside like customers without it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import ym_label
from martlet.functions.labels import SUBSCRIBED, age_group_of, member_of, subscribed_of
from martlet.functions.numeric import money_sum, round_sum
from martlet.session import written

#: Customers alike in these are compared.
ALIKE = ["member", "age_group", "cohort_ym", "channel"]
#: Parts into which like customers are dealt, so that no task gets a large group whole.
PARTS = 32


def _drawn(seed: np.ndarray, draws: int) -> np.ndarray:
    """How often each of ``draws`` samples holds each customer: Poisson numbers of mean 1 that ``seed`` alone decides."""
    mixed = seed.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    chance = (mixed ^ (mixed >> np.uint64(31))) / 2.0**64
    at_most = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(at_most, chance)


def _sampled_totals(people: DataFrame, draws: int) -> DataFrame:
    """Customers and spend with and without the newsletter, per group of like customers and sample."""
    names = ["n_with", "spend_with", "n_without", "spend_without"]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ALIKE), strict=True))
            order = {key: i for i, key in enumerate(dict.fromkeys(keys))}
            group = np.array([order[key] for key in keys])
            reader, spend, seed = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("reader", "monetary", "seed"))
            for key, i in order.items():
                rows = np.flatnonzero(group == i)
                for part in np.array_split(rows, len(rows) // 2000 + 1):
                    times, own = _drawn(seed[part], draws), reader[part]
                    value = times * spend[part, None]
                    new = np.stack([times[own].sum(0), value[own].sum(0), times[~own].sum(0), value[~own].sum(0)])
                    totals[key] = totals.get(key, 0) + new
        for key, sums in totals.items():
            yield pa.RecordBatch.from_pydict({**{c: pa.array([v] * draws, t) for c, v, t in zip(
                ALIKE, key, (pa.string(), pa.string(), pa.string(), pa.int32()), strict=True)}, "sample": np.arange(draws),
                **{c: s.astype(float) for c, s in zip(names, sums, strict=True)}})

    dealt = people.select(*ALIKE, "reader", F.col("monetary").cast("double").alias("monetary"), F.xxhash64("customer_id").alias("seed"))
    return (dealt.repartition(*ALIKE, F.pmod("seed", F.lit(PARTS)))
            .mapInArrow(sample, "member string, age_group string, cohort_ym string, channel int, sample long, "
                        + ", ".join(f"{c} double" for c in names))
            .groupBy(*ALIKE, "sample").agg(*[F.sum(c).alias(c) for c in names]))


def _effect(groups: DataFrame, *keys: str) -> DataFrame:
    """Mean over subscribers of their spend less that of like customers; groups without the latter don't count."""
    surplus = F.col("spend_with") - F.col("n_with") * F.col("spend_without") / F.col("n_without")
    return groups.where("n_with > 0 and n_without > 0").groupBy(*keys).agg(
        F.sum("n_with").alias("matched"), (F.sum(surplus) / F.sum("n_with")).alias("effect"))


def newsletter_effect(fact: DataFrame, customers: DataFrame, draws: int = 1000) -> DataFrame:
    """Per membership, how much more subscribers spend than like customers without the newsletter.

    Like customers share membership, age band, month and channel of the first
    purchase. ``matched`` subscribers have any. ``effect_low`` and ``effect_high``
    hold the effect in 95 percent of ``draws`` samples of all customers, drawn with
    replacement and matched anew; a customer's id decides how often each holds them.
    """
    first = F.min(F.struct("t_dat", "sales_channel_id"))
    bought = fact.groupBy("customer_id").agg(first.alias("first"), round_sum("price").alias("monetary")).where("monetary is not null")
    people = written(bought.join(customers.select("customer_id", "FN", "club_member_status", "age"), "customer_id").select(
        "customer_id", member_of(F.col("club_member_status")).alias("member"), age_group_of(F.col("age")).alias("age_group"),
        ym_label(F.col("first.t_dat")).alias("cohort_ym"), F.col("first.sales_channel_id").alias("channel"),
        (subscribed_of(F.col("FN")) == SUBSCRIBED).alias("reader"), "monetary"), "newsletter")
    reader, spend = F.col("reader"), F.col("monetary")
    groups = people.groupBy(*ALIKE).agg(
        F.count_if(reader).alias("n_with"), F.count_if(~reader).alias("n_without"),
        *[F.coalesce(money_sum(F.when(who, spend)), F.lit(0)).cast("double").alias(name)
          for who, name in ((reader, "spend_with"), (~reader, "spend_without"))])
    samples = _effect(_sampled_totals(people, draws), "member", "sample")
    bounds = samples.groupBy("member").agg(F.percentile("effect", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    found = F.col("matched") > 0
    return (people.select("member").distinct().join(_effect(groups, "member"), "member", "left").join(bounds, "member", "left")
            .select("member", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), "effect",
                    F.when(found, F.col("bounds")[0]).alias("effect_low"), F.when(found, F.col("bounds")[1]).alias("effect_high")))
