"""Exact rounding helpers against Python's exact arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from martlet.functions import numeric


def _half_away(x: Fraction, places: int) -> float:
    scaled = abs(x) * 10 ** places
    whole = int(scaled + Fraction(1, 2))
    return float((-1 if x < 0 else 1) * Fraction(whole, 10 ** places))


def test_ratio_round_matches_fractions(spark):
    rng = random.Random(11)
    # Made-up numerators and denominators.
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 10**4)) for _ in range(400)]
    # Exact half-way cases: 1/8 = 12.5%, 1/32 = 3.125%, 1/160 = 0.625%, -1/32.
    pairs += [(1, 8), (1, 32), (1, 160), (-1, 32), (3, 2000), (0, 7), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", numeric.ratio_round("n", "d", 2).alias("r")).collect()
    for row in got:
        n, d = row["n"], row["d"]
        want = None if d == 0 else _half_away(Fraction(100 * n, d), 2)
        assert row["r"] == want, (n, d, row["r"], want)
    assert {r["r"] for r in got if r["n"] == 0} == {0.0}


def test_growth_round_signs(spark):
    # Made-up current and base values.
    df = spark.createDataFrame([(150, 100), (50, 100), (100, 0), (None, 100), (1, 3)],
                               "c long, b long")
    got = [r[0] for r in df.select(numeric.growth_round("c", "b")).collect()]
    assert got == [50.0, -50.0, None, None, -66.67]


def test_price_sums_are_exact(spark):
    # Made-up prices whose double sum lands just below the half-way point.
    prices = [0.412, 0.823]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    got = df.agg(numeric.round_sum("price", 2).alias("g")).first()["g"]
    want = float((sum(Decimal(repr(p)) for p in prices)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert got == want == 1.24
    rng = random.Random(5)
    values = [round(rng.uniform(0.001, 0.2), 6) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(7)
    total = df.agg(numeric.round_sum("price", 2)).first()[0]
    exact = sum(Decimal(repr(v)) for v in values).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert total == float(exact)


def test_small_prices_sum_exactly_and_nothing_stops_a_sum(spark):
    # Made-up normalised prices: they need 18 and 20 decimal places; the last ones can't be summed at all.
    prices = [0.0016779661016949152, 1.694915254237288e-05, 0.5]
    df = spark.createDataFrame([(p,) for p in [*prices, None, float("nan"), float("inf"), 1e300]], "price double")
    assert df.agg(numeric.price_sum("price")).first()[0] == sum(Decimal(repr(p)) for p in prices)
    tiny = spark.createDataFrame([(1.2345678901234567e-12,)], "price double")
    assert tiny.agg(numeric.price_sum("price")).first()[0] == Decimal("1.2345678901e-12")


def test_mean_round_half_up(spark):
    # Made-up prices whose mean is exactly half-way.
    df = spark.createDataFrame([(0.005,), (0.005,), (0.015,), (0.015,)], "price double")
    got = df.agg(numeric.mean_round(numeric.price_sum("price"), F.count("price"), 2)).first()[0]
    assert got == 0.01
