"""Exact money arithmetic and rounding.

Prices are small decimal fractions. Summing them as doubles can land a total
such as 1.235 a hair below the half-way point, so every money sum is taken as a
decimal of the values as written, and every rounding is half away from zero on
an exact (or 22-place) quotient. Ratios of whole numbers are rounded with
integer arithmetic alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal type for prices and their sums: 16 integer digits, and 22 fractional ones for
# small normalised prices, which need that many written out (1.694915254237288e-05).
MONEY = DecimalType(38, 22)
WHOLE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """The decimal value of a double as written (shortest round-trip form)."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum; NULLs are skipped and the sum of only NULLs is NULL."""
    return F.sum(money(c))


def price_sum(c: Column | str) -> Column:
    """Exact decimal sum of item prices, NULLs skipped.

    Digits beyond the 22nd decimal place are rounded. NaN, infinite prices and those
    of 10^16 or more count as missing.
    """
    return F.sum(_col(c).try_cast(MONEY))


def round_half_away(dec: Column | str, places: int) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(_col(dec), places).cast("double")


def round_sum(c: Column | str, places: int = 2) -> Column:
    """Exact decimal sum of item prices, rounded, as a double."""
    return round_half_away(price_sum(c), places)


def cents(c: Column | str) -> Column:
    """A money value already rounded to 2 places as a whole number of cents."""
    return (_col(c).cast(DecimalType(22, 2)) * 100).cast("long")


def mean_round(total: Column | str, count: Column | str, places: int) -> Column:
    """Round ``total / count`` half away from zero.

    ``total`` is an exact money sum and ``count`` a row count. The quotient is
    formed to 22 decimal places before rounding. A zero or NULL count gives NULL.
    """
    quotient = F.try_divide(money(total), _col(count).cast(DecimalType(20, 0)))
    return round_half_away(quotient, places)


def ratio_round(num: Column | str, den: Column | str, places: int = 2,
                scale: int = 100) -> Column:
    """Round ``scale * num / den`` half away from zero, exactly.

    ``num`` and ``den`` must be whole numbers (counts, cents, or products of
    them). The result is NULL when either side is NULL or ``den`` is zero, and
    never negative zero.
    """
    n = _col(num).cast(WHOLE)
    d = _col(den).cast(WHOLE)
    factor = F.lit(2 * scale * 10 ** places).cast(WHOLE)
    # floor(|x| * 10^places + 1/2) for x = scale * n / d, by exact integral division.
    magnitude = F.call_function("div", F.abs(n) * factor + F.abs(d),
                                F.abs(d) * F.lit(2).cast(WHOLE))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = signed.cast("double") / F.lit(float(10 ** places))
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None).cast("double")) \
        .otherwise(value)


def growth_round(current: Column | str, base: Column | str, places: int = 2) -> Column:
    """Percentage growth ``100 * (current - base) / base`` rounded half away from zero.

    Both inputs are whole numbers (cents). NULL when the base is missing or zero,
    or when the current value is missing.
    """
    cur = _col(current).cast(WHOLE)
    bas = _col(base).cast(WHOLE)
    return ratio_round(cur - bas, bas, places)


def pct(part: Column | str, total: Column | str) -> Column:
    """Unrounded ``100 * part / total`` in double precision; NULL for a zero total."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(total).cast("double"))
