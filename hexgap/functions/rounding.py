"""Exact decimal arithmetic for rates and money.

Rounding a double such as ``round(1.005, 2)`` depends on its binary value, so
rates and means are computed from integer numerators and denominators and
rounded half away from zero with integer division. Money is summed as
decimals. These helpers return ``double`` columns holding the nearest double
to the exact rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for integral decimal or long columns, den > 0."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    return ((n - F.pmod(n, d)) / d).cast("long")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when den <= 0.

    ``num`` and ``den`` must be integral (long, int or scale-0 decimal).
    """
    n = num.cast(_INT)
    d = den.cast(_INT)
    scale = F.lit(10**places).cast(_INT)
    two = F.lit(2).cast(_INT)
    q = floor_div(F.abs(n) * scale * two + d, d * two)
    value = F.signum(n) * q.cast("double") / F.lit(float(10**places))
    return F.when(d > 0, value)


def exact(x: Column) -> Column:
    """Decimal of a double's shortest decimal form, with 16 places."""
    return x.cast("decimal(38,16)")


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of ``count`` values whose ``exact`` forms sum to ``total``, rounded half away to ``places``."""
    unit = F.lit(10**16).cast("decimal(17,0)")
    whole = F.floor(total)
    part = ((total - whole).cast("decimal(17,16)") * unit).cast(_INT)
    return round_ratio((whole.cast("decimal(20,0)") * unit).cast(_INT) + part, count.cast(_INT) * unit, places)


def mean_of_ratios(num: Column, den: Column, places: int) -> Column:
    """Aggregate: mean of the ratios ``num / den``, rounded half away from zero to ``places``.

    Each ratio is a whole number of 20-place units and a rest of 18 more places, all rounded
    down, so the rests' sum falls short by less than one last unit a row. Where that can
    hide the next whole unit, it is taken as reached: thirds that add up to a tie are
    then rounded as one. Numerators are not negative and below 10^18, denominators positive.
    """
    coarse, fine = (F.lit("1" + n * "0").cast(_INT) for n in (20, 18))

    def split(x: Column) -> tuple[Column, Column]:
        rest = F.pmod(x, den.cast(_INT))
        return ((x - rest) / den.cast(_INT)).cast(_INT), rest

    units, rest = split((num.cast(_INT) * coarse).cast(_INT))
    total, rests, rows = F.sum(units), F.sum(split((rest * fine).cast(_INT))[0]), F.count(den)
    carried = (total + floor_div(rests + rows, fine)).cast(_INT)
    return round_ratio(carried, (rows.cast("decimal(17,0)") * coarse).cast(_INT), places)


def clamp_unit(num: Column, den: Column, places: int) -> Column:
    """``num / den`` clamped to [0, 1] and rounded; NULL when den <= 0."""
    return F.when(den > 0, F.when(num <= 0, F.lit(0.0)).when(num >= den, F.lit(1.0)).otherwise(round_ratio(num, den, places)))
