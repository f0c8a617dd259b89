"""Display formats of the serving tables, built from exactly rounded numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_away_long(x: Column) -> Column:
    """A non-negative or negative decimal rounded half away from zero to a long."""
    return F.round(x.cast("decimal(38,6)"), 0).cast("long")


def fixed(x: Column, places: int) -> Column:
    """Plain text of ``x`` rounded half away to ``places`` decimals, e.g. '0.43'."""
    d = F.round(x.cast("decimal(38,6)"), places)
    return d.cast(f"decimal(38,{places})").cast("string")


def dollars(x: Column) -> Column:
    """'$' plus the whole-dollar amount with comma thousands, e.g. '$7,400'."""
    return F.concat(F.lit("$"), F.format_number(half_away_long(x), 0))


def percent(rate: Column, places: int = 1) -> Column:
    """A rate as a percent with ``places`` decimals, e.g. 0.5714 -> '57.1%'."""
    return F.concat(fixed(rate.cast("decimal(38,6)") * F.lit(100), places), F.lit("%"))
