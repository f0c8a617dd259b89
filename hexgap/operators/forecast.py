"""Daily pickups per cell, forecast from the trips so far.

A forecast is a cell's level times its weekday effect. The level is a mean of
daily pickups in which recent weeks weigh more, drawn toward the cell's mean over
the whole history. The weekday effect is the cell's own, drawn toward that of the
whole city, the more so the fewer trips the cell has. So quiet cells, whose
own days are mostly chance, still follow the rhythm of the city.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.sources.storage import materialize

WHOLE = 2**30  # weight of a trip in the last week


@dataclass(frozen=True)
class ForecastRules:
    history_start: date = date(2023, 1, 1)
    history_end: date = date(2023, 12, 3)
    horizon_days: int = 28
    half_life_weeks: float = 6.0  # after which a week counts half in the level
    level_prior_days: float = 28.0  # days of the whole history's mean mixed into the level
    weekday_prior_trips: float = 300.0  # trips with the city's rhythm mixed into the cell's


def daily_pickups(trips: DataFrame, rules: ForecastRules = ForecastRules()) -> DataFrame:
    """Pickups per cell and date, from the start of the history to the end of the horizon; days without any have no row."""
    day = F.to_date("tpep_pickup_datetime")
    last = rules.history_end + timedelta(days=rules.horizon_days)
    return (
        trips.where(F.col("h3_pickup_res8").isNotNull() & day.between(F.lit(rules.history_start), F.lit(last)))
        .groupBy(F.col("h3_pickup_res8").alias("h3_cell"), day.alias("trip_date"))
        .agg(F.count("*").alias("trips"))
    )


def weekday_levels(history: DataFrame, rules: ForecastRules = ForecastRules()) -> DataFrame:
    """Expected pickups of every cell for each ``weekday`` (0 to 6, Monday first).

    ``history`` has ``trips`` per ``h3_cell`` and ``trip_date``. Only whole weeks up to the end of the
    history count, so that all weekdays have as many days.
    """
    weeks = max(1, ((rules.history_end - rules.history_start).days + 1) // 7)
    week = F.floor(F.datediff(F.lit(rules.history_end), "trip_date") / 7)
    known = F.when(week < weeks, F.col("trips")).otherwise(0)  # cells seen only before keep a row
    # Whole numbers add up to the same in any order.
    weight = F.round(WHOLE * F.pow(F.lit(0.5), week / rules.half_life_weeks)).cast("bigint")
    weighted_days = 7 * sum(0.5 ** (k / rules.half_life_weeks) for k in range(weeks))
    on = [F.sum(F.when(F.weekday("trip_date") == d, known).otherwise(0)).alias(f"d{d}") for d in range(7)]
    cells = history.groupBy("h3_cell").agg(F.sum(known).alias("trips"), (F.sum(known * weight) / WHOLE).alias("recent"), *on)
    city = cells.agg(F.sum("trips").alias("city_trips"), *(F.sum(f"d{d}").alias(f"city{d}") for d in range(7))).first()

    mean = F.col("trips") / (7 * weeks)
    level = (F.col("recent") + rules.level_prior_days * mean) / (weighted_days + rules.level_prior_days)

    def expected(d: int):
        rhythm = 7 * (city[f"city{d}"] or 0) / city.city_trips if city.city_trips else 1.0
        effect = (7 * F.col(f"d{d}") + rules.weekday_prior_trips * rhythm) / (F.col("trips") + rules.weekday_prior_trips)
        return F.struct(F.lit(d).alias("weekday"), (level * effect).alias("expected"))

    return cells.select("h3_cell", F.inline(F.array(*map(expected, range(7)))))


def demand_forecast(trips: DataFrame, rules: ForecastRules = ForecastRules()) -> DataFrame:
    """Forecast and actual pickups on each day of the horizon, for every cell with a trip in the history.

    Trips of the horizon are only counted as actual ones; they don't shape a forecast.
    """
    daily = materialize(daily_pickups(trips, rules))  # bounded by cells and days
    history = daily.where(F.col("trip_date") <= F.lit(rules.history_end))
    days = F.sequence(F.lit(rules.history_end + timedelta(days=1)), F.lit(rules.history_end + timedelta(days=rules.horizon_days)))
    horizon = weekday_levels(history, rules).withColumn("trip_date", F.explode(days)).where(F.weekday("trip_date") == F.col("weekday"))
    return horizon.join(daily, ["h3_cell", "trip_date"], "left").select(
        "h3_cell", "trip_date", F.col("expected").alias("forecast_trips"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips")
    )
