"""Forecasts beat last week's trips, keep to the history and follow the stated formula."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hexgap.operators.forecast import ForecastRules, demand_forecast
from hexgap.plans.gap import demand_forecast as forecast_job
from hexgap.plans.trips import enriched_trips

RULES = ForecastRules(history_start=date(2024, 1, 1), history_end=date(2024, 1, 29), horizon_days=8)  # from a Monday, with a day over four weeks
START = datetime(2024, 1, 1, 9)


def trips(spark, cells):
    """Trips from the made-up number of pickups per day of each cell."""
    rows = [(cell, START + timedelta(days=d, minutes=i)) for cell, days in cells.items() for d, n in enumerate(days) for i in range(n)]
    return spark.createDataFrame([*rows, (None, START), ("a", None)], "h3_pickup_res8 string, tpep_pickup_datetime timestamp_ntz")


def test_steady_and_quiet_cells(spark):
    week = [1, 1, 1, 1, 1, 8, 1]
    cells = {"a": week * 4 + [1] + [5] * 8, "b": [0] + [3] * 28, "early": [2], "new": [0] * 29 + [4]}
    found = {(r.h3_cell, r.trip_date): r for r in demand_forecast(trips(spark, cells), RULES).collect()}
    assert {c for c, _ in found} == {"a", "b", "early"} and len(found) == 3 * 8
    assert {d for _, d in found} == {date(2024, 1, 30) + timedelta(days=i) for i in range(8)}
    assert {r.forecast_trips for (c, _), r in found.items() if c == "early"} == {0.0}
    assert found["a", date(2024, 1, 30)].actual_trips == 5 and found["b", date(2024, 1, 30)].actual_trips == 0
    # Cell b has 3 pickups on every day; only the city's Saturdays move its forecast.
    a, b = (sum(r.forecast_trips for (c, d), r in found.items() if c == cell and d < date(2024, 2, 6)) for cell in "ab")
    assert (a, b) == (pytest.approx(14, rel=0.02), pytest.approx(21, rel=1e-9))
    city = 7 * (4 * 8 + 4 * 3) / (4 * 14 + 4 * 21)
    assert found["b", date(2024, 2, 3)].forecast_trips == pytest.approx(3 * (7 * 12 + 300 * city) / (84 + 300))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_error_against_last_week(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = forecast_job(spark, folder)
    week = enriched_trips(spark, folder).where("to_date(tpep_pickup_datetime) BETWEEN '2023-11-27' AND '2023-12-03'")
    week = week.groupBy(F.col("h3_pickup_res8").alias("h3_cell"), F.weekday("tpep_pickup_datetime").alias("w")).agg(F.count("*").alias("naive"))
    both = found.withColumn("w", F.weekday("trip_date")).join(week, ["h3_cell", "w"], "left").fillna(0, ["naive"])
    own, naive, rows, low = both.agg(F.expr("sum(pow(forecast_trips - actual_trips, 2))"), F.expr("sum(pow(naive - actual_trips, 2))"), F.count("*"), F.min("forecast_trips")).first()
    assert rows % 28 == 0 and low >= 0
    assert own <= 0.7 * naive


def test_trips_of_the_horizon_change_no_forecast(spark, sf001):
    every = enriched_trips(spark, sf001)
    before = every.where("tpep_pickup_datetime < '2023-12-04' OR VendorID = 1")
    one, other = ({(r.h3_cell, r.trip_date): r.forecast_trips for r in demand_forecast(t).collect()} for t in (every, before))
    assert one == other


def test_no_trips(spark):
    assert demand_forecast(trips(spark, {}).limit(0)).count() == 0
