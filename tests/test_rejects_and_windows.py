"""Dropped trips with their reasons, and the hours in which cells run short."""

import random

from hexgap.config import GapRules
from hexgap.operators.gap import lost_revenue_windows
from hexgap.operators.trips import rejected_trips
from hexgap.plans import build, gap, trips
from tests.test_rules import TRIP_SCHEMA, trip

NAN = float("nan")


def test_reasons_in_order(spark):
    cases = [
        (trip(), None),
        (trip(tpep_dropoff_datetime=None, fare_amount=-3.0, total_amount=-5.0), ["time", "fare", "total"]),
        (trip(PULocationID=None, DOLocationID=77), ["zone", "cell"]),
        (trip(DOLocationID=264, passenger_count=9.0, trip_distance=NAN), ["zone", "passengers", "distance"]),
        (trip(PULocationID=77), ["cell"]),
        (trip(passenger_count=None, trip_distance=0.09), ["passengers", "distance"]),
    ]
    rows = spark.createDataFrame([r for r, _ in cases], TRIP_SCHEMA)
    lookup = spark.createDataFrame([(10, "a"), (20, "b")], "location_id bigint, h3_res8 string")
    assert sorted(r.reasons for r in rejected_trips(rows, lookup).collect()) == sorted(why for _, why in cases if why)


def test_kept_and_rejected_trips_are_all_trips(spark, sf001):
    rejected = build.rejected_trips(spark, sf001)
    assert rejected.columns == [*trips.normalized_trips(spark, sf001).columns, "reasons"]
    assert rejected.count() + trips.enriched_trips(spark, sf001).count() == trips.normalized_trips(spark, sf001).count()
    assert rejected.where("size(reasons) = 0").isEmpty()


def walked(hours, demand, supply):
    """Windows of one cell by walking round the week."""
    short = [demand[h] > 0 and 10 * supply[h] < 9 * demand[h] for h in range(168)]
    found = []
    for start in range(168):
        if short[start] and (not short[start - 1] or all(short) and start == 0):
            n = 0
            while n < 168 and short[(start + n) % 168]:
                n += 1
            span = [(start + i) % 168 for i in range(n)]
            d, s = sum(demand[h] for h in span), sum(supply[h] for h in span)
            found.append((start // 24, start % 24, n, d, s, d - s, (d - s) * 18.5))
    return found


def test_windows_round_the_week(spark):
    draw = random.Random(2)
    cells = {f"c{i}": ([draw.choice([0, 10, 20]) for _ in range(168)], [draw.choice([0, 9, 17, 18]) for _ in range(168)]) for i in range(6)}
    cells |= {"always": ([10] * 168, [1] * 168), "never": ([10] * 168, [9] * 168), "night": ([10] * 5 + [0] * 160 + [10] * 3, [0] * 168)}
    rows = [(c, h // 24, h % 24, d[h], s[h]) for c, (d, s) in cells.items() for h in range(168) if d[h] or s[h]]
    buckets = spark.createDataFrame(rows, "h3_cell string, day_of_week int, hour_of_day int, demand_trips bigint, supply_trips bigint")
    named = spark.createDataFrame([(c, "z", None) for c in cells], "h3_cell string, zone_name string, borough string")
    found = {(r.h3_cell, r.start_day, r.start_hour, r.hours, r.demand_trips, r.supply_trips, r.unmet_trips, r.estimated_revenue_loss_usd) for r in lost_revenue_windows(buckets, named).collect()}
    assert found == {(c, *w) for c, (d, s) in cells.items() for w in walked(168, d, s)}
    assert ("night", 6, 21, 8, 80, 0, 80, 1480.0) in found


def test_windows_of_the_given_trips(spark, sf001):
    rules = GapRules(min_demand=50)
    found = gap.lost_revenue_windows(spark, sf001, rules)
    cells = {r.h3_cell for r in gap.gap_cells(spark, sf001, rules).select("h3_cell").collect()}
    assert {r.h3_cell for r in found.collect()} <= cells and found.where("unmet_trips <= 0 OR hours > 168").isEmpty()
