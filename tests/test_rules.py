"""Hand cases of cleaning, buckets, cell scoring and pricing, on rows the tests build."""

import math
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hexgap.config import GapRules
from hexgap.functions.rounding import mean_of_ratios, round_ratio
from hexgap.operators import gap as gap_ops
from hexgap.operators import reports
from hexgap.operators import trips as trip_ops

TRIP_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, total_amount double"
)


def trip(**over):
    """A valid trip, made up for the test, with some fields replaced."""
    base = dict(
        tpep_pickup_datetime=datetime(2023, 3, 1, 10, 0, 0),
        tpep_dropoff_datetime=datetime(2023, 3, 1, 10, 20, 0),
        PULocationID=10,
        DOLocationID=20,
        passenger_count=1.0,
        trip_distance=2.0,
        fare_amount=12.5,
        total_amount=20.0,
    )
    base.update(over)
    return tuple(base.values())


KEPT = [
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 10, 0, 1)),
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 13, 0, 0)),
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 13, 0, 0, 900000)),  # 10,800 whole seconds
    dict(PULocationID=1),
    dict(DOLocationID=263),
    dict(passenger_count=8.0),
    dict(passenger_count=8.9),
    dict(trip_distance=0.1),
    dict(trip_distance=100.0),
    dict(fare_amount=2.5),
    dict(total_amount=500.0),
]
DROPPED = [
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 9, 59, 59)),
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 10, 0, 0)),
    dict(tpep_dropoff_datetime=datetime(2023, 3, 1, 13, 0, 1)),
    dict(tpep_pickup_datetime=None),
    dict(tpep_dropoff_datetime=None),
    dict(PULocationID=264),
    dict(DOLocationID=265),
    dict(DOLocationID=None),
    dict(passenger_count=0.0),
    dict(passenger_count=0.9),
    dict(passenger_count=9.0),
    dict(passenger_count=float("nan")),
    dict(passenger_count=None),
    dict(trip_distance=0.09),
    dict(trip_distance=100.01),
    dict(trip_distance=float("nan")),
    dict(fare_amount=2.49),
    dict(total_amount=500.01),
]


def test_cleaning_bounds(spark):
    rows = [trip(**c) for c in KEPT] + [trip(**c) for c in DROPPED]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    assert trip_ops.clean_trips(df).count() == len(KEPT)


def test_sunday_night_trip_buckets_at_pickup(spark):
    df = spark.createDataFrame(
        [trip(tpep_pickup_datetime=datetime(2023, 3, 5, 23, 50), tpep_dropoff_datetime=datetime(2023, 3, 6, 0, 10))], TRIP_SCHEMA
    )
    row = trip_ops.add_week_buckets(df).first()
    assert (row.day_of_week, row.hour_of_day) == (6, 23)


def test_bucket_metrics(spark):
    # (cell, demand trips, supply trips) built as trips from cell A to cell B and back
    d = spark.createDataFrame([(4, 1), (3, 0), (0, 5), (1, 42)], "d long, s long")
    out = d.select(*gap_ops.gap_metrics(F.col("d"), F.col("s"))).collect()
    assert [(r[0], r[1], r[2]) for r in out] == [(-3, 0.25, 0.75), (-3, 0.0, 1.0), (5, None, None), (41, 42.0, 0.0)]


CELLS = [
    # demand, supply, ratio, unmet, oversupply, status, rank, loss, unmet trips
    (600, 0, 0.0, 1.0, 0.0, "UNDERSUPPLIED", 1, 11100.00, 600),
    (1000, 200, 0.2, 0.8, 0.0, "UNDERSUPPLIED", 2, 14800.00, 800),
    (500, 100, 0.2, 0.8, 0.0, "UNDERSUPPLIED", 3, 7400.00, 400),
    (700, 300, 0.4286, 0.5714, 0.0, "UNDERSUPPLIED", 4, 7399.63, 400),
    (1000, 899, 0.899, 0.101, 0.0, "UNDERSUPPLIED", 5, 1868.50, 101),
    (100000, 89996, 0.9, 0.1, 0.0, "BALANCED", 6, 0.0, 0),
    (1000, 900, 0.9, 0.1, 0.0, "BALANCED", 7, 0.0, 0),
    (1000, 1100, 1.1, 0.0, 0.1, "BALANCED", 8, 0.0, 0),
    (1000, 1101, 1.101, 0.0, 0.101, "OVERSUPPLIED", 8, 0.0, 0),
    (500, 21000, 42.0, 0.0, 41.0, "OVERSUPPLIED", 10, 0.0, 0),
]


def test_cells_status_rank_and_loss(spark):
    rows = [(f"c{i:02d}", 0, 0, d, s) for i, (d, s, *_) in enumerate(CELLS)] + [("small", 0, 0, 499, 0)]
    gap = spark.createDataFrame(rows, "h3_cell string, day_of_week int, hour_of_day int, demand_trips long, supply_trips long")
    cells = gap_ops.gap_cells(gap, GapRules())
    # zone and borough names are made up for the test
    lookup = spark.createDataFrame([(1, "c00", "Zone A", "Borough")], "location_id int, h3_res8 string, zone_name string, borough string")
    rev = gap_ops.revenue_loss_cells(gap_ops.gap_cells_named(cells, lookup)).orderBy("h3_cell").collect()
    assert len(rev) == len(CELLS)
    for r, (d, s, ratio, unmet, over, status, rank, loss, trips) in zip(rev, CELLS):
        assert (r.total_demand_trips, r.supply_demand_ratio, r.unmet_demand_rate, r.oversupply_ratio) == (d, ratio, unmet, over)
        assert (r.zone_status, r.gap_rank, r.estimated_revenue_loss_usd, r.estimated_unmet_trips) == (status, rank, loss, trips)
    assert rev[0].total_revenue_loss_usd == pytest.approx(42568.13, abs=1e-9)
    assert rev[0].zone_name == "Zone A" and rev[1].zone_name is None


def test_round_ratio_is_exact(spark):
    pairs = [(1, 8), (3, 8), (5, 8), (1005, 1000), (2, 3), (0, 7), (123456789, 1000), (89996, 100000), (7, 2)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r"))
    for n, d, r in df.collect():
        q = Fraction(n, d) * 100
        expected = (q.numerator * 2 + q.denominator) // (2 * q.denominator)
        assert r == expected / 100


def test_one_pass_totals_equal_separate_tables(spark, sf001):
    from hexgap.plans.trips import enriched_trips

    trips = enriched_trips(spark, sf001)
    totals = gap_ops.bucket_totals(trips)
    for a, b in [
        (gap_ops.demand_from_totals(totals), gap_ops.demand_by_bucket(trips)),
        (gap_ops.supply_from_totals(totals), gap_ops.supply_by_bucket(trips)),
        (gap_ops.gap_from_totals(totals), gap_ops.align_demand_supply(gap_ops.demand_by_bucket(trips), gap_ops.supply_by_bucket(trips))),
        (gap_ops.bucket_gap(trips), gap_ops.gap_from_totals(totals)),
    ]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_demand_equals_supply_equals_trips(spark, sf001):
    from hexgap.plans.trips import enriched_trips

    trips = enriched_trips(spark, sf001)
    g = gap_ops.bucket_gap(trips).agg(F.sum("demand_trips"), F.sum("supply_trips")).first()
    n = trips.count()
    assert g[0] == n == g[1]


def test_reports_with_no_cells(spark):
    empty = spark.createDataFrame(
        [], "h3_cell string, zone_name string, borough string, zone_status string, estimated_revenue_loss_usd double, unmet_demand_rate double"
    )
    k = reports.gap_kpis(empty).first()
    assert k.total_loss_usd == 0.0 and k.cells_analyzed == 0 and k.undersupplied_pct is None and k.worst_zone_name is None
    s = reports.status_breakdown(empty).collect()
    assert [(r.zone_status, r.cell_count, r.pct) for r in s] == [("UNDERSUPPLIED", 0, None), ("BALANCED", 0, None), ("OVERSUPPLIED", 0, None)]
    assert reports.loss_intensity(empty).count() == 0


def test_mart_data_tests_catch_planted_faults(spark):
    from hexgap.operators import quality

    staged = spark.createDataFrame([("a", None, 7, 1), ("a", "b", None, None)], "h3_pickup_res8 string, h3_dropoff_res8 string, day_of_week int, hour_of_day int")
    cells = spark.createDataFrame([(-0.1, 1.5, "WRONG"), (None, None, None)], "supply_demand_ratio double, unmet_demand_rate double, zone_status string")
    got = {r.test_name: r.failing_rows for r in quality.mart_data_tests(staged, cells).collect()}
    assert got == {
        "stg_pickup_cell_not_null": 0,
        "stg_dropoff_cell_not_null": 1,
        "stg_weekday_not_null": 1,
        "stg_weekday_accepted": 1,
        "stg_hour_not_null": 1,
        "gap_unmet_rate_not_null": 1,
        "gap_ratio_not_null": 1,
        "gap_status_accepted": 1,
        "gap_ratio_non_negative": 1,
        "gap_unmet_rate_range": 1,
    }


def test_report_rounding_has_no_double_rounding(spark):
    from hexgap.operators import roads

    cells = spark.createDataFrame(
        [("a", "z", 3, 0.12345, 4999.99, "UNDERSUPPLIED"), ("b", "y", 4, 0.5, 5000.0, "UNDERSUPPLIED"), ("c", "x", 4, 0.5, 0.0, "UNDERSUPPLIED")],
        "h3_cell string, zone_name string, road_segment_count long, unmet_demand_rate double, estimated_revenue_loss_usd double, zone_status string",
    )
    rep = {r.h3_cell: r.loss_m for r in roads.undersupplied_report(cells).collect()}
    assert rep == {"a": 0.0, "b": 0.01, "c": 0.0}
    stats = roads.road_stats_by_status(cells).first()
    assert stats.avg_road_segments == 3.7  # 11 / 3 = 3.666...


def test_duplicate_keys_returns_every_repeated_row(spark, sf001):
    from hexgap.operators import quality
    from hexgap.plans import geometry

    dup = quality.duplicate_keys(geometry.zone_features(spark, sf001).filter(F.col("location_id").isNotNull()), ["location_id"])
    ids = [r.location_id for r in dup.collect()]
    assert ids == sorted(ids) and len(ids) >= 2 and all(ids.count(i) >= 2 for i in ids)


def test_one_pass_data_tests_equal_two_pass(spark, sf001):
    from hexgap.operators import quality
    from hexgap.plans.trips import enriched_trips

    staged = trip_ops.stage_trips(enriched_trips(spark, sf001))
    one = {r.test_name: r.failing_rows for r in quality.mart_data_tests_one_pass(staged).collect()}
    two = {r.test_name: r.failing_rows for r in quality.mart_data_tests(staged, gap_ops.gap_cells(gap_ops.bucket_gap(staged))).collect()}
    assert one == two and len(one) == 10


def test_top_cell_gap_from_buckets_equals_ranking_trips(spark, sf001):
    from hexgap.plans.trips import enriched_trips

    trips = enriched_trips(spark, sf001)
    gap = gap_ops.bucket_gap(trips)
    top = [r.h3_cell for r in gap_ops.top_pickup_cells(trips, 5).collect()]
    rows = gap_ops.top_cell_gap(gap, 5).collect()
    assert sorted({r.h3_cell for r in rows}) == sorted(top)
    assert [(r.h3_cell, r.day_of_week, r.hour_of_day) for r in rows] == sorted((r.h3_cell, r.day_of_week, r.hour_of_day) for r in rows)
    assert len(rows) == gap.filter(F.col("h3_cell").isin(top)).count()


def test_means_of_ratios_are_exact(spark):
    """Against fractions, with thirds and sevenths that add up to a tie."""
    draw = random.Random(11)
    groups = [[(draw.randrange(10_000), draw.randint(1, 999)) for _ in range(draw.randint(1, 300))] for _ in range(60)]
    groups += [[(1, 3), (2, 3), (1, 10_000)], [(1, 7), (2, 7), (4, 7), (1, 10_000), (0, 5), (0, 9)] + [(0, 1)] * 14, [(1, 20_000)], [(0, 3)], [(10**12, 7)] * 3]
    rows = [(g, n, d) for g, group in enumerate(groups) for n, d in group]
    df = spark.createDataFrame(rows, "g int, n bigint, d bigint").groupBy("g").agg(mean_of_ratios(F.col("n"), F.col("d"), 4).alias("mean"))
    found = {r.g: r.mean for r in df.collect()}
    for g, group in enumerate(groups):
        mean = sum(Fraction(n, d) for n, d in group) / len(group)
        assert found[g] == math.floor(mean * 10_000 + Fraction(1, 2)) / 10_000
    assert "Python" not in df._jdf.queryExecution().toString() and "Pandas" not in df._jdf.queryExecution().toString()
