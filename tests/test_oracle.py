"""Spark jobs against DuckDB statements of the same results, at sf0.01."""

import pytest

from hexgap.plans import gap, oracle_sql, reports, trips
from tests.helpers import assert_same_rows, duck

CASES = [
    (trips.normalized_trips, oracle_sql.NORMALIZED_TRIPS_SQL),
    (trips.clean_trips, oracle_sql.CLEAN_TRIPS_SQL),
    (trips.cleaning_funnel, oracle_sql.CLEANING_FUNNEL_SQL),
    (gap.demand_by_bucket, oracle_sql.DEMAND_BY_BUCKET_SQL),
    (gap.supply_by_bucket, oracle_sql.SUPPLY_BY_BUCKET_SQL),
    (gap.bucket_gap, oracle_sql.BUCKET_GAP_SQL),
    (gap.gap_cells, oracle_sql.GAP_CELLS_SQL),
    (gap.gap_cells_named, oracle_sql.GAP_CELLS_NAMED_SQL),
    (gap.revenue_loss_cells, oracle_sql.REVENUE_LOSS_CELLS_SQL),
    (trips.top_pickup_cells, oracle_sql.TOP_PICKUP_CELLS_SQL),
    (trips.trips_by_weekday, oracle_sql.TRIPS_BY_WEEKDAY_SQL),
    (trips.trips_by_hour, oracle_sql.TRIPS_BY_HOUR_SQL),
    (reports.unmapped_zone_report, oracle_sql.UNMAPPED_ZONE_REPORT_SQL),
    (reports.lookup_cardinality, oracle_sql.LOOKUP_CARDINALITY_SQL),
    (reports.late_arrival_matrix, oracle_sql.LATE_ARRIVAL_MATRIX_SQL),
    (trips.staged_trips, oracle_sql.STAGED_TRIPS_SQL),
    (reports.duplicate_trip_report, oracle_sql.DUPLICATE_TRIP_REPORT_SQL),
    (reports.landed_file_audit, oracle_sql.LANDED_FILE_AUDIT_SQL),
    (reports.status_breakdown, oracle_sql.STATUS_BREAKDOWN_SQL),
    (reports.gap_kpis, oracle_sql.GAP_KPIS_SQL),
    (reports.loss_by_borough, oracle_sql.LOSS_BY_BOROUGH_SQL),
    (reports.borough_gap_summary, oracle_sql.BOROUGH_GAP_SUMMARY_SQL),
    (reports.loss_intensity, oracle_sql.LOSS_INTENSITY_SQL),
    (reports.distinct_boroughs, oracle_sql.DISTINCT_BOROUGHS_SQL),
    (reports.unmapped_trip_pairs, oracle_sql.UNMAPPED_TRIP_PAIRS_SQL),
    (gap.monthly_cell_gap, oracle_sql.MONTHLY_CELL_GAP_SQL),
    (gap.parent_cell_rollup, oracle_sql.PARENT_CELL_ROLLUP_SQL),
    (reports.trip_null_profile, oracle_sql.TRIP_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001, sql))


def test_temporal_patterns_match_duckdb(spark, sf001):
    cols = ["day_of_week", "hour_of_day", "total_demand_trips", "total_supply_trips",
            "undersupplied_cell_count", "active_cell_count", "undersupply_cell_rate"]
    assert_same_rows(gap.temporal_patterns(spark, sf001).select(*cols), duck(sf001, oracle_sql.TEMPORAL_PATTERN_COUNTS_SQL), cols)


def test_temporal_mean_ratio_is_exact(spark, sf001):
    from fractions import Fraction

    from pyspark.sql import functions as F

    g = gap.bucket_gap(spark, sf001).filter(F.col("demand_trips") > 0)
    sums = {}
    for r in g.select("day_of_week", "hour_of_day", "supply_trips", "demand_trips").collect():
        t, n = sums.get((r[0], r[1]), (Fraction(0), 0))
        sums[(r[0], r[1])] = (t + Fraction(r[2], r[3]), n + 1)
    for r in gap.temporal_patterns(spark, sf001).collect():
        t, n = sums[(r.day_of_week, r.hour_of_day)]
        q = t / n * 10000
        assert r.avg_supply_demand_ratio == ((2 * q.numerator + q.denominator) // (2 * q.denominator)) / 10000


def test_temporal_median_is_a_ratio_near_the_middle(spark, sf001):
    from pyspark.sql import functions as F

    g = gap.bucket_gap(spark, sf001).filter(F.col("demand_trips") > 0)
    ratios = {}
    for r in g.select("day_of_week", "hour_of_day", "bucket_supply_demand_ratio").collect():
        ratios.setdefault((r[0], r[1]), []).append(r[2])
    for r in gap.temporal_patterns(spark, sf001).collect():
        values = sorted(ratios[(r.day_of_week, r.hour_of_day)])
        n = len(values)
        ranks = [k + 1 for k, v in enumerate(values) if v == r.median_supply_demand_ratio]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_landed_file_audit_at_sf01(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = reports.landed_file_audit(spark, d)
    assert got.count() > 0
    assert_same_rows(got, duck(d, oracle_sql.LANDED_FILE_AUDIT_SQL))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_duckdb(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd, sql))
