"""Physical plan properties the jobs rely on at scale."""

import re

from hexgap.plans import gap, geometry, streets


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bucket_gap_broadcasts_pushes_down_and_shuffles_once(spark, sf001):
    df = gap.bucket_gap(spark, sf001)
    plan = plan_of(df)
    tree = plan.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) == 1
    assert "GreaterThanOrEqual(trip_distance,0.1)" in plan and "LessThanOrEqual(fare_amount,500.0)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_trip_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(gap.bucket_gap(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("tip_amount" not in line and "VendorID" not in line for line in read)


def test_spatial_joins_are_equi_joins(spark, sf001):
    for df in (streets.road_density(spark, sf001), geometry.zone_grid(spark, sf001), geometry.cells_near_hubs(spark, sf001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _trip_scans(df) -> int:
    df.collect()
    locations = [line for line in plan_of(df).splitlines() if line.startswith("Location")]
    return sum("yellow_trips.parquet" in line for line in locations)


def test_queries_read_the_trips_once(spark, sf001):
    from hexgap.plans import reports, trips

    for job in (gap.bucket_gap, gap.parent_cell_rollup, gap.revenue_loss_cells, reports.unmapped_zone_report, trips.cleaning_funnel):
        assert _trip_scans(job(spark, sf001)) == 1, job.__name__
