"""Side effects the writing jobs promise: lineage, gates, replacement and views."""

import pytest

from hexgap.plans import build, geometry, streets
from hexgap.sources.lake import add_lineage, land_months
from hexgap.sources.storage import work_dir


def test_landed_rows_carry_source_file_and_ingestion_time(spark, sf0001, scratch):
    from datetime import datetime

    lake = f"{scratch}/lake"
    land_months(add_lineage(spark.read.parquet(f"{sf0001}/yellow_trips_jan.parquet"), datetime(2024, 1, 2, 3, 4, 5)), lake)
    rows = spark.read.parquet(lake).select("_source_file", "_ingested_at").distinct().collect()
    assert len(rows) == 1 and rows[0]._source_file.endswith("yellow_trips_jan.parquet")
    assert str(rows[0]._ingested_at) == "2024-01-02 03:04:05"


def test_grid_gate_fails_outside_the_range(spark, sf001, monkeypatch):
    monkeypatch.setattr(geometry, "GRID_CELL_RANGE", (10, 20))
    with pytest.raises(ValueError, match="outside 10..20"):
        geometry.zone_grid_build(spark, sf001)


def test_grid_is_written_once_and_readable(spark, sf001):
    grid = geometry.zone_grid_build(spark, sf001)
    assert grid.count() == geometry.zone_grid(spark, sf001).count()
    assert set(grid.columns) == {"h3_index", "h3_centroid_lat", "h3_centroid_lng", "h3_resolution", "h3_parent_res7"}


def test_serving_table_is_recomputed_on_rerun(spark, sf001):
    first = {r.h3_cell: r.road_segment_count for r in streets.road_density_update(spark, sf001).collect()}
    again = {r.h3_cell: r.road_segment_count for r in streets.road_density_update(spark, sf001).collect()}
    direct = {r.h3_cell: r.road_segment_count for r in streets.road_density(spark, sf001).collect()}
    assert first == again == direct


def test_staging_is_a_named_view_over_the_written_table(spark, sf001):
    rows = build.staged_trips(spark, sf001)
    assert spark.catalog.tableExists(build.STAGING_VIEW)
    assert rows.count() == spark.table(build.STAGING_VIEW).count() > 0
    written = spark.read.parquet(build.enriched_table(spark, sf001))
    assert "pickup_date" in written.columns


def test_build_replaces_tables_with_identical_content(spark, sf0001):
    a = build.supply_demand_build(spark, sf0001).collect()
    b = build.supply_demand_build(spark, sf0001).collect()
    assert sorted(a) == sorted(b)

