"""Zone geometry, grid and proximity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import GapRules
from hexgap.operators import lookup_audit, spatial
from hexgap.operators.rebalancing import rebalancing_plan
from hexgap.operators.quality import check_row_count
from hexgap.plans.gap import gap_cells, gap_cells_named, revenue_loss_cells
from hexgap.plans.trips import clean_trips
from hexgap.sources.storage import materialize, read_table, work_dir
from hexgap.sources.zones import read_lookup_csv, read_zone_geojson, write_grid, write_lookup_csv

GRID_CELL_RANGE = (900, 1200)


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_features(read_table(spark, data_dir, "taxi_zones"))


def duplicate_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.duplicate_zone_features(zone_features(spark, data_dir))


def zone_features_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.dedupe_zone_features(zone_features(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_centroids(zone_features(spark, data_dir))


def zone_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the zone-to-cell lookup, write it as headed CSV and read it back with declared types."""
    lookup = spatial.build_zone_lookup(zone_features_deduped(spark, data_dir), read_table(spark, data_dir, "hex_cells"))
    path = work_dir(spark, "zone_lookup", data_dir)
    write_lookup_csv(lookup, path)
    return read_lookup_csv(spark, path)


def zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.polyfill_cells(zone_features(spark, data_dir), read_table(spark, data_dir, "hex_cells"))


def zone_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polyfill the zones, check the cell count, write the grid and read it back."""
    grid = zone_grid(spark, data_dir)
    low, high = GRID_CELL_RANGE
    bad = check_row_count(grid, low, high).collect()
    if bad:
        raise ValueError(f"grid has {bad[0]['row_count']} cells, outside {low}..{high}")
    path = work_dir(spark, "zone_grid", data_dir)
    write_grid(grid, path)
    return spark.read.parquet(path)


def load_zone_file(spark: SparkSession, path: str, cells: DataFrame, target: str) -> DataFrame:
    """Map every grid cell to the zone of the GeoJSON file ``path`` that holds its centre; write and return that table."""
    spatial.cell_zones(spatial.zone_features(read_zone_geojson(spark, path)), cells).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose hand-kept lookup row disagrees with their polygon."""
    built = spatial.build_zone_lookup(zone_features_deduped(spark, data_dir), read_table(spark, data_dir, "hex_cells"))
    return lookup_audit.zone_lookup_audit(read_table(spark, data_dir, "zone_lookup"), built, clean_trips(spark, data_dir))


def cell_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.cell_polygons(read_table(spark, data_dir, "hex_cells"))


def zone_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every zone that its cells and its lookup cell cover, to judge the zone-to-cell lookup."""
    features = materialize(zone_features(spark, data_dir))
    return spatial.zone_cell_coverage(features, read_table(spark, data_dir, "hex_cells"), zone_lookup_build(spark, data_dir))


def borough_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    named = materialize(gap_cells_named(spark, data_dir))  # read twice; bounded by the grid
    return spatial.validate_boroughs(named, read_table(spark, data_dir, "hex_cells"), zone_features(spark, data_dir))


def _near_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    under = revenue_loss_cells(spark, data_dir).filter(F.col("zone_status") == "UNDERSUPPLIED")
    return spatial.cells_near_hubs(under, read_table(spark, data_dir, "hex_cells"), read_table(spark, data_dir, "transit_hubs"))


def cells_near_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _near_hubs(spark, data_dir)
        .drop("estimated_revenue_loss_usd")
        .orderBy(F.col("revenue_loss").desc(), "hub_name", "h3_cell")
    )


def hub_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.hub_loss_summary(read_table(spark, data_dir, "transit_hubs"), _near_hubs(spark, data_dir))


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str, rules: GapRules = GapRules()) -> DataFrame:
    """Which oversupplied cells should send idle taxis to which undersupplied ones, and the shortfall that is left."""
    return rebalancing_plan(gap_cells(spark, data_dir, rules), read_table(spark, data_dir, "hex_cells"))


def h3_cell_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone feature indexed to resolution-8 cell ids of the grid table."""
    return spatial.index_zones(zone_features(spark, data_dir), read_table(spark, data_dir, "hex_cells"))
