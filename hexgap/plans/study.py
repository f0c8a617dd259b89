"""The whole study in one run, from raw files to the table that the maps are served from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgap.operators import roads
from hexgap.operators import streets as street_ops
from hexgap.plans.build import build_models, enrich_landed_months, read_enriched, trip_month_landing
from hexgap.plans.geometry import zone_grid_build, zone_lookup_build
from hexgap.plans.streets import extract_street_file
from hexgap.sources.geoparquet import read_street_geoparquet
from hexgap.sources.storage import read_table, work_dir


def study_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced cells with their road counts, from raw trips, zone polygons and map ways alone.

    Zones get their cells from their centroids; no hand-kept lookup is read. The run
    lands the trips by month, builds grid and lookup, enriches the landed months,
    builds the gap tables, extracts the streets and writes the serving table. It stops where the
    grid has too few or too many cells, or where a data test fails.
    """
    root = work_dir(spark, "study", data_dir)
    trip_month_landing(spark, data_dir)
    zone_grid_build(spark, data_dir)
    lookup = zone_lookup_build(spark, data_dir)
    enrich_landed_months(spark, work_dir(spark, "lake", data_dir), work_dir(spark, "zone_lookup", data_dir), f"{root}/enriched")
    models = build_models(spark, read_enriched(spark, f"{root}/enriched"), lookup, f"{root}/models")
    revenue = spark.read.parquet(models["revenue_loss_cells"])
    grid = read_table(spark, data_dir, "hex_cells")
    streets = read_street_geoparquet(spark, extract_street_file(spark, data_dir))
    roads.serving_cells(revenue, street_ops.road_density(revenue, grid, streets)).write.mode("overwrite").parquet(f"{root}/serving_cells")
    return spark.read.parquet(f"{root}/serving_cells")
