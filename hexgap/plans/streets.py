"""Street extraction, street files, the keyed street table and road density jobs."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.operators import roads, spatial
from hexgap.operators import streets as street_ops
from hexgap.operators import zone_streets
from hexgap.plans.gap import revenue_loss_cells
from hexgap.sources.geoparquet import read_street_geoparquet, write_street_geoparquet
from hexgap.sources.storage import materialize, read_table, work_dir
from hexgap.sources.street_table import create_street_table, insert_new_streets, read_street_table

log = logging.getLogger(__name__)


def drivable_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_ops.drivable_ways(read_table(spark, data_dir, "osm_ways"))


def assemble_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_ops.assemble_streets(drivable_ways(spark, data_dir), read_table(spark, data_dir, "osm_nodes"))


def streets_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_ops.streets_in_bbox(assemble_streets(spark, data_dir))


def extracted_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivable streets of the study area, one line per way id (its highest version)."""
    return street_ops.latest_streets(streets_in_bbox(spark, data_dir))


def streets_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_ops.streets_by_class(extracted_streets(spark, data_dir))


def extract_street_file(spark: SparkSession, data_dir: str) -> str:
    """Write the extracted streets as a new GeoParquet file set; return its folder.

    Logs the number of streets per class.
    """
    path = f"{work_dir(spark, 'streets', data_dir)}/run-{uuid.uuid4().hex}"
    streets = extracted_streets(spark, data_dir)
    write_street_geoparquet(streets, path)
    for row in street_ops.streets_by_class(read_street_geoparquet(spark, path)).collect():
        log.info("streets %s: %d", row["highway"], row["streets"])
    return path


def street_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and write the street file; return the streets that it holds."""
    return read_street_geoparquet(spark, extract_street_file(spark, data_dir))


def street_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the street file, then read its binary lines back into vertex arrays."""
    return read_street_geoparquet(spark, extract_street_file(spark, data_dir))


def street_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study-area streets into an empty keyed table twice; the second load adds nothing."""
    path = work_dir(spark, "street_table", data_dir)
    create_street_table(spark, path)
    batch = streets_in_bbox(spark, data_dir)
    insert_new_streets(spark, path, batch)
    insert_new_streets(spark, path, batch)
    return read_street_table(spark, path)


def analysed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart computed once (one row per analysed cell, bounded by the grid)."""
    return materialize(revenue_loss_cells(spark, data_dir))


def road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_ops.road_density(
        analysed_cells(spark, data_dir), read_table(spark, data_dir, "hex_cells"), extracted_streets(spark, data_dir)
    )


def serving_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue mart with each cell's road count, computed without writing."""
    revenue = analysed_cells(spark, data_dir)
    density = street_ops.road_density(revenue, read_table(spark, data_dir, "hex_cells"), extracted_streets(spark, data_dir))
    return roads.serving_cells(revenue, density)


def road_density_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load streets into the keyed table, recompute road counts and rewrite the serving table.

    Logs the cells with roads, the road statistics by status and the access verdict.
    """
    table = work_dir(spark, "street_table_serving", data_dir)
    create_street_table(spark, table)
    insert_new_streets(spark, table, streets_in_bbox(spark, data_dir))
    revenue = analysed_cells(spark, data_dir)
    density = street_ops.road_density(revenue, read_table(spark, data_dir, "hex_cells"), read_street_table(spark, table))
    target = work_dir(spark, "serving_cells", data_dir)
    roads.serving_cells(revenue, density).write.mode("overwrite").parquet(target)
    served = spark.read.parquet(target)
    with_roads = served.filter(F.col("road_segment_count") > 0).count()
    log.info("cells with roads: %d", with_roads)
    for row in roads.road_stats_by_status(served).collect():
        log.info("roads by status: %s", row.asDict())
    log.info("road access: %s", roads.road_access_verdict(served).first().asDict())
    return served


def road_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_stats_by_status(serving_cells(spark, data_dir))


def road_access_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_access_verdict(serving_cells(spark, data_dir))


def road_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.road_distribution(serving_cells(spark, data_dir))


def undersupplied_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.undersupplied_report(serving_cells(spark, data_dir))


def zone_detail(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Detail table of all cells, or of the ``statuses`` and ``borough`` chosen."""
    return roads.zone_detail(serving_cells(spark, data_dir), **chosen)


def export_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return roads.export_cell_features(serving_cells(spark, data_dir), spatial.cell_polygons(read_table(spark, data_dir, "hex_cells")))


def zone_street_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street length and density of every taxi zone, from the extracted street file."""
    features = spatial.zone_features(read_table(spark, data_dir, "taxi_zones"))
    return zone_streets.zone_street_length(features, street_extraction(spark, data_dir))
