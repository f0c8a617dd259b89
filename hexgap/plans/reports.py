"""Report, profile and data-quality jobs over the trip and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgap.operators import drift, quality, reports
from hexgap.operators import trips as trip_ops
from hexgap.plans.gap import revenue_loss_cells
from hexgap.plans.trips import TRIP_TABLES, clean_trips, enriched_trips, normalized_trips
from hexgap.sources.storage import read_table, table_path

# The earlier file schema is the baseline of the drift reports.
BASELINE_SOURCE, COMPARED_SOURCE = "yellow_trips_jan", "yellow_trips"


def gap_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gap_kpis(revenue_loss_cells(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_breakdown(revenue_loss_cells(spark, data_dir))


def loss_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_by_borough(revenue_loss_cells(spark, data_dir))


def loss_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_intensity(revenue_loss_cells(spark, data_dir))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_boroughs(revenue_loss_cells(spark, data_dir))


def borough_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_gap_summary(revenue_loss_cells(spark, data_dir))


def unmapped_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmapped_zone_report(clean_trips(spark, data_dir), read_table(spark, data_dir, "zone_lookup"))


def unmapped_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmapped_trip_pairs(clean_trips(spark, data_dir), read_table(spark, data_dir, "zone_lookup"))


def lookup_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lookup_cardinality(read_table(spark, data_dir, "zone_lookup"))


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_matrix(normalized_trips(spark, data_dir))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(normalized_trips(spark, data_dir))


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(normalized_trips(spark, data_dir))


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = trip_ops.stage_trips(enriched_trips(spark, data_dir))
    return quality.mart_data_tests_one_pass(staged)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_landed_files(read_table(spark, data_dir, "landed_files"))


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.schema_inventory(spark, {t: table_path(data_dir, t) for t in TRIP_TABLES})


def schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inventory(spark, data_dir)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.schema_drift_report(_inventory(spark, data_dir), BASELINE_SOURCE, COMPARED_SOURCE)


def schema_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.schema_position_check(_inventory(spark, data_dir), BASELINE_SOURCE, COMPARED_SOURCE)


def landed_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip files grouped by the schema in their own footers."""
    return drift.schema_generations(drift.landed_schemas(spark, [table_path(data_dir, t) for t in TRIP_TABLES]))
