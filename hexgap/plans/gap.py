"""Gap jobs: bucket tables, cell marts, revenue and the weekly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import GapRules
from hexgap.functions.grid import parent_cell
from hexgap.operators import forecast
from hexgap.operators import gap as gap_ops
from hexgap.plans.trips import enriched_trips
from hexgap.sources.storage import materialize, read_table


def demand_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.demand_by_bucket(enriched_trips(spark, data_dir))


def supply_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.supply_by_bucket(enriched_trips(spark, data_dir))


def bucket_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.bucket_gap(enriched_trips(spark, data_dir))


def gap_cells(spark: SparkSession, data_dir: str, rules: GapRules = GapRules()) -> DataFrame:
    return gap_ops.gap_cells(bucket_gap(spark, data_dir), rules)


def gap_cells_named(spark: SparkSession, data_dir: str, rules: GapRules = GapRules()) -> DataFrame:
    return gap_ops.gap_cells_named(gap_cells(spark, data_dir, rules), read_table(spark, data_dir, "zone_lookup"))


def revenue_loss_cells(spark: SparkSession, data_dir: str, rules: GapRules = GapRules()) -> DataFrame:
    return gap_ops.revenue_loss_cells(gap_cells_named(spark, data_dir, rules), rules)


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    # the bucket table (bounded by cells x 168) feeds two aggregations; computed once
    return gap_ops.temporal_patterns(materialize(bucket_gap(spark, data_dir)))


def top_cell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.top_cell_gap(materialize(bucket_gap(spark, data_dir)), 5)


def parent_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.parent_cell_rollup(bucket_gap(spark, data_dir), parent_cell(F.col("h3_cell"), 7))


def undersupplied_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cells are undersupplied and what that costs, on any data size.

    The volume floor is 50 pickups so that small samples still yield cells.
    """
    rules = GapRules(min_demand=50)
    return revenue_loss_cells(spark, data_dir, rules).filter(F.col("zone_status") == "UNDERSUPPLIED")


def monthly_cell_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.monthly_cell_gap(enriched_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's daily pickups four weeks ahead, next to those that came."""
    return forecast.demand_forecast(enriched_trips(spark, data_dir))


def lost_revenue_windows(spark: SparkSession, data_dir: str, rules: GapRules = GapRules()) -> DataFrame:
    """When in the week each analysed cell runs short of taxis, and what that costs."""
    buckets = materialize(bucket_gap(spark, data_dir))  # read twice; bounded by cells x 168
    named = gap_ops.gap_cells_named(gap_ops.gap_cells(buckets, rules), read_table(spark, data_dir, "zone_lookup"))
    return gap_ops.lost_revenue_windows(buckets, named, rules)
