"""Streaming jobs over the trip files of a folder, one feed per trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexgap.plans.build import ENRICHED_COLUMNS
from hexgap.plans.trips import TRIP_TABLES, zone_lookup
from hexgap.sources.storage import table_path, work_dir
from hexgap.streaming.bucket_counts import current_counts, run_bucket_counts
from hexgap.streaming.enrichment import run_incremental_enrichment
from hexgap.streaming.sources import LandingFeed, feed_from_table


def trip_feeds(spark: SparkSession, data_dir: str) -> list[LandingFeed]:
    return [feed_from_table(spark, table_path(data_dir, name)) for name in TRIP_TABLES]


def incremental_trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trip files not yet processed into the enriched table; return the table."""
    root = work_dir(spark, "incremental_enrichment", data_dir)
    target = f"{root}/table"
    run_incremental_enrichment(spark, trip_feeds(spark, data_dir), zone_lookup(spark, data_dir), target, f"{root}/checkpoint")
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)


def streaming_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold trip files not yet processed into the running bucket counts; return the counts."""
    root = work_dir(spark, "bucket_counts", data_dir)
    run_bucket_counts(spark, trip_feeds(spark, data_dir), zone_lookup(spark, data_dir), f"{root}/changed", f"{root}/checkpoint")
    return current_counts(spark, f"{root}/checkpoint")
