"""Trip jobs: normalisation, cleaning, enrichment and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import CleaningRules
from hexgap.operators import gap as gap_ops
from hexgap.operators import trips as trip_ops
from hexgap.sources.storage import bounded_broadcast, read_table, table_path
from hexgap.sources.trips import read_trip_generations

# Trip tables of the landing area, one per file schema generation.
TRIP_TABLES = ("yellow_trips", "yellow_trips_jan")


def normalized_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows of every schema generation in one 19-column trip schema plus year and month."""
    return read_trip_generations(spark, [table_path(data_dir, t) for t in TRIP_TABLES])


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised trips that pass the plausibility bounds."""
    return trip_ops.clean_trips(normalized_trips(spark, data_dir), CleaningRules())


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone-to-cell lookup with a bigint zone id, checked small enough to broadcast."""
    return bounded_broadcast(trip_ops.prepare_lookup(read_table(spark, data_dir, "zone_lookup")))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with both cells, weekday and hour (the enriched trip table, unwritten)."""
    return trip_ops.enrich_trips(normalized_trips(spark, data_dir), zone_lookup(spark, data_dir))


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_ops.stage_trips(enriched_trips(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, cleaned and enriched row counts in one pass over the trips."""
    raw = normalized_trips(spark, data_dir)
    joined = trip_ops.attach_cells(raw, zone_lookup(spark, data_dir))
    ok = F.coalesce(trip_ops.plausible_trip(CleaningRules()), F.lit(False))
    mapped = F.col("h3_pickup_res8").isNotNull() & F.col("h3_dropoff_res8").isNotNull()
    counts = joined.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(ok).alias("cleaned_rows"),
        F.count_if(ok & mapped).alias("enriched_rows"),
    )
    return counts.select(
        "raw_rows",
        "cleaned_rows",
        "enriched_rows",
        (F.col("cleaned_rows") - F.col("enriched_rows")).alias("unmapped_rows"),
        F.when(F.col("raw_rows") > 0, F.lit(100.0) * (F.col("raw_rows") - F.col("cleaned_rows")) / F.col("raw_rows"))
        .otherwise(F.lit(0.0))
        .alias("dropped_pct"),
    )


def top_pickup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.top_pickup_cells(enriched_trips(spark, data_dir), 10)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.frequency_table(enriched_trips(spark, data_dir), "day_of_week")


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_ops.frequency_table(enriched_trips(spark, data_dir), "hour_of_day")
