"""Jobs that write tables: the trip lake, the enriched trip table and the gap models."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hexgap.config import CleaningRules, GapRules
from hexgap.operators import gap as gap_ops
from hexgap.operators import quality
from hexgap.operators import trips as trip_ops
from hexgap.plans.trips import TRIP_TABLES, normalized_trips, zone_lookup
from hexgap.sources.enriched_table import ENRICHED_COLUMNS, commits, read_enriched, replace_rows
from hexgap.sources.lake import add_lineage, land_months, scan_trip_months
from hexgap.sources.storage import bounded_broadcast, read_table, table_path, work_dir
from hexgap.sources.zones import scan_zone_lookup

log = logging.getLogger(__name__)

STAGING_VIEW = "stg_yellow_trips"
MODEL_TABLES = (
    "demand_by_bucket",
    "supply_by_bucket",
    "bucket_gap",
    "gap_cells",
    "gap_cells_named",
    "revenue_loss_cells",
    "temporal_patterns",
)


@dataclass(frozen=True)
class EnrichmentCounts:
    raw_rows: int
    cleaned_rows: int
    enriched_rows: int


def write_enrichment(
    raw: DataFrame, lookup: DataFrame, target: str, source: str = "", months: Iterable[tuple[int, int]] | None = None
) -> EnrichmentCounts:
    """Clean normalised trips, attach cells and buckets, and replace the enriched table ``target``, or only its landing ``months``.

    Raw rows are counted from file footers, so that the cleaning bounds reach the
    scan; the other two counts are observed during the single write pass.
    """
    clean_obs, final_obs = Observation("cleaned"), Observation("enriched")
    cleaned = trip_ops.clean_trips(raw, CleaningRules()).observe(clean_obs, F.count(F.lit(1)).alias("n"))
    mapped = trip_ops.drop_unmapped_trips(trip_ops.attach_cells(cleaned, lookup))
    landed = (100 * F.col("year") + F.col("month")).cast("int").alias("landed_month")
    enriched = trip_ops.add_week_buckets(mapped).select(*ENRICHED_COLUMNS, landed).observe(final_obs, F.count(F.lit(1)).alias("n"))
    replace_rows(enriched, target, source, None if months is None else [100 * y + m for y, m in months])
    counts = EnrichmentCounts(raw.count(), clean_obs.get["n"], final_obs.get["n"])
    log.info("trip enrichment: %s", counts)
    return counts


def run_trip_enrichment(spark: SparkSession, data_dir: str, target: str) -> EnrichmentCounts:
    """Write the enriched table ``target`` from the trip tables and the lookup table in ``data_dir``."""
    return write_enrichment(normalized_trips(spark, data_dir), zone_lookup(spark, data_dir), target, input_state(spark, data_dir))


def enrich_landed_months(
    spark: SparkSession, lake_root: str, lookup_csv: str, target: str, months: Iterable[tuple[int, int]] | None = None, source: str = ""
) -> EnrichmentCounts:
    """Replace the enriched table ``target`` with the trips that landed in the chosen months.

    ``months`` are (year, month) pairs, by default every month in the lake; one that
    has not landed raises FileNotFoundError before anything is written. The landing
    month decides, not the pickup date. Zones get their cells from ``lookup_csv``.
    """
    trips = scan_trip_months(spark, lake_root, months)
    lookup = bounded_broadcast(trip_ops.prepare_lookup(scan_zone_lookup(spark, lookup_csv)))
    return write_enrichment(trips, lookup, target, source)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Short digest of the names, sizes and times of the files that the enriched table is made from."""
    paths = [table_path(data_dir, name) for name in (*TRIP_TABLES, "zone_lookup")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", F.col("modificationTime").cast("string"))
    return hashlib.sha1(repr(sorted(map(tuple, files.collect()))).encode()).hexdigest()[:12]


def enriched_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the enriched trip table that all jobs over ``data_dir`` share."""
    return work_dir(spark, "enriched_trips", data_dir)


def enriched_table(spark: SparkSession, data_dir: str) -> str:
    """Folder of the enriched trip table, written first unless it is there for the present inputs."""
    target = enriched_path(spark, data_dir)
    newest = commits(spark, target)
    if not newest or newest[0].source != input_state(spark, data_dir):
        run_trip_enrichment(spark, data_dir, target)
    return target


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched trip table anew and return its rows; later jobs, in any session, read it in place of earlier versions."""
    target = enriched_path(spark, data_dir)
    run_trip_enrichment(spark, data_dir, target)
    return read_enriched(spark, target)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips that the enrichment drops to a quarantine table by landing month, with their reasons; return them.

    Logs the number of rows per reason.
    """
    trips = normalized_trips(spark, data_dir)
    target = work_dir(spark, "rejected_trips", data_dir)
    rejected = trip_ops.rejected_trips(trips, zone_lookup(spark, data_dir))
    rejected.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(target)
    kept = spark.read.schema(rejected.schema).parquet(target).select(*rejected.columns)
    for row in kept.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect():
        log.info("rejected trips, %s: %d", row["reason"], row["count"])
    return kept


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the staging view over the enriched table, and return the view's rows."""
    trip_ops.stage_trips(read_enriched(spark, enriched_table(spark, data_dir))).createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def build_models(spark: SparkSession, enriched: DataFrame, lookup: DataFrame, root: str, rules: GapRules = GapRules()) -> dict[str, str]:
    """Build the gap model chain from the enriched trips into tables under ``root``.

    Staging is a temporary view. The bucket tables come from one aggregation
    over the staged trips (which also counts the staging checks), written
    once and read back by the later models; each table is fully replaced.
    The ten data tests then run on the written tables, and a failing row
    fails the build. The enriched table is read once.
    """
    staged = trip_ops.stage_trips(enriched)
    staged.createOrReplaceTempView(STAGING_VIEW)
    paths = {name: f"{root}/{name}" for name in MODEL_TABLES + ("bucket_totals",)}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(paths[name])
        return spark.read.parquet(paths[name])

    tests = quality.staged_trip_tests()
    totals = write("bucket_totals", gap_ops.bucket_totals(spark.table(STAGING_VIEW), tests))
    write("demand_by_bucket", gap_ops.demand_from_totals(totals))
    write("supply_by_bucket", gap_ops.supply_from_totals(totals))
    gap = write("bucket_gap", gap_ops.gap_from_totals(totals))
    cells = write("gap_cells", gap_ops.gap_cells(gap, rules))
    named = write("gap_cells_named", gap_ops.gap_cells_named(cells, lookup))
    write("revenue_loss_cells", gap_ops.revenue_loss_cells(named, rules))
    write("temporal_patterns", gap_ops.temporal_patterns(gap, rules))
    checks = gap_ops.flag_counts(totals, list(tests)).unionByName(quality.failing_rows(cells, quality.gap_cell_tests()))
    failures = [r for r in checks.collect() if r["failing_rows"] > 0]
    if failures:
        raise ValueError(f"data tests failed: {[(r['test_name'], r['failing_rows']) for r in failures]}")
    return paths


def supply_demand_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every gap model table from the enriched trips, run the data tests, return the revenue mart."""
    paths = build_models(
        spark, read_enriched(spark, enriched_table(spark, data_dir)), read_table(spark, data_dir, "zone_lookup"), work_dir(spark, "build/models", data_dir)
    )
    return spark.read.parquet(paths["revenue_loss_cells"])


def trip_month_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both trip tables into a year/month lake, then count rows per landed month."""
    lake = work_dir(spark, "lake", data_dir)
    run_ts = datetime.now().replace(microsecond=0)
    for name in TRIP_TABLES:
        land_months(add_lineage(spark.read.parquet(table_path(data_dir, name)), run_ts), lake)
    return (
        spark.read.parquet(lake)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
