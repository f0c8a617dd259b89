"""The partitioned trip lake and the enriched trip table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.operators.drift import file_generations, file_schema_inventory
from hexgap.sources.trips import normalize_trips, union_trip_schemas


def add_lineage(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Add ``_source_file`` (the file each row was read from) and ``_ingested_at``."""
    return df.withColumn("_source_file", F.col("_metadata.file_path")).withColumn(
        "_ingested_at", F.lit(run_ts).cast("timestamp_ntz")
    )


def land_months(df: DataFrame, lake_root: str) -> None:
    """Write rows under ``year=YYYY/month=MM``, replacing only the months present in ``df``.

    Dynamic partition overwrite leaves every other month untouched, and
    landing the same rows again leaves the lake unchanged. Each write keeps
    the file schema of its input, so schema generations stay as they landed.
    A rebalance on the month keeps files per month few, while adaptive
    execution splits a month that holds much of the data over several tasks.
    """
    folders = df.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
    (
        folders.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(lake_root)
    )


def write_enriched_trips(enriched: DataFrame, target: str) -> None:
    """Create or fully replace the enriched trip table, partitioned by pickup date.

    A rebalance on the pickup date groups each day's rows into few tasks
    while adaptive execution splits a busy day into several tasks of the
    advisory size and merges quiet days, so files stay few and large
    without a sampling pass over the data. Rows are sorted within tasks so
    each file is clustered by both cells (tight row-group statistics for
    cell filters).
    """
    keyed = enriched.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    (
        keyed.hint("rebalance", "pickup_date")
        .sortWithinPartitions("pickup_date", "h3_pickup_res8", "h3_dropoff_res8")
        .write.mode("overwrite")
        .partitionBy("pickup_date")
        .parquet(target)
    )


def month_folder(lake_root: str, year: int, month: int) -> str:
    return f"{lake_root.rstrip('/')}/year={year}/month={month:02d}"


def scan_trip_months(spark: SparkSession, lake_root: str, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Trips of the chosen (year, month) pairs of the lake, by default of every month present.

    A month may hold several files, and their schemas may differ. Files are
    grouped by the schema in their footers; each group is read with its own
    schema, normalised and added to the others. Only the chosen folders are
    listed and read; one that is missing or has no files raises FileNotFoundError.
    """
    chosen = None if months is None else sorted(set(months))
    folders = [lake_root] if chosen is None else [month_folder(lake_root, *m) for m in chosen]
    listing = spark.read.format("binaryFile").options(basePath=lake_root, pathGlobFilter="*.parquet")
    try:
        files = listing.load(folders).select("path", "year", "month").collect()
    except AnalysisException as error:
        raise FileNotFoundError(f"months {chosen or 'of any kind'} have not all landed in {lake_root}") from error
    missing = set(chosen or []) - {(int(f.year), int(f.month)) for f in files}
    if missing or not files:
        raise FileNotFoundError(f"no landed files in {lake_root} for {sorted(missing) or 'any month'}")
    by_schema = file_generations(file_schema_inventory(spark, [f.path for f in files])).groupBy("generation").agg(F.collect_list("file").alias("files"))
    return union_trip_schemas(normalize_trips(spark.read.option("basePath", lake_root).parquet(*g.files)) for g in by_schema.collect())
