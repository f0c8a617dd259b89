"""Incremental trip enrichment: newly landed files are enriched and appended.

The file source's checkpoint records every processed file, so a restart
resumes with files not yet processed and never re-reads a processed one.
The Parquet file sink commits each micro-batch atomically in its own log,
so a batch retried after a failure is not written twice. The lookup is a
static, size-checked broadcast joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import CleaningRules
from hexgap.operators import trips as trip_ops
from hexgap.streaming.sources import LandingFeed, read_trip_stream

FILES_PER_DATE = 4


def enriched_stream(spark: SparkSession, feeds: list[LandingFeed], lookup: DataFrame, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming enriched trips: the batch enrichment applied to each landed file."""
    return trip_ops.enrich_trips(read_trip_stream(spark, feeds, max_files_per_trigger), lookup, CleaningRules())


def run_incremental_enrichment(
    spark: SparkSession,
    feeds: list[LandingFeed],
    lookup: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
) -> None:
    """Process every landed file not yet processed, append to ``target``, and stop.

    ``target`` is partitioned by pickup date. Each batch adds at most
    ``FILES_PER_DATE`` files to a date: rows are grouped by date first, and a busy date
    is shared by several tasks.
    """
    enriched = enriched_stream(spark, feeds, lookup, max_files_per_trigger).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    enriched = enriched.repartition("pickup_date", F.pmod(F.xxhash64("tpep_pickup_datetime"), F.lit(FILES_PER_DATE)))
    query = (
        enriched.writeStream.format("parquet")
        .partitionBy("pickup_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
