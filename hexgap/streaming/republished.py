"""Keeps the enriched trip table right when a month's trip files are published again.

The stream carries only the names of landed files. Each batch tells which months have
new files; those months are enriched anew from all files that their folders hold
now, and replace the month's earlier rows in one step. So the table follows the
newest release of every month, however files are split into batches. A batch that
is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.plans.build import write_enrichment
from hexgap.sources.lake import scan_trip_months

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def run_month_refresh(spark: SparkSession, lake_root: str, lookup: DataFrame, target: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Bring the enriched table ``target`` up to date with the months that landed since the last run, then stop.

    ``lake_root`` holds trip files under ``year=YYYY/month=MM``; publishing a month replaces
    the files in its folder. Other months are neither read nor changed.
    """

    def refresh(batch: DataFrame, _: int) -> None:
        parts = (F.regexp_extract("path", rf"/{name}=(\d+)/", 1).cast("int").alias(name) for name in ("year", "month"))
        months = [(r.year, r.month) for r in batch.select(*parts).distinct().collect()]
        if months:
            write_enrichment(scan_trip_months(spark, lake_root, months), lookup, target, months=months)

    landed = (
        spark.readStream.format("binaryFile")
        .schema(FILES)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")  # a file may land with the times of an old original
        .option("ignoreMissingFiles", True)  # replaced by a newer release, which comes as files of its own
        .load(lake_root)
        .select("path")
    )
    landed.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
