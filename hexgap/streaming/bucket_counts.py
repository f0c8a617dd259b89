"""Running demand and supply counts per cell and weekly bucket, kept in streaming state.

Counts live in the checkpointed state store of a streaming aggregation, so
a restart resumes them without loss or double counting. Each micro-batch
emits only the buckets it changed (update mode), which replace those of the batch
before in ``target``. The current counts of all buckets are read from the state
itself, so nothing stored grows with the number of batches. State is
bounded by cells x 168 buckets, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.operators.gap import BUCKET
from hexgap.streaming.enrichment import enriched_stream
from hexgap.streaming.sources import LandingFeed


def bucket_events(trips: DataFrame) -> DataFrame:
    """A demand event at the pickup cell and a supply event at the drop-off cell, per trip."""
    pick = F.struct(F.col("h3_pickup_res8").alias("h3_cell"), F.lit(1).alias("d"), F.lit(0).alias("s"))
    drop = F.struct(F.col("h3_dropoff_res8").alias("h3_cell"), F.lit(0).alias("d"), F.lit(1).alias("s"))
    return trips.select(F.inline(F.array(pick, drop)), "day_of_week", "hour_of_day")


def running_counts(trips: DataFrame) -> DataFrame:
    """Demand and supply per bucket; the state holds them as a ``count`` and a ``sum``, told apart by these names."""
    return bucket_events(trips).groupBy(*BUCKET).agg(F.count(F.when(F.col("d") == 1, 1)).alias("demand_trips"), F.sum("s").alias("supply_trips"))


def run_bucket_counts(
    spark: SparkSession,
    feeds: list[LandingFeed],
    lookup: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
) -> None:
    """Fold every landed file not yet processed into the running counts, then stop."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        running_counts(enriched_stream(spark, feeds, lookup, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(emit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of all buckets after the last batch, from the state kept in ``checkpoint``."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*(f"key.{c}" for c in BUCKET), F.col("value.count").alias("demand_trips"), F.col("value.sum").alias("supply_trips"))
