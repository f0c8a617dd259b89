"""Streaming jobs equal the batch results across batches, stops and restarts."""

import os
import shutil

import pyarrow.parquet as pq

from hexgap.operators import gap as gap_ops
from hexgap.plans import streams, trips
from hexgap.plans.build import ENRICHED_COLUMNS
from hexgap.streaming.bucket_counts import current_counts, run_bucket_counts
from hexgap.streaming.enrichment import run_incremental_enrichment
from hexgap.streaming.sources import feed_from_sample


def _land_in_parts(src: str, folder: str, prefix: str, parts: int, start: int, stop: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * step, step), f"{folder}/{prefix}-{i:03d}.parquet")


def test_incremental_and_counts_survive_restarts(spark, sf0001, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land_in_parts(f"{sf0001}/yellow_trips.parquet", landing, "later", 4, 0, 2)
    _land_in_parts(f"{sf0001}/yellow_trips_jan.parquet", landing, "early", 2, 0, 1)
    feeds = [feed_from_sample(spark, landing, "later-*.parquet"), feed_from_sample(spark, landing, "early-*.parquet")]
    lookup = trips.zone_lookup(spark, sf0001)
    table, counts = f"{scratch}/enriched", f"{scratch}/counts"
    run_incremental_enrichment(spark, feeds, lookup, table, f"{scratch}/ck1", max_files_per_trigger=1)
    run_bucket_counts(spark, feeds, lookup, counts, f"{scratch}/ck2", max_files_per_trigger=1)
    # more files land; both jobs restart from their checkpoints, and a rerun with nothing new changes nothing
    _land_in_parts(f"{sf0001}/yellow_trips.parquet", landing, "later", 4, 2, 4)
    _land_in_parts(f"{sf0001}/yellow_trips_jan.parquet", landing, "early", 2, 1, 2)
    for _ in range(2):
        run_incremental_enrichment(spark, feeds, lookup, table, f"{scratch}/ck1", max_files_per_trigger=1)
        run_bucket_counts(spark, feeds, lookup, counts, f"{scratch}/ck2", max_files_per_trigger=1)
    batch = trips.enriched_trips(spark, sf0001)
    streamed = spark.read.parquet(table).select(*ENRICHED_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    gap = gap_ops.bucket_gap(batch).select("h3_cell", "day_of_week", "hour_of_day", "demand_trips", "supply_trips")
    got = current_counts(spark, f"{scratch}/ck2")
    assert got.exceptAll(gap).count() == 0 and gap.exceptAll(got).count() == 0


def _tables_in_folders(src: str, folder: str, stop: int) -> None:
    """The first ``stop`` of 3 files of each trip table, and the lookup."""
    for name in trips.TRIP_TABLES:
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        _land_in_parts(f"{src}/{name}.parquet", f"{folder}/{name}.parquet", "part", 3, 0 if stop < 3 else 2, stop)
    shutil.copyfile(f"{src}/zone_lookup.parquet", f"{folder}/zone_lookup.parquet")


def test_enrichment_of_tables_of_several_files(spark, sf0001, scratch):
    for stop in (2, 3):  # the last files land between two runs
        _tables_in_folders(sf0001, scratch, stop)
        streamed, batch = streams.incremental_trip_enrichment(spark, scratch), trips.enriched_trips(spark, scratch)
        assert streamed.count() == batch.count() > 0
        assert streamed.exceptAll(batch).count() == 0


def test_bucket_counts_of_tables_of_several_files(spark, sf0001, scratch):
    for stop in (2, 3):
        _tables_in_folders(sf0001, scratch, stop)
        gap = gap_ops.bucket_gap(trips.enriched_trips(spark, scratch)).select("h3_cell", "day_of_week", "hour_of_day", "demand_trips", "supply_trips")
        got = streams.streaming_bucket_counts(spark, scratch)
        assert got.exceptAll(gap).count() == 0 and gap.exceptAll(got).count() == 0
