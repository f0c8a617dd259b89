"""Old file times, far points, exact digits and lossless files."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hexgap.config import CleaningRules
from hexgap.functions.rounding import exact, exact_mean
from hexgap.operators.spatial import nearest_cells, zone_features
from hexgap.operators.trips import enrich_trips
from hexgap.plans import build, trips
from hexgap.sources.geoparquet import geo_metadata, read_street_geoparquet, write_street_geoparquet
from hexgap.sources.lake import land_months
from hexgap.sources.storage import arrow_filesystem, read_table
from hexgap.sources.trips import normalize_trips
from hexgap.sources.zones import read_lookup_csv, write_lookup_csv
from hexgap.streaming.bucket_counts import current_counts, run_bucket_counts
from hexgap.streaming.enrichment import run_incremental_enrichment
from hexgap.streaming.sources import feed_from_sample


def test_streams_take_files_with_old_times(spark, sf0001, scratch):
    rows = pq.read_table(f"{sf0001}/yellow_trips.parquet")
    half = rows.num_rows // 2
    os.makedirs(f"{scratch}/in")
    lookup, runs = trips.zone_lookup(spark, sf0001), ((rows.slice(0, half), 0), (rows.slice(half), 10))
    for i, (part, days) in enumerate(runs):
        path = f"{scratch}/in/trips-{i}.parquet"
        pq.write_table(part, path)
        then = os.stat(path).st_mtime - 86_400 * days
        os.utime(path, (then, then))
        feeds = [feed_from_sample(spark, f"{scratch}/in", "*.parquet")]
        run_incremental_enrichment(spark, feeds, lookup, f"{scratch}/table", f"{scratch}/c1")
        run_bucket_counts(spark, feeds, lookup, f"{scratch}/counts", f"{scratch}/c2")
    expected = enrich_trips(normalize_trips(read_table(spark, sf0001, "yellow_trips")), lookup, CleaningRules()).count()
    assert spark.read.parquet(f"{scratch}/table").count() == expected
    assert current_counts(spark, f"{scratch}/c2").agg(F.sum("demand_trips")).first()[0] == expected


def test_landing_replaces_two_digit_months(spark, scratch):
    rows = spark.createDataFrame([(1, 2023, 1), (2, 2023, 11)], "x int, year int, month int")
    for _ in range(2):
        land_months(rows, f"{scratch}/lake")
    assert sorted(os.listdir(f"{scratch}/lake/year=2023")) == ["month=01", "month=11"]
    assert spark.read.parquet(f"{scratch}/lake").count() == 2


def test_far_points_find_their_cell(spark, sf0001):
    points = spark.createDataFrame([(1, -73.9, 40.7), (2, 10.0, 50.0), (3, None, 1.0)], "k int, lng double, lat double")
    found = {r.k: r.h3_res8 for r in nearest_cells(points, read_table(spark, sf0001, "hex_cells"), "k").collect()}
    assert set(found) == {1, 2} and all(found.values())


def test_means_count_every_digit(spark):
    rows = spark.createDataFrame([(10.0049999,), (10.0049999,)], "x double")
    assert rows.agg(exact_mean(F.sum(exact(F.col("x"))), F.count("x"), 2)).first()[0] == 10.0
    halves = spark.createDataFrame([(1.005,), (-2.675,)], "x double").select(exact_mean(exact(F.col("x")), F.lit(1), 2))
    assert [r[0] for r in halves.collect()] == [1.01, -2.68]


def test_lookup_names_survive_the_csv(spark, scratch):
    names = [" padded ", "", None, 'two\nlines, "quoted"']
    lookup = spark.createDataFrame([(i, "88", n, "b") for i, n in enumerate(names)], "location_id int, h3_res8 string, zone_name string, borough string")
    write_lookup_csv(lookup, f"{scratch}/lookup")
    assert [r.zone_name for r in read_lookup_csv(spark, f"{scratch}/lookup").orderBy("location_id").collect()] == names


def test_zone_ids_lose_all_white_space_around_them(spark, sf0001):
    zones = read_table(spark, sf0001, "taxi_zones").limit(1).withColumn("locationid", F.lit("\t 12 \n"))
    assert zone_features(zones).first().location_id == 12


def test_empty_street_files_and_their_reference_system(spark, scratch):
    none = spark.createDataFrame([], "osm_id bigint, highway string, name string, line array<struct<lng:double,lat:double>>")
    write_street_geoparquet(none, f"file://{scratch}/streets")
    assert read_street_geoparquet(spark, f"file://{scratch}/streets").count() == 0
    assert geo_metadata()["columns"]["geometry"]["crs"]["id"] == {"authority": "EPSG", "code": 4326}


def test_file_systems_of_spark_paths():
    assert arrow_filesystem("file:///a/b")[1] == arrow_filesystem("/a/b")[1] == "/a/b"
    assert arrow_filesystem("dbfs:/a/b")[1] == "/dbfs/a/b"


def test_the_enriched_table_is_written_once(spark, sf0001, monkeypatch):
    writes, write = [], build.run_trip_enrichment
    monkeypatch.setattr(build, "run_trip_enrichment", lambda *a: writes.append(write(*a)))
    monkeypatch.setattr(build, "work_dir", lambda s, job, d, root=os.urandom(4).hex(): f"{s.conf.get('spark.checkpoint.dir')}/{root}/{job}")
    counts = {build.trip_enrichment(spark, sf0001).count(), build.staged_trips(spark, sf0001).count()}
    assert len(writes) == len(counts) == 1
    monkeypatch.setattr(build, "input_state", lambda *a: "changed")
    build.trip_enrichment(spark, sf0001)
    assert len(writes) == 2


def test_each_enrichment_writes_the_table_anew(spark, sf0001, monkeypatch):
    writes, write = [], build.run_trip_enrichment
    monkeypatch.setattr(build, "run_trip_enrichment", lambda *a: writes.append(write(*a)))
    first, second = build.trip_enrichment(spark, sf0001), build.trip_enrichment(spark, sf0001)
    assert len(writes) == 2 and first.count() == second.count() > 0
    build.staged_trips(spark, sf0001)
    assert len(writes) == 2
