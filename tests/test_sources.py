"""Readers of the raw file forms: lake months, lookup CSV layouts and zone GeoJSON."""

import json

from pyspark.sql import functions as F

from hexgap.plans import trips
from hexgap.sources.lake import land_months, scan_trip_months
from hexgap.sources.zones import read_zone_geojson, scan_zone_lookup, write_lookup_csv


def test_scan_chosen_months_of_a_drifted_lake(spark, sf0001, scratch):
    lake = f"{scratch}/lake"
    land_months(spark.read.parquet(f"{sf0001}/yellow_trips.parquet"), lake)
    land_months(spark.read.parquet(f"{sf0001}/yellow_trips_jan.parquet"), lake)
    got = scan_trip_months(spark, lake, [(2023, 1), (2023, 5)])
    want = trips.normalized_trips(spark, sf0001).filter(F.col("month").isin(1, 5))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lookup_csv_layouts(spark, sf0001, scratch):
    lookup = spark.read.parquet(f"{sf0001}/zone_lookup.parquet")
    write_lookup_csv(lookup, f"{scratch}/full")
    full = scan_zone_lookup(spark, f"{scratch}/full")
    assert dict(full.dtypes)["h3_res8"] == "string" and full.exceptAll(lookup).count() == 0
    lookup.select(F.col("location_id").alias("LocationID"), "h3_res8").coalesce(1).write.option("header", True).csv(f"{scratch}/short")
    short = scan_zone_lookup(spark, f"{scratch}/short")
    assert short.filter(F.col("zone_name").isNull()).count() == lookup.count()
    assert short.select("location_id", "h3_res8").exceptAll(lookup.select("location_id", "h3_res8")).count() == 0


def test_zone_geojson_round_trip(spark, sf0001, scratch):
    zones = spark.read.parquet(f"{sf0001}/taxi_zones.parquet").orderBy("feature_index").collect()
    features = [
        {
            "type": "Feature",
            "properties": {"objectid": z.objectid, "locationid": z.locationid, "zone": z.zone, "borough": z.borough, "shape_area": z.shape_area, "shape_leng": z.shape_leng},
            "geometry": {"type": z.geometry_type, "coordinates": z.coordinates},
        }
        for z in zones
    ]
    with open(f"{scratch}/zones.geojson", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    with open(f"{scratch}/zones.jsonl", "w") as fh:
        fh.write("\n".join(json.dumps(f) for f in features))
    table = spark.read.parquet(f"{sf0001}/taxi_zones.parquet")
    doc = read_zone_geojson(spark, f"{scratch}/zones.geojson")
    assert doc.exceptAll(table).count() == 0 and table.exceptAll(doc).count() == 0
    lines = read_zone_geojson(spark, f"{scratch}/zones.jsonl", line_delimited=True)
    ordered = [r.objectid for r in lines.orderBy("feature_index").collect()]
    assert ordered == [z.objectid for z in zones]


def test_file_schema_inventory_finds_both_generations(spark, sf0001, scratch):
    from hexgap.operators import drift

    lake = f"{scratch}/lake"
    land_months(spark.read.parquet(f"{sf0001}/yellow_trips.parquet"), lake)
    land_months(spark.read.parquet(f"{sf0001}/yellow_trips_jan.parquet"), lake)
    files = spark.read.parquet(lake).inputFiles()
    inv = drift.file_schema_inventory(spark, list(files))
    gens = drift.schema_generations(inv).collect()
    assert len(gens) == 2 and sum(g.files for g in gens) == len(files)
    jan = [g for g in gens if "month=01/" in g.first_file]
    assert jan and "passenger_count double" in jan[0].generation and "airport_fee double" in jan[0].generation
    later = [g for g in gens if g is not jan[0]][0]
    assert "passenger_count bigint" in later.generation and "Airport_fee double" in later.generation
    # footer types agree with what Spark reads for each generation
    spark_types = dict(spark.read.parquet(f"{sf0001}/yellow_trips_jan.parquet").dtypes)
    for r in inv.filter(inv.file == jan[0].first_file).collect():
        if r.column_name in spark_types:
            assert r.data_type == spark_types[r.column_name]


def test_streets_by_class_equals_counter(spark, sf001):
    from collections import Counter

    from hexgap.plans import streets

    counts = Counter(r.highway for r in streets.extracted_streets(spark, sf001).collect())
    got = [(r.highway, r.streets) for r in streets.streets_by_class(spark, sf001).collect()]
    assert got == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))


def test_schema_drift_equals_schema_comparison(spark, sf001):
    from hexgap.plans import reports

    old = dict(spark.read.parquet(f"{sf001}/yellow_trips_jan.parquet").dtypes)
    new = dict(spark.read.parquet(f"{sf001}/yellow_trips.parquet").dtypes)
    want = set()
    for name in set(old) | set(new):
        if name not in new:
            want.add((name, "missing", old[name], None))
        elif name not in old:
            want.add((name, "added", None, new[name]))
        elif old[name] != new[name]:
            want.add((name, "retyped", old[name], new[name]))
    got = {(r.column_name, r.change, r.old_type, r.new_type) for r in reports.schema_drift_report(spark, sf001).collect()}
    assert got == want and ("Airport_fee", "added", None, "double") in got


def test_schema_position_check_equals_schema_comparison(spark, sf001):
    from hexgap.plans import reports

    old = spark.read.parquet(f"{sf001}/yellow_trips_jan.parquet").dtypes
    new = spark.read.parquet(f"{sf001}/yellow_trips.parquet").dtypes
    want = {(i + 1, o[0], n[0], o[1], n[1]) for i, (o, n) in enumerate(zip(old, new)) if o[1] != n[1]}
    got = {(r.position, r.baseline_name, r.compared_name, r.old_type, r.new_type) for r in reports.schema_position_check(spark, sf001).collect()}
    assert got == want and got
