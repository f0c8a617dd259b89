"""Street assembly and files, the keyed street table, the lake and the model build."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hexgap.operators import streets as street_ops
from hexgap.plans import build, gap, streets, trips
from hexgap.sources.geoparquet import decode_wkb, encode_wkb, parquet_footer_metadata, read_street_geoparquet, write_street_geoparquet
from hexgap.sources.lake import land_months
from hexgap.sources.street_table import create_street_table, insert_new_streets, read_street_table


def test_wkb_round_trip_is_exact():
    rng = np.random.default_rng(7)
    lines = [[{"lng": float(x), "lat": float(y)} for x, y in rng.normal(size=(n, 2))] for n in (2, 5, 1, 0, 3)]
    arr = pa.array(lines, type=pa.list_(pa.struct([("lng", pa.float64()), ("lat", pa.float64())])))
    blobs = encode_wkb(arr)
    assert bytes(blobs[0].as_py())[:5] == b"\x01\x02\x00\x00\x00"
    assert decode_wkb(blobs).to_pylist() == lines
    assert decode_wkb(blobs.slice(1, 3)).to_pylist() == lines[1:4]


def test_assemble_skips_incomplete_ways(spark):
    # ways, names and nodes are made up for the test
    ways = spark.createDataFrame(
        [
            (1, 1, {"highway": "residential", "name": " Main St "}, [10, 11, 10]),
            (1, 1, {"highway": "residential", "name": " Main St "}, [10, 11, 10]),  # exact copy stays
            (2, 1, {"highway": "Residential"}, [10, 11]),  # wrong case
            (3, 1, {"highway": "primary"}, [10, 99]),  # unknown node
            (4, 1, {"highway": "primary"}, [10]),  # one node
            (5, 2, {"name": "no class"}, [10, 11]),
        ],
        "id long, version int, tags map<string,string>, node_ids array<long>",
    )
    nodes = spark.createDataFrame([(10, -74.0, 40.7), (11, -73.9, 40.8)], "id long, lng double, lat double")
    out = street_ops.assemble_streets(street_ops.drivable_ways(ways), nodes).collect()
    assert len(out) == 2
    assert all(r.osm_id == 1 and r.name == " Main St " and [(p.lng, p.lat) for p in r.line] == [(-74.0, 40.7), (-73.9, 40.8), (-74.0, 40.7)] for r in out)


def test_street_file_round_trip(spark, sf001, scratch):
    extracted = streets.extracted_streets(spark, sf001)
    path = f"{scratch}/streets"
    write_street_geoparquet(extracted, path)
    back = read_street_geoparquet(spark, path)
    assert back.exceptAll(extracted).count() == 0 and extracted.exceptAll(back).count() == 0
    metas = parquet_footer_metadata(path)
    assert metas and all(m["columns"]["geometry"]["crs"]["id"] == {"authority": "EPSG", "code": 4326} for m in metas.values())


def test_insert_ignore_is_idempotent(spark, sf001, scratch):
    path = f"{scratch}/streets_table"
    create_street_table(spark, path)
    batch = streets.streets_in_bbox(spark, sf001)
    first = insert_new_streets(spark, path, batch)
    again = insert_new_streets(spark, path, batch)
    table = read_street_table(spark, path)
    assert again == 0 and first == table.count() == batch.select("osm_id").distinct().count()
    assert table.subtract(batch).count() == 0  # every stored row equals one of its id's input rows


def test_landing_replaces_only_landed_months(spark, sf001, scratch):
    lake = f"{scratch}/lake"
    later = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    land_months(later, lake)
    land_months(spark.read.parquet(f"{sf001}/yellow_trips_jan.parquet"), lake)
    land_months(later.filter(F.col("month") == 5), lake)  # re-land one month
    counts = {(r.year, r.month): r["count"] for r in spark.read.parquet(lake).groupBy("year", "month").count().collect()}
    expected = {(r.year, r.month): r["count"] for r in trips.normalized_trips(spark, sf001).groupBy("year", "month").count().collect()}
    assert counts == expected
    jan = spark.read.parquet(f"{lake}/year=2023/month=01")
    assert dict(jan.dtypes)["passenger_count"] == "double"


def test_build_tables_equal_queries(spark, sf001, scratch):
    target = f"{scratch}/enriched"
    counts = build.run_trip_enrichment(spark, sf001, target)
    funnel = trips.cleaning_funnel(spark, sf001).first()
    assert (counts.raw_rows, counts.cleaned_rows, counts.enriched_rows) == (funnel.raw_rows, funnel.cleaned_rows, funnel.enriched_rows)
    enriched = build.read_enriched(spark, target)
    assert enriched.exceptAll(trips.enriched_trips(spark, sf001)).count() == 0
    lookup = spark.read.parquet(f"{sf001}/zone_lookup.parquet")
    paths = build.build_models(spark, enriched, lookup, f"{scratch}/models")
    for name, job in [("demand_by_bucket", gap.demand_by_bucket), ("bucket_gap", gap.bucket_gap), ("revenue_loss_cells", gap.revenue_loss_cells), ("temporal_patterns", gap.temporal_patterns)]:
        built, direct = spark.read.parquet(paths[name]), job(spark, sf001)
        assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0, name
    again = build.build_models(spark, enriched, lookup, f"{scratch}/models")
    assert spark.read.parquet(again["gap_cells"]).count() == spark.read.parquet(paths["gap_cells"]).count()
