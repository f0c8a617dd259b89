"""Zone files, the audit of the hand-kept lookup and the study from raw files."""

import json
import os

import pytest

from hexgap.operators.lookup_audit import zone_lookup_audit
from hexgap.plans import geometry, reports, streets
from hexgap.plans.study import study_from_raw
from hexgap.sources.storage import read_table
from hexgap.sources.zones import read_zone_geojson

LOOKUP = "location_id int, h3_res8 string, zone_name string, borough string"


def test_one_row_for_each_difference(spark):
    kept = [(1, "a", "One", "B"), (2, "a", "Two ", None), (3, "c", None, "B"), (4, "d", "Four", "B"), (6, None, "Six", None)]
    built = [(1, "a", "One", "B"), (2, "b", "Two", "B"), (3, "c", None, "B"), (5, "e", "Five", "B"), (6, None, "six", None)]
    trips = [(2, 2), (2, 4), (4, 2), (5, None), (9, 9)]
    found = zone_lookup_audit(spark.createDataFrame(kept, LOOKUP), spark.createDataFrame(built, LOOKUP), spark.createDataFrame(trips, "PULocationID bigint, DOLocationID bigint"))
    assert {tuple(r) for r in found.collect()} == {
        (2, "cell", "a", "b", 3), (2, "name", "Two ", "Two", 3), (2, "borough", None, "B", 3),
        (4, "unknown", "d", None, 2), (5, "missing", None, "e", 1), (6, "name", "Six", "six", 0),
    }


def test_audit_of_the_given_lookup(spark, sf0001):
    issues = {(r.location_id, r.issue) for r in geometry.zone_lookup_audit(spark, sf0001).collect()}
    kept, built = ({r.location_id for r in df.select("location_id").collect()} for df in (read_table(spark, sf0001, "zone_lookup"), geometry.zone_lookup_build(spark, sf0001)))
    assert {i for i, issue in issues if issue == "missing"} == built - kept
    assert {i for i, issue in issues if issue == "unknown"} == kept - built


def zone_file(folder, **other):
    """A made-up file with two overlapping zones, members in an unusual order."""
    def feature(zone_id, name, low, high):
        ring = [[low, low], [high, low], [high, high], [low, high], [low, low]]
        return {"geometry": {"coordinates": [[ring]], "type": "MultiPolygon"}, "properties": {"zone": name, "locationid": zone_id, "borough": None}, "type": "Feature"}

    document = {"features": [feature("x", "No id", 0, 10), feature(" 7 ", "Seven", 0, 2), feature("3", "Three", 1, 2), feature("3", "Again", 1, 2)], "type": "FeatureCollection"} | other
    with open(f"{folder}/zones.geojson", "w") as file:
        json.dump(document, file, indent=3)
    return f"{folder}/zones.geojson"


def test_cells_get_the_zone_that_holds_their_centre(spark, scratch):
    cells = spark.createDataFrame([("a", 0.5, 0.5), ("b", 2.0, 1.5), ("c", 5.0, 5.0), ("d", 11.0, 5.0)], "h3_index string, h3_centroid_lng double, h3_centroid_lat double")
    found = geometry.load_zone_file(spark, zone_file(scratch), cells, f"{scratch}/cells")
    assert {tuple(r) for r in found.collect()} == {("a", 7, "Seven", None), ("b", 3, "Three", None), ("c", None, "No id", None)}


def test_other_files_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="not a feature collection"):
        read_zone_geojson(spark, zone_file(scratch, type="Topology"))
    with open(f"{scratch}/page.html", "w") as page:
        page.write("<html>made-up error page</html>")
    with pytest.raises(ValueError, match="not a feature collection"):
        read_zone_geojson(spark, f"{scratch}/page.html")


def test_schemas_of_landed_files(spark, sf0001):
    found = {os.path.basename(r.first_file): r for r in reports.landed_file_schemas(spark, sf0001).collect()}
    assert set(found) == {"yellow_trips.parquet", "yellow_trips_jan.parquet"}
    assert all(r.files == 1 for r in found.values())
    assert "airport_fee double" in found["yellow_trips_jan.parquet"].generation and "Airport_fee double" in found["yellow_trips.parquet"].generation


def test_study_needs_no_kept_lookup(spark, sf001, scratch):
    """Without the table the study runs; with the built lookup in its place the usual jobs give the same."""
    os.mkdir(f"{scratch}/raw")
    for name in os.listdir(sf001):
        if name != "zone_lookup.parquet":
            os.symlink(f"{sf001}/{name}", f"{scratch}/raw/{name}")
    study = {r.h3_cell: r for r in study_from_raw(spark, f"{scratch}/raw").collect()}
    geometry.zone_lookup_build(spark, f"{scratch}/raw").write.parquet(f"{scratch}/raw/zone_lookup.parquet")
    usual = {r.h3_cell: r for r in streets.road_density_update(spark, f"{scratch}/raw").collect()}
    assert study == usual and len(study) > 3
