"""Values that lie exactly on a limit."""

from hexgap.config import StudyArea
from hexgap.operators.reports import loss_by_borough
from hexgap.operators.streets import latest_streets, streets_in_bbox

LINE = "array<struct<lng:double,lat:double>>"


def test_tiers_start_above_their_limit(spark):
    losses = {"A": [6e6, 4e6], "B": [10_000_000.01], "C": [1_000_000.0], "D": [999_999.99, 0.02]}
    rows = [(b, "UNDERSUPPLIED", x) for b, own in losses.items() for x in own] + [("A", "BALANCED", 5.0), (None, "UNDERSUPPLIED", 5.0)]
    found = loss_by_borough(spark.createDataFrame(rows, "borough string, zone_status string, estimated_revenue_loss_usd double")).collect()
    assert [(r.borough, r.tier) for r in found] == [("B", "high"), ("A", "medium"), ("D", "medium"), ("C", "low")]


def test_streets_that_touch_the_study_area_stay_whole(spark):
    area = StudyArea()
    lines = {
        1: [(area.min_lng - 1, 40.6), (area.min_lng, 40.6)],
        2: [(area.min_lng - 1, 40.6), (area.min_lng - 1e-9, 40.6)],
        3: [(area.max_lng, area.max_lat), (area.max_lng + 1, area.max_lat + 1)],
        4: [(-74.0, area.max_lat + 1e-9), (-74.0, 41.5)],
        5: [(area.min_lng - 1, area.min_lat - 1), (area.max_lng + 1, area.max_lat + 1)],
    }
    found = streets_in_bbox(spark.createDataFrame(list(lines.items()), f"osm_id bigint, line {LINE}")).collect()
    assert {r.osm_id: [tuple(p) for p in r.line] for r in found} == {i: lines[i] for i in (1, 3, 5)}


def test_the_highest_version_of_a_way_is_kept(spark):
    rows = [(1, 2, "a", "old", []), (1, 10, "b", None, [(0.0, 1.0)]), (1, 9, "c", "older", []), (2, 1, "d", "only", [])]
    found = latest_streets(spark.createDataFrame(rows, f"osm_id bigint, version int, highway string, name string, line {LINE}")).collect()
    assert {(r.osm_id, r.highway, r.name, len(r.line)) for r in found} == {(1, "b", None, 1), (2, "d", "only", 0)}
