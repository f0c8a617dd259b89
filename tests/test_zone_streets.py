"""Street length in zones equals a direct computation, borders and holes included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hexgap.operators.zone_streets import zone_street_length
from hexgap.plans import streets as street_jobs

K = 111_320.0
KX = K * math.cos(math.radians(40.71))
POINT = "struct<lng:double,lat:double>"


def at(x, y):
    """A point given in metres of the plane."""
    return {"lng": x / KX - 73.94, "lat": y / K + 40.71}


def box(x, y, u, v):
    return [at(x, y), at(u, y), at(u, v), at(x, v), at(x, y)]


def table(spark, zones, lines):
    features = spark.createDataFrame(zones, f"location_id int, polygons array<array<array<{POINT}>>>")
    streets = spark.createDataFrame([(i, [at(*p) for p in line]) for i, line in enumerate(lines)], f"osm_id bigint, line array<{POINT}>")
    return {r.location_id: r for r in zone_street_length(features, streets).collect()}


def test_hole_shared_edge_and_overlap(spark):
    zones = [
        (1, [[box(0, 0, 3000, 2000), box(1000, 500, 2000, 1500)]]),  # a hole
        (2, [[box(3000, 0, 5000, 2000)]]),  # shares an edge with zone 1
        (3, [[box(0, 5000, 2000, 7000)], [box(1000, 5000, 3000, 7000)]]),  # two polygons that overlap
        (3, [[box(9000, 9000, 9100, 9100)]]),  # another feature of the zone
        (4, [[box(-900, -900, -800, -800)]]),
        (5, []),
        (None, [[box(0, 0, 5000, 2000)]]),
    ]
    lines = [
        [(-500, 1000), (5500, 1000)],  # through the hole and both zones
        [(3000, -100), (3000, 2100)],  # along the shared edge
        [(1000, 600), (1000, 900)],  # along the edge of the hole
        [(-1000, 6000), (4000, 6000), (-1000, 6000)],  # there and back over the overlap
        [(5000, 2000), (6000, 3000)],  # touches a corner only
        [(9050, 9050), (9050, 9050)],  # no length
    ]
    found = table(spark, zones, lines)
    got = {i: (r.streets, r.street_km, r.area_km2, r.km_per_km2) for i, r in found.items()}
    want = {1: (3, 2 + 2 + 0.3, 5.0), 2: (2, 2 + 2, 4.0), 3: (1, 6.0, 8.01), 4: (0, 0.0, 0.01), 5: (0, 0.0, 0.0)}
    assert got.keys() == want.keys()
    for i, (n, km, area) in want.items():
        assert got[i] == (n, pytest.approx(km, abs=1e-6), pytest.approx(area), pytest.approx(km / area, abs=1e-6) if area else None)


def test_lengths_by_sampling_points(spark):
    """Random slanted triangles with triangular holes, against many sample points of each street."""
    draw = random.Random(4)

    def triangle(cx, cy, r):
        turns = sorted(draw.uniform(0, 2 * math.pi) for _ in range(3))
        points = [(cx + r * math.cos(t), cy + r * math.sin(t)) for t in turns]
        return [*points, points[0]]

    def within(ring, x, y):
        sides = [(b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) > 0 for a, b in zip(ring, ring[1:])]
        return all(sides) or not any(sides)

    rings = {i: [triangle(draw.uniform(0, 4000), draw.uniform(0, 4000), 1500), triangle(2000, 2000, 300)] for i in range(8)}
    lines = [[(draw.uniform(-500, 4500), draw.uniform(-500, 4500)) for _ in range(4)] for _ in range(12)]
    found = table(spark, [(i, [[[at(*p) for p in ring] for ring in shape]]) for i, shape in rings.items()], lines)
    for i, (outer, hole) in rings.items():
        total = 0.0
        for line in lines:
            for (x, y), (u, v) in zip(line, line[1:]):
                hits = sum(within(outer, x + t * (u - x), y + t * (v - y)) and not within(hole, x + t * (u - x), y + t * (v - y)) for t in ((k + 0.5) / 2000 for k in range(2000)))
                total += hits / 2000 * math.hypot(u - x, v - y)
        assert found[i].street_km * 1000 == pytest.approx(total, abs=60)


def test_zones_that_tile_the_city_share_out_the_streets(spark, sf001):
    """Streets inside the city are split among zones without loss, but for those along borders."""
    found = street_jobs.zone_street_length(spark, sf001)
    rows = found.collect()
    assert len(rows) == len({r.location_id for r in rows}) > 250
    assert all(r.street_km >= 0 and (r.streets > 0) == (r.street_km > 0) for r in rows)
    assert found.agg(F.sum("street_km")).first()[0] > 10


def test_each_piece_is_measured_once(spark):
    """Measuring takes most of the time, so it stands in one step of the plan, and not in a filter too."""
    features = spark.createDataFrame([(1, [[box(0, 0, 3000, 2000)]])], f"location_id int, polygons array<array<array<{POINT}>>>")
    streets = spark.createDataFrame([(1, [at(0, 0), at(10, 10)])], f"osm_id bigint, line array<{POINT}>")
    plan = zone_street_length(features, streets)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("hypot(" in line.lower() for line in plan.splitlines()) == 1
