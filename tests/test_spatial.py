"""Spatial jobs against brute-force computations over every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexgap.config import HexGrid
from hexgap.functions import geometry as geo
from hexgap.operators import spatial
from hexgap.operators import streets as street_ops
from hexgap.plans import geometry, streets


def _in_ring(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _on_ring(x, y, ring):
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
    return False


def _in_polygon(x, y, poly):
    if any(_on_ring(x, y, r) for r in poly):
        return True
    return _in_ring(x, y, poly[0]) and not any(_in_ring(x, y, h) for h in poly[1:])


def test_polyfill_equals_brute_force(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet").select("coordinates").toPandas()
    polys = [[[tuple(p) for p in ring] for ring in poly] for mp in zones.coordinates for poly in mp]
    cells = spark.read.parquet(f"{sf001}/hex_cells.parquet").toPandas()
    expected = {
        c.h3_index for c in cells.itertuples() if any(_in_polygon(c.h3_centroid_lng, c.h3_centroid_lat, p) for p in polys)
    }
    got = {r.h3_index for r in geometry.zone_grid(spark, sf001).collect()}
    assert got == expected
    assert 900 <= len(got) <= 1200


def test_centroid_of_square_with_hole_and_second_part(spark):
    square = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)], [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]]
    island = [[(10.0, 0.0), (11.0, 0.0), (11.0, 1.0), (10.0, 1.0), (10.0, 0.0)]]
    df = spark.createDataFrame([(0, "1", [square, island])], "feature_index long, locationid string, coordinates array<array<array<array<double>>>>")
    feats = spatial.zone_features(df.withColumn("zone", F.lit("z")).withColumn("borough", F.lit("b")).withColumn("shape_area", F.lit(0.0)).withColumn("shape_leng", F.lit(0.0)))
    r = spatial.zone_centroids(feats).first()
    area = 16 - 1 + 1
    cx = (16 * 2 - 1 * 1.5 + 1 * 10.5) / area
    cy = (16 * 2 - 1 * 1.5 + 1 * 0.5) / area
    assert r.area_deg2 == pytest.approx(area) and r.centroid_lng == pytest.approx(cx) and r.centroid_lat == pytest.approx(cy)


def test_zone_ids_are_trimmed_and_checked(spark):
    df = spark.createDataFrame(
        [(0, " 12", [[[[0.0, 0.0]]]]), (1, "7a", [[[[0.0, 0.0]]]]), (2, "3.0", [[[[0.0, 0.0]]]])],
        "feature_index long, locationid string, coordinates array<array<array<array<double>>>>",
    )
    for c in ("zone", "borough"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("shape_area", F.lit(0.0)).withColumn("shape_leng", F.lit(0.0))
    assert [r.location_id for r in spatial.zone_features(df).orderBy("feature_index").collect()] == [12, None, None]


def test_nearest_cell_equals_brute_force(spark, sf001):
    cent = geometry.zone_centroids(spark, sf001).toPandas()
    cells = spark.read.parquet(f"{sf001}/hex_cells.parquet").toPandas()
    k = 111320 * math.cos(math.radians(40.71))
    cx, cy = (cells.h3_centroid_lng + 73.94) * k, (cells.h3_centroid_lat - 40.71) * 111320
    pts = spark.createDataFrame(cent[["feature_index", "centroid_lng", "centroid_lat"]].rename(columns={"centroid_lng": "lng", "centroid_lat": "lat"}))
    got = {r.feature_index: r.h3_res8 for r in spatial.nearest_cells(pts, spark.read.parquet(f"{sf001}/hex_cells.parquet"), "feature_index").collect()}
    for r in cent.itertuples():
        d2 = (cx - (r.centroid_lng + 73.94) * k) ** 2 + (cy - (r.centroid_lat - 40.71) * 111320) ** 2
        assert got[r.feature_index] == sorted(cells.h3_index[d2 == d2.min()])[0]


def _seg_hit(p, q, a, b):
    def orient(u, v, w):
        c = (v[0] - u[0]) * (w[1] - u[1]) - (v[1] - u[1]) * (w[0] - u[0])
        return (c > 0) - (c < 0)

    o1, o2, o3, o4 = orient(p, q, a), orient(p, q, b), orient(a, b, p), orient(a, b, q)
    if o1 == o2 == o3 == o4 == 0:
        return max(p[0], q[0]) >= min(a[0], b[0]) and max(a[0], b[0]) >= min(p[0], q[0]) and max(p[1], q[1]) >= min(a[1], b[1]) and max(a[1], b[1]) >= min(p[1], q[1])
    return o1 * o2 <= 0 and o3 * o4 <= 0


def test_road_density_equals_brute_force(spark, sf001):
    grid = spark.read.parquet(f"{sf001}/hex_cells.parquet")
    rings = {r.h3_index: [(p.lng, p.lat) for p in r.boundary] for r in spatial.cell_polygons(grid).collect()}
    lines = [(r.osm_id, [(p.lng, p.lat) for p in r.line]) for r in streets.extracted_streets(spark, sf001).collect()]
    chosen = sorted(rings)[::8]
    cells = spark.createDataFrame([(c,) for c in chosen], "h3_cell string")
    got = {r.h3_cell: r.road_segment_count for r in street_ops.road_density(cells, grid, streets.extracted_streets(spark, sf001)).collect()}
    for c in chosen:
        ring = rings[c]
        xs, ys = [p[0] for p in ring], [p[1] for p in ring]
        n = 0
        for _, line in lines:
            if max(p[0] for p in line) < min(xs) or min(p[0] for p in line) > max(xs) or max(p[1] for p in line) < min(ys) or min(p[1] for p in line) > max(ys):
                continue
            hit = any(_in_ring(p[0], p[1], ring) for p in line) or any(
                _seg_hit(p, q, a, b) for p, q in zip(line[:-1], line[1:]) for a, b in zip(ring[:-1], ring[1:])
            )
            n += hit
        assert got[c] == n, c
    assert sum(got.values()) > 0


def test_segment_cases(spark):
    hexagon = [(0.0, 1.0), (1.0, 0.5), (1.0, -0.5), (0.0, -1.0), (-1.0, -0.5), (-1.0, 0.5), (0.0, 1.0)]
    cases = [
        ((-0.2, 0.0), (0.2, 0.0), True),  # inside
        ((-2.0, 0.0), (2.0, 0.0), True),  # crosses, both ends outside
        ((0.0, 1.0), (0.0, 2.0), True),  # touches a vertex
        ((1.0, 0.0), (2.0, 0.0), True),  # touches an edge
        ((1.5, 1.5), (2.0, 1.0), False),  # envelope only
        ((0.9, 0.9), (1.2, 0.6), False),  # near the corner, outside
    ]
    rows = [(p[0], p[1], q[0], q[1]) for p, q, _ in cases]
    df = spark.createDataFrame(rows, "px double, py double, qx double, qy double").withColumn(
        "ring", F.array(*[F.struct(F.lit(x).alias("lng"), F.lit(y).alias("lat")) for x, y in hexagon])
    )
    hit = geo.segment_meets_ring_polygon(geo.point(F.col("px"), F.col("py")), geo.point(F.col("qx"), F.col("qy")), F.col("ring"))
    assert [r[0] for r in df.select(hit).collect()] == [c[2] for c in cases]


def test_hub_pairs_equal_brute_force(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/hex_cells.parquet")
    hubs = spark.read.parquet(f"{sf001}/transit_hubs.parquet")
    every = cells.select(F.col("h3_index").alias("h3_cell"), F.lit("z").alias("zone_name"), F.lit("b").alias("borough"), F.lit(1.0).alias("estimated_revenue_loss_usd"))
    got = {(r.hub_name, r.h3_cell) for r in spatial.cells_near_hubs(every, cells, hubs).collect()}
    R = 6371008.8
    expected = set()
    for h in hubs.collect():
        for c in cells.collect():
            p1, p2 = math.radians(h.lat), math.radians(c.h3_centroid_lat)
            dl = math.radians(c.h3_centroid_lng - h.lng)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            if 2 * R * math.asin(math.sqrt(a)) <= 800:
                expected.add((h.name, c.h3_index))
    assert got == expected and len(got) > 0


def test_hexagon_ring_is_closed_with_circumradius(spark, sf001):
    ring = spatial.cell_polygons(spark.read.parquet(f"{sf001}/hex_cells.parquet")).first().boundary
    assert len(ring) == 7 and ring[0] == ring[6]
    k = 111320 * math.cos(math.radians(40.71))
    c = (np.mean([p.lng for p in ring[:6]]), np.mean([p.lat for p in ring[:6]]))
    for p in ring[:6]:
        assert math.hypot((p.lng - c[0]) * k, (p.lat - c[1]) * 111320) == pytest.approx(HexGrid().circumradius_m, rel=1e-9)


def _ring_area_centroid(ring):
    a2 = cx = cy = 0.0
    x0, y0 = ring[0]
    for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
        ax, ay, bx, by = ax - x0, ay - y0, bx - x0, by - y0
        c = ax * by - bx * ay
        a2 += c
        cx += (ax + bx) * c
        cy += (ay + by) * c
    return abs(a2) / 2, cx / (3 * a2) + x0, cy / (3 * a2) + y0


def test_zone_centroids_equal_direct_computation(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet").select("feature_index", "coordinates").collect()
    got = {r.feature_index: r for r in geometry.zone_centroids(spark, sf001).collect()}
    for z in zones:
        area = sx = sy = 0.0
        for poly in z.coordinates:
            for j, ring in enumerate(poly):
                a, x, y = _ring_area_centroid([tuple(p) for p in ring])
                w = a if j == 0 else -a
                area, sx, sy = area + w, sx + w * x, sy + w * y
        r = got[z.feature_index]
        assert r.area_deg2 == pytest.approx(area, rel=1e-9)
        assert r.centroid_lng == pytest.approx(sx / area, abs=1e-9) and r.centroid_lat == pytest.approx(sy / area, abs=1e-9)


def test_borough_validation_equals_brute_force(spark, data_root):
    d = f"{data_root}/sf0.1"
    feats = [
        (r.location_id, r.feature_index, r.borough, [[[(p.lng, p.lat) for p in ring] for ring in poly] for poly in r.polygons])
        for r in geometry.zone_features(spark, d).collect()
    ]
    centres = {r.h3_index: (r.h3_centroid_lng, r.h3_centroid_lat) for r in spark.read.parquet(f"{d}/hex_cells.parquet").collect()}
    rows = geometry.borough_validation(spark, d).collect()
    assert rows
    for r in rows:
        x, y = centres[r.h3_cell]
        holders = sorted(
            ((loc if loc is not None else -1, idx, b) for loc, idx, b, polys in feats if any(_in_polygon(x, y, p) for p in polys)),
            key=lambda t: (t[0], t[1]),
        )
        located = holders[0][2] if holders else None
        assert r.located_borough == located
        assert r.check_result == ("unmatched" if located is None else "match" if r.label_borough == located else "mismatch")


def test_zone_index_agrees_with_lookup_and_polyfill(spark, sf001):
    idx = geometry.h3_cell_indexing(spark, sf001)
    rows = idx.collect()
    assert len(rows) == 265 and all(r.cell_count == len(r.cells) for r in rows)
    lookup = {r.location_id: r.h3_res8 for r in geometry.zone_lookup_build(spark, sf001).collect()}
    first = {}
    for r in sorted(rows, key=lambda r: r.feature_index):
        first.setdefault(r.location_id, r)
    assert all(first[k].centroid_cell == v for k, v in lookup.items())
    union = {c for r in rows for c in r.cells}
    assert union == {r.h3_index for r in geometry.zone_grid(spark, sf001).collect()}


def _point_segment(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    t = 0.0 if dx == dy == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def test_hub_distance_to_hexagon_equals_direct_computation(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/hex_cells.parquet")
    hubs = spark.read.parquet(f"{sf001}/transit_hubs.parquet")
    every = cells.select(F.col("h3_index").alias("h3_cell"), F.lit("z").alias("zone_name"), F.lit("b").alias("borough"), F.lit(1.0).alias("estimated_revenue_loss_usd"))
    got = spatial.cells_near_hubs(every, cells, hubs).collect()
    k = 111320 * math.cos(math.radians(40.71))
    centre = {c.h3_index: ((c.h3_centroid_lng + 73.94) * k, (c.h3_centroid_lat - 40.71) * 111320) for c in cells.collect()}
    hub = {h.name: ((h.lng + 73.94) * k, (h.lat - 40.71) * 111320) for h in hubs.collect()}
    R = HexGrid().circumradius_m
    assert got
    for r in got:
        cx, cy = centre[r.h3_cell]
        ring = [(cx + R * math.sin(math.radians(60 * i)), cy + R * math.cos(math.radians(60 * i))) for i in range(7)]
        hx, hy = hub[r.hub_name]
        inside = _in_ring(hx, hy, ring)
        d = 0.0 if inside else min(_point_segment(hx, hy, *ring[i], *ring[i + 1]) for i in range(6))
        assert abs(r.distance_meters - d) <= 1.0


def test_hub_summary_agrees_with_pairs(spark, data_root):
    d = f"{data_root}/sf0.1"
    pairs = geometry._near_hubs(spark, d).collect()
    summary = {r.hub_name: r for r in geometry.hub_loss_summary(spark, d).collect()}
    hubs = {r.name for r in spark.read.parquet(f"{d}/transit_hubs.parquet").collect()}
    assert set(summary) == hubs
    for name in hubs:
        mine = [p for p in pairs if p.hub_name == name]
        assert summary[name].near_cells == len(mine)
        assert summary[name].loss_usd == pytest.approx(sum(p.estimated_revenue_loss_usd for p in mine), abs=1e-6)


def test_zone_dedupe_and_duplicates_equal_direct(spark, sf001):
    raw = sorted(spark.read.parquet(f"{sf001}/taxi_zones.parquet").select("feature_index", "locationid").collect())
    ids = {}
    for r in raw:
        text = r.locationid.strip()
        loc = int(text) if text.lstrip("+-").isdigit() else None
        if loc is not None:
            ids.setdefault(loc, []).append(r.feature_index)
    deduped = {r.location_id: r.feature_index for r in geometry.zone_features_deduped(spark, sf001).collect()}
    assert deduped == {k: min(v) for k, v in ids.items()}
    dups = [(r.location_id, r.feature_index, r.feature_count) for r in geometry.duplicate_zone_features(spark, sf001).collect()]
    assert dups == [(k, f, len(v)) for k, v in sorted(ids.items()) if len(v) > 1 for f in sorted(v)]


def test_zone_coverage_equals_a_count_of_raster_points(spark):
    grid = HexGrid()
    lng, lat = grid.plane.origin_lng, grid.plane.ref_lat
    notched = [(-0.012, -0.01), (0.012, -0.01), (0.012, 0.01), (0.001, 0.01), (0.0, -0.006), (-0.001, 0.01), (-0.012, 0.01), (-0.012, -0.01)]
    hole = [(0.004, -0.004), (0.004, 0.001), (0.009, 0.001), (0.009, -0.004), (0.004, -0.004)]
    polygon = [[(lng + x, lat + y) for x, y in ring] for ring in (notched, hole)]
    shape = "location_id int, polygons array<array<array<struct<lng: double, lat: double>>>>"
    flat = [[(lng, lat)] * 4]
    zones = spark.createDataFrame([(1, [polygon]), (2, [flat]), (None, [polygon])], shape)
    centres = {"a": (lng - 0.006, lat), "b": (lng + 0.0062, lat - 0.0015), "c": (lng + 0.011, lat + 0.009), "d": (lng + 0.013, lat)}
    cells = spark.createDataFrame([(k, x, y) for k, (x, y) in centres.items()], "h3_index string, h3_centroid_lng double, h3_centroid_lat double")
    lookup = spark.createDataFrame([(1, "d"), (2, None)], "location_id int, h3_res8 string")
    found = {r.location_id: r for r in spatial.zone_cell_coverage(zones, cells, lookup).collect()}

    xs, ys = np.meshgrid(np.linspace(-0.02, 0.02, 1201) + lng, np.linspace(-0.02, 0.02, 1201) + lat)

    def inside(ring):
        odd = np.zeros(xs.shape, bool)
        for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
            if ay != by:
                odd ^= ((ay > ys) != (by > ys)) & (xs < (bx - ax) * (ys - ay) / (by - ay) + ax)
        return odd

    zone = inside(polygon[0]) & ~inside(polygon[1])
    rings = {r.h3_index: [(p.lng, p.lat) for p in r.boundary] for r in spatial.cell_polygons(cells).collect()}
    share = {k: (zone & inside(r)).sum() / zone.sum() for k, r in rings.items()}
    assert found.keys() == {1, 2}
    assert (found[1].held_cells, found[1].lookup_cell) == (2, "d")  # b's centre lies in the hole
    assert found[1].covered_share == pytest.approx(share["a"] + share["c"], abs=0.003)
    assert found[1].lookup_share == pytest.approx(share["d"], abs=0.003)
    assert tuple(found[2])[1:] == (0, None, None, None)
