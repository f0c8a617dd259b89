"""Length of the streets inside each taxi zone, with every street cut at the zone's border."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgap.config import LocalPlane
from hexgap.functions import geometry as geo
from hexgap.functions.grid import plane_x, plane_y, tile_of, tile_span
from hexgap.sources.storage import bounded_broadcast

TILE_M = 1_000.0
TOUCH_M = 1e-6  # points this close to an edge lie on it, and shorter pieces have no length


def _in_plane(points: Column, plane: LocalPlane) -> Column:
    return F.transform(points, lambda p: geo.point(plane_x(p["lng"], plane), plane_y(p["lat"], plane)))


def _edges(ring: Column) -> Column:
    """(a, b) of each edge of a closed ring."""
    pairs = F.arrays_zip(F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))).alias("a"), F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))).alias("b"))
    return F.transform(pairs, lambda e: F.struct(e["a"].alias("a"), e["b"].alias("b")))


def zone_shapes(features: DataFrame, plane: LocalPlane = LocalPlane()) -> DataFrame:
    """One row per ``location_id``: all polygons of its features in the metric plane, the edges of their rings, and all edges."""
    zones = features.where("location_id IS NOT NULL").groupBy("location_id").agg(F.flatten(F.collect_list("polygons")).alias("polygons"))
    zones = zones.select("location_id", F.transform("polygons", lambda poly: F.transform(poly, lambda ring: _in_plane(ring, plane))).alias("polygons"))

    def shape(polygon: Column) -> Column:
        rings = F.transform(polygon, _edges)
        return F.struct(F.get(rings, 0).alias("outer"), F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))).alias("holes"))

    shapes = F.transform(F.filter("polygons", lambda polygon: F.size(polygon) > 0), shape)
    return zones.withColumn("shapes", shapes).withColumn("edges", F.flatten(F.transform(F.flatten("polygons"), _edges)))


def street_pieces(streets: DataFrame, plane: LocalPlane = LocalPlane()) -> DataFrame:
    """``osm_id`` and both ends ``p`` and ``q`` of every straight piece of the streets, in the metric plane."""
    lines = streets.where(F.size("line") >= 2).select("osm_id", _in_plane(F.col("line"), plane).alias("line"))
    return lines.select("osm_id", F.explode(_edges(F.col("line"))).alias("e")).select("osm_id", F.col("e.a").alias("p"), F.col("e.b").alias("q"))


def _to_edge(p: Column, edge: Column) -> Column:
    """Distance from a point to an edge."""
    a, b = edge["a"], edge["b"]
    dx, dy = b["lng"] - a["lng"], b["lat"] - a["lat"]
    square = dx * dx + dy * dy
    t = F.when(square > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((p["lng"] - a["lng"]) * dx + (p["lat"] - a["lat"]) * dy) / square))).otherwise(0.0)
    return F.hypot(p["lng"] - a["lng"] - t * dx, p["lat"] - a["lat"] - t * dy)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, and not again wherever it is used."""
    return F.transform(F.array(value), use)[0]


def _in_shape(p: Column, shape: Column) -> Column:
    """Even-odd test of a point: inside the outer ring and outside all holes."""

    def crosses(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return ((a["lat"] > p["lat"]) != (b["lat"] > p["lat"])) & (p["lng"] < (b["lng"] - a["lng"]) * (p["lat"] - a["lat"]) / (b["lat"] - a["lat"]) + a["lng"])

    def around(ring: Column) -> Column:
        return F.size(F.filter(ring, crosses)) % 2 == 1

    return around(shape["outer"]) & ~F.exists(shape["holes"], around)


def length_inside(p: Column, q: Column, shapes: Column, edges: Column) -> Column:
    """Length of the piece from ``p`` to ``q`` that lies in any of ``shapes``, their edges included.

    The piece is cut where it crosses an edge and where a corner lies on it. Between
    two cuts it is inside or outside as a whole, as its middle is.
    """
    dx, dy = q["lng"] - p["lng"], q["lat"] - p["lat"]
    low, high = (geo.point(f(p["lng"], q["lng"]) + by, f(p["lat"], q["lat"]) + by) for f, by in ((F.least, -TOUCH_M), (F.greatest, TOUCH_M)))
    piece = F.struct(p["lng"].alias("x"), p["lat"].alias("y"), dx.alias("dx"), dy.alias("dy"), F.hypot(dx, dy).alias("length"), low.alias("low"), high.alias("high"))

    def near(piece: Column) -> Column:
        low, high = piece["low"], piece["high"]
        return F.filter(edges, lambda e: (
            ((e["a"]["lng"] >= low["lng"]) | (e["b"]["lng"] >= low["lng"]))
            & ((e["a"]["lng"] <= high["lng"]) | (e["b"]["lng"] <= high["lng"]))
            & ((e["a"]["lat"] >= low["lat"]) | (e["b"]["lat"] >= low["lat"]))
            & ((e["a"]["lat"] <= high["lat"]) | (e["b"]["lat"] <= high["lat"]))
        ))

    def measured(piece: Column, close: Column) -> Column:
        dx, dy, length = piece["dx"], piece["dy"], piece["length"]

        def cuts(edge: Column) -> Column:
            a, b = edge["a"], edge["b"]
            ax, ay, ex, ey = a["lng"] - piece["x"], a["lat"] - piece["y"], b["lng"] - a["lng"], b["lat"] - a["lat"]
            sides = F.struct(ax.alias("ax"), ay.alias("ay"), ex.alias("ex"), ey.alias("ey"), (dx * ey - dy * ex).alias("turn"), (ax * dy - ay * dx).alias("off"))

            def places(e: Column) -> Column:
                along = e["off"] / e["turn"]  # place of the crossing on the edge, from 0 to 1
                crossing = F.when((e["turn"] != 0) & along.between(-1e-9, 1 + 1e-9), (e["ax"] * e["ey"] - e["ay"] * e["ex"]) / e["turn"])
                corner = F.when(F.abs(e["off"]) <= TOUCH_M * length, (e["ax"] * dx + e["ay"] * dy) / (length * length))
                return F.array(crossing, corner)

            return _once(sides, places)

        def inside(middle: Column) -> Column:
            return F.exists(shapes, lambda shape: _in_shape(middle, shape)) | F.exists(close, lambda e: _to_edge(middle, e) <= TOUCH_M)

        def part(span: Column) -> Column:
            long = (span["b"] - span["a"]) * length
            middle = (span["a"] + span["b"]) / 2
            return F.when((long > TOUCH_M) & _once(geo.point(piece["x"] + middle * dx, piece["y"] + middle * dy), inside), long).otherwise(0.0)

        def parts(inner: Column) -> Column:
            starts, ends = F.concat(F.array(F.lit(0.0)), inner), F.concat(inner, F.array(F.lit(1.0)))
            return F.aggregate(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), part), F.lit(0.0), lambda total, one: total + one)

        return _once(F.array_sort(F.filter(F.flatten(F.transform(close, cuts)), lambda t: (t > 0) & (t < 1))), parts)

    return F.when((dx != 0) | (dy != 0), _once(piece, lambda piece: _once(near(piece), lambda close: measured(piece, close)))).otherwise(0.0)


def zone_street_length(features: DataFrame, streets: DataFrame, plane: LocalPlane = LocalPlane()) -> DataFrame:
    """Streets, their length and their density in each zone, over all polygons of the zone.

    A zone is every point inside the outer ring and outside the holes of one of its
    polygons, edges included, so a street along a common border counts in both zones.
    A stretch that a line runs along twice counts twice; polygons that overlap don't
    count a street twice, but their areas add up. Zones without streets have 0.

    Street pieces meet zones on square tiles. Only zone numbers and shapes are sent
    to all tasks, each shape once; the streets are not shuffled before they are summed.
    """
    zones = zone_shapes(features, plane)
    corners = F.transform("edges", lambda e: e["a"])
    spanned = zones.select("location_id", geo.envelope(corners).alias("box")).where("box.min_lng IS NOT NULL")
    for tile, low, high in (("tx", "min_lng", "max_lng"), ("ty", "min_lat", "max_lat")):
        spanned = spanned.withColumn(f"zone_{tile}", tile_of(F.col(f"box.{low}") - TOUCH_M, TILE_M))
        spanned = spanned.withColumn(tile, F.explode(tile_span(F.col(f"box.{low}") - TOUCH_M, F.col(f"box.{high}") + TOUCH_M, TILE_M)))
    pieces = street_pieces(streets, plane)
    for tile, axis in (("tx", "lng"), ("ty", "lat")):
        low, high = (f(F.col(f"p.{axis}"), F.col(f"q.{axis}")) for f in (F.least, F.greatest))
        pieces = pieces.withColumn(f"piece_{tile}", tile_of(low, TILE_M)).withColumn(tile, F.explode(tile_span(low, high, TILE_M)))
    # A piece and a zone may share several tiles; they are compared in the first.
    first = (F.col("tx") == F.greatest("zone_tx", "piece_tx")) & (F.col("ty") == F.greatest("zone_ty", "piece_ty"))
    meet = first
    for axis in ("lng", "lat"):
        meet &= (F.greatest(f"p.{axis}", f"q.{axis}") >= F.col(f"box.min_{axis}") - TOUCH_M) & (F.least(f"p.{axis}", f"q.{axis}") <= F.col(f"box.max_{axis}") + TOUCH_M)
    pairs = pieces.join(bounded_broadcast(spanned), ["tx", "ty"]).where(meet).select("osm_id", "p", "q", "location_id")
    shaped = pairs.join(bounded_broadcast(zones.select("location_id", "shapes", "edges")), "location_id")
    metres = length_inside(F.col("p"), F.col("q"), F.col("shapes"), F.col("edges"))
    # Streets without length in a zone are left out after the sum: a condition on each piece would measure it twice.
    streets_in = shaped.groupBy("location_id", "osm_id").agg(F.sum(metres).alias("metres")).where("metres > 0")
    totals = streets_in.groupBy("location_id").agg(F.count("*").alias("streets"), (F.sum("metres") / 1000).alias("km"))
    signed = F.flatten(F.transform("polygons", lambda poly: F.transform(poly, lambda ring, i: F.when(i == 0, 1.0).otherwise(-1.0) * geo.ring_area_centroid(ring)["area"])))
    areas = zones.select("location_id", (F.aggregate(signed, F.lit(0.0), lambda total, one: total + one) / 1e6).alias("area_km2"))
    return areas.join(totals, "location_id", "left").select(
        "location_id",
        F.coalesce("streets", F.lit(0)).cast("bigint").alias("streets"),
        F.coalesce("km", F.lit(0.0)).alias("street_km"),
        "area_km2",
        (F.coalesce("km", F.lit(0.0)) / F.nullif("area_km2", F.lit(0.0))).alias("km_per_km2"),
    )
