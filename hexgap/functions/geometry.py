"""Planar geometry on nested arrays, as higher-order Column expressions.

Points are ``struct<lng: double, lat: double>``; a ring is an array of points
whose last point equals the first; a polygon is an array of rings (outer ring
first, then holes); a multipolygon is an array of polygons. Everything runs
inside the JVM, so no Python worker touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(lng: Column, lat: Column) -> Column:
    return F.struct(lng.alias("lng"), lat.alias("lat"))


def _edges(ring: Column) -> Column:
    """Indices 0 .. n-2 of the edges (ring[i], ring[i+1]) of a closed ring; none when n < 2."""
    return F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(F.array().cast("array<int>"))


def _cross(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """Orientation of p relative to the directed line a->b (z of (b-a) x (p-a))."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def ring_area_centroid(ring: Column) -> Column:
    """Shoelace area (absolute) and centroid of a closed ring.

    Coordinates are shifted by the first vertex before the products, which
    keeps the sums exact to more digits without changing the result.
    """
    x0 = F.get(ring, 0)["lng"]
    y0 = F.get(ring, 0)["lat"]
    init = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc: Column, i: Column) -> Column:
        ax = ring[i]["lng"] - x0
        ay = ring[i]["lat"] - y0
        bx = ring[i + 1]["lng"] - x0
        by = ring[i + 1]["lat"] - y0
        c = ax * by - bx * ay
        return F.struct(
            (acc["a2"] + c).alias("a2"),
            (acc["cx"] + (ax + bx) * c).alias("cx"),
            (acc["cy"] + (ay + by) * c).alias("cy"),
        )

    def finish(acc: Column) -> Column:
        a2 = acc["a2"]
        return F.struct(
            (F.abs(a2) / 2).alias("area"),
            F.when(a2 != 0, acc["cx"] / (3 * a2) + x0).alias("lng"),
            F.when(a2 != 0, acc["cy"] / (3 * a2) + y0).alias("lat"),
        )

    return F.aggregate(_edges(ring), init, step, finish)


def area_within(ring: Column, convex: Column) -> Column:
    """Area that a closed ring has in common with a convex ring whose corners run clockwise.

    The ring is cut along one edge of the convex ring after the other. Where that
    leaves several parts, the lines that join them enclose no area.
    """

    def cut(points: Column, edge: Column) -> Column:
        a, b = convex[edge], convex[edge + 1]

        def side(p: Column) -> Column:
            return _cross(a["lng"], a["lat"], b["lng"], b["lat"], p["lng"], p["lat"])

        def kept(p: Column, i: Column) -> Column:
            q = points[(i + 1) % F.size(points)]
            share = side(p) / (side(p) - side(q))
            crossing = point(p["lng"] + share * (q["lng"] - p["lng"]), p["lat"] + share * (q["lat"] - p["lat"]))
            return F.array_compact(F.array(F.when(side(p) <= 0, p), F.when((side(p) <= 0) != (side(q) <= 0), crossing)))

        return F.flatten(F.transform(points, kept))

    return F.aggregate(_edges(convex), ring, cut, lambda r: ring_area_centroid(F.concat(r, F.slice(r, 1, 1)))["area"])


def point_on_ring(px: Column, py: Column, ring: Column) -> Column:
    """True when the point lies on an edge of the ring (vertices included)."""

    def on_edge(i: Column) -> Column:
        ax, ay = ring[i]["lng"], ring[i]["lat"]
        bx, by = ring[i + 1]["lng"], ring[i + 1]["lat"]
        return (
            (_cross(ax, ay, bx, by, px, py) == 0)
            & px.between(F.least(ax, bx), F.greatest(ax, bx))
            & py.between(F.least(ay, by), F.greatest(ay, by))
        )

    return F.exists(_edges(ring), on_edge)


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """Even-odd test: does a ray east of the point cross the ring an odd number of times."""

    def crosses(i: Column) -> Column:
        ax, ay = ring[i]["lng"], ring[i]["lat"]
        bx, by = ring[i + 1]["lng"], ring[i + 1]["lat"]
        straddles = (ay > py) != (by > py)
        x_at = (bx - ax) * (py - ay) / (by - ay) + ax
        return straddles & (px < x_at)

    return F.aggregate(_edges(ring), F.lit(False), lambda acc, i: acc != F.coalesce(crosses(i), F.lit(False)))


def point_in_polygon(px: Column, py: Column, polygon: Column, boundary_inside: bool = True) -> Column:
    """Inside the outer ring and outside every hole; points on any ring count when ``boundary_inside``."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    outer = F.coalesce(F.get(polygon, 0), F.array().cast("array<struct<lng:double,lat:double>>"))
    inside = point_in_ring(px, py, outer) & ~F.exists(holes, lambda r: point_in_ring(px, py, r))
    if not boundary_inside:
        return inside
    return F.exists(polygon, lambda r: point_on_ring(px, py, r)) | inside


def segments_intersect(p: Column, q: Column, a: Column, b: Column) -> Column:
    """Closed segments pq and ab share at least one point (touching counts)."""
    px, py, qx, qy = p["lng"], p["lat"], q["lng"], q["lat"]
    ax, ay, bx, by = a["lng"], a["lat"], b["lng"], b["lat"]
    o1 = F.signum(_cross(px, py, qx, qy, ax, ay))
    o2 = F.signum(_cross(px, py, qx, qy, bx, by))
    o3 = F.signum(_cross(ax, ay, bx, by, px, py))
    o4 = F.signum(_cross(ax, ay, bx, by, qx, qy))
    collinear = (o1 == 0) & (o2 == 0) & (o3 == 0) & (o4 == 0)
    boxes_meet = (
        (F.greatest(px, qx) >= F.least(ax, bx))
        & (F.greatest(ax, bx) >= F.least(px, qx))
        & (F.greatest(py, qy) >= F.least(ay, by))
        & (F.greatest(ay, by) >= F.least(py, qy))
    )
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & (~collinear | boxes_meet)


def segment_meets_ring_polygon(p: Column, q: Column, ring: Column) -> Column:
    """A segment meets the closed region of a simple ring: crosses or touches an edge, or lies inside."""
    touches = F.exists(_edges(ring), lambda i: segments_intersect(p, q, ring[i], ring[i + 1]))
    return touches | point_in_ring(p["lng"], p["lat"], ring)


def haversine_m(lng1: Column, lat1: Column, lng2: Column, lat2: Column, radius_m: float) -> Column:
    """Great-circle distance in metres on a sphere."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def point_ring_distance(px: Column, py: Column, ring: Column) -> Column:
    """Planar distance from a point to a ring's region: 0 inside, else to the nearest edge.

    Inputs must already be in a metric plane.
    """

    def seg_dist(i: Column) -> Column:
        ax, ay = ring[i]["lng"], ring[i]["lat"]
        bx, by = ring[i + 1]["lng"], ring[i + 1]["lat"]
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / len2))).otherwise(0.0)
        cx, cy = ax + t * dx, ay + t * dy
        return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))

    nearest = F.array_min(F.transform(_edges(ring), seg_dist))
    return F.when(point_in_ring(px, py, ring) | point_on_ring(px, py, ring), F.lit(0.0)).otherwise(nearest)


def envelope(line: Column) -> Column:
    """Bounding box of an array of points."""
    xs = F.transform(line, lambda p: p["lng"])
    ys = F.transform(line, lambda p: p["lat"])
    return F.struct(
        F.array_min(xs).alias("min_lng"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lng"),
        F.array_max(ys).alias("max_lat"),
    )

