"""Spatial table jobs: zone features, centroids, polyfill, nearest cell and proximity.

Spatial joins are written as equi-joins on square tiles: each side is
exploded to the tiles its envelope (or search radius) covers, rows meet on
the tile key, an exact test runs on the candidate pairs, and pairs are
deduplicated. This keeps every join a hash or sort-merge join, never a
nested loop over all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgap.config import HexGrid, HubRules
from hexgap.functions import geometry as geo
from hexgap.functions.grid import hexagon_ring, parent_cell, plane_x, plane_y, tile_of, tile_span
from hexgap.sources.storage import bounded_broadcast, materialize

# Side of the square tiles used to pair polygons and points, in degrees.
DEGREE_TILE = 0.01


def zone_features(raw: DataFrame) -> DataFrame:
    """Zone features with an integer zone id and polygons of (lng, lat) structs, in file order."""
    text = F.regexp_replace("locationid", r"(?U)^\s+|\s+$", "")
    location_id = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    polygons = F.transform(
        F.col("coordinates"),
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("lng"), p[1].alias("lat")))
        ),
    )
    return raw.select(
        "feature_index",
        location_id.alias("location_id"),
        "zone",
        "borough",
        "shape_area",
        "shape_leng",
        polygons.alias("polygons"),
    )


def duplicate_zone_features(features: DataFrame) -> DataFrame:
    """Features whose non-null zone id occurs on more than one feature, with that count."""
    per_id = features.filter(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count(F.lit(1)).alias("feature_count"))
    return (
        features.join(per_id.filter(F.col("feature_count") > 1), "location_id")
        .select("location_id", "feature_index", "zone", "borough", "feature_count")
        .orderBy("location_id", "feature_index")
    )


def dedupe_zone_features(features: DataFrame) -> DataFrame:
    """One feature per non-null zone id: the first in file order."""
    cols = [c for c in features.columns if c != "location_id"]
    first = F.min_by(F.struct(*cols), F.col("feature_index"))
    return (
        features.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(first.alias("f"))
        .select(*[F.col(f"f.{c}").alias(c) if c != "location_id" else F.col(c) for c in features.columns])
    )


def multipolygon_centroid(polygons: Column) -> Column:
    """Planar area-weighted centroid and net area; holes count negatively."""
    rings = F.flatten(
        F.transform(
            polygons,
            lambda poly: F.transform(
                poly, lambda ring, j: F.struct(F.when(j == 0, 1.0).otherwise(-1.0).alias("w"), geo.ring_area_centroid(ring).alias("rc"))
            ),
        )
    )
    init = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))

    def step(acc: Column, r: Column) -> Column:
        wa = r["w"] * r["rc"]["area"]
        return F.struct(
            (acc["a"] + wa).alias("a"),
            (acc["x"] + F.coalesce(wa * r["rc"]["lng"], F.lit(0.0))).alias("x"),
            (acc["y"] + F.coalesce(wa * r["rc"]["lat"], F.lit(0.0))).alias("y"),
        )

    def finish(acc: Column) -> Column:
        a = acc["a"]
        return F.struct(
            F.when(a != 0, acc["x"] / a).alias("lng"),
            F.when(a != 0, acc["y"] / a).alias("lat"),
            a.alias("area"),
        )

    return F.aggregate(rings, init, step, finish)


def zone_centroids(features: DataFrame) -> DataFrame:
    c = multipolygon_centroid(F.col("polygons"))
    return features.select("feature_index", "location_id", c.alias("c")).select(
        "feature_index",
        "location_id",
        F.col("c.lng").alias("centroid_lng"),
        F.col("c.lat").alias("centroid_lat"),
        F.col("c.area").alias("area_deg2"),
    )


def polygon_tiles(parts: DataFrame) -> DataFrame:
    """The degree tiles (``tx``, ``ty``) that each ``part``'s ``polygon`` reaches, and how: ``whole`` or by its border.

    A tile that no edge comes near lies inside or outside as a whole. Those
    outside are left out, and points in those inside need no further test.
    """
    env = geo.envelope(F.get(F.col("polygon"), 0))
    tiled = parts.withColumn("env", env).withColumn("tx", F.explode(tile_span(F.col("env.min_lng"), F.col("env.max_lng"), DEGREE_TILE)))
    tiled = tiled.withColumn("ty", F.explode(tile_span(F.col("env.min_lat"), F.col("env.max_lat"), DEGREE_TILE)))

    def reaches(a: Column, b: Column, tile: str) -> Column:
        return (tile_of(F.least(a, b), DEGREE_TILE) <= F.col(tile)) & (tile_of(F.greatest(a, b), DEGREE_TILE) >= F.col(tile))

    def near(ring: Column) -> Column:
        edges = F.sequence(F.lit(0), F.size(ring) - 2)
        return F.when(F.size(ring) >= 2, F.exists(edges, lambda i: reaches(ring[i]["lng"], ring[i + 1]["lng"], "tx") & reaches(ring[i]["lat"], ring[i + 1]["lat"], "ty"))).otherwise(F.lit(False))

    middle = ((F.col(t) + 0.5) * DEGREE_TILE for t in ("tx", "ty"))
    inside = geo.point_in_polygon(*middle, F.col("polygon"), False)
    return tiled.withColumn("whole", ~F.exists("polygon", near)).where(~F.col("whole") | inside).select("part", "tx", "ty", "whole")


def points_in_zones(points: DataFrame, features: DataFrame, keep: list[str], boundary_inside: bool) -> DataFrame:
    """Pairs of (point row, polygon) where the point lies in the polygon.

    ``points`` has ``lng`` and ``lat``; ``features`` has ``polygons`` and the
    ``keep`` columns. Points find polygons by an equi-join on degree tiles that carry
    only numbers; each polygon is sent to the tasks once.
    """
    tiled = points.withColumn("tx", tile_of(F.col("lng"), DEGREE_TILE)).withColumn("ty", tile_of(F.col("lat"), DEGREE_TILE))
    polygons = features.select(*keep, F.explode("polygons").alias("polygon")).where(F.size(F.get(F.col("polygon"), 0)) >= 4)
    # The number of a part is drawn from its content, so that it is the same whenever it is computed.
    parts = polygons.withColumn("part", F.xxhash64(*keep, "polygon")).dropDuplicates(["part"])
    pairs = tiled.join(bounded_broadcast(polygon_tiles(parts)), ["tx", "ty"]).join(bounded_broadcast(parts), "part")
    inside = F.col("whole") | geo.point_in_polygon(F.col("lng"), F.col("lat"), F.col("polygon"), boundary_inside)
    return pairs.filter(inside).drop("tx", "ty", "polygon", "part", "whole")


def polyfill_cells(features: DataFrame, cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Grid cells whose centre lies in the union of all zone polygons (edges count as inside)."""
    pts = cells.select("h3_index", "h3_centroid_lat", "h3_centroid_lng", F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat"))
    hits = points_in_zones(pts, features, ["feature_index"], boundary_inside=True)
    return grid_attributes(hits.select("h3_index", "h3_centroid_lat", "h3_centroid_lng").distinct(), grid)


def cell_zones(features: DataFrame, cells: DataFrame) -> DataFrame:
    """The zone that holds each grid cell's centre, edges included; cells outside all zones have no row.

    Where several features hold it, the smallest zone id wins (NULL last), then the first in the file.
    """
    centres = cells.select("h3_index", F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat"))
    hits = points_in_zones(centres, features, ["location_id", "feature_index", "zone", "borough"], boundary_inside=True)
    order = F.struct(F.col("location_id").isNull(), "location_id", "feature_index")
    first = hits.groupBy("h3_index").agg(F.min_by(F.struct("location_id", "zone", "borough"), order).alias("f"))
    return first.select("h3_index", "f.location_id", F.col("f.zone").alias("zone_name"), "f.borough")


def grid_attributes(cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Centre, resolution and resolution-7 parent id of each cell."""
    return cells.select(
        "h3_index",
        "h3_centroid_lat",
        "h3_centroid_lng",
        F.lit(grid.resolution).cast("bigint").alias("h3_resolution"),
        parent_cell(F.col("h3_index"), grid.parent_resolution).alias("h3_parent_res7"),
    )


def nearest_cells(points: DataFrame, cells: DataFrame, key: str, grid: HexGrid = HexGrid()) -> DataFrame:
    """For each point row (``key``, ``lng``, ``lat``), the cell whose centre is nearest in the local plane.

    Points and centres are dealt into square tiles, and a point searches its own
    tile and the eight around it. A centre found there within one tile side is
    provably the nearest. The first tiles are as wide as a hexagon, so points in
    the grid are done at once; the others search again with tiles four times as
    wide, until all are found. Exact ties go to the smaller cell id. Points
    without finite coordinates get no row.
    """
    side = 2.0 * grid.circumradius_m
    centres = cells.select(
        "h3_index", plane_x(F.col("h3_centroid_lng"), grid.plane).alias("cx"), plane_y(F.col("h3_centroid_lat"), grid.plane).alias("cy")
    )
    placed = points.select(key, plane_x(F.col("lng"), grid.plane).alias("px"), plane_y(F.col("lat"), grid.plane).alias("py"))
    remaining = materialize(placed.where("abs(px) < 1e9 AND abs(py) < 1e9"))
    d2 = (F.col("px") - F.col("cx")) ** 2 + (F.col("py") - F.col("cy")) ** 2
    found = remaining.select(key, F.lit(None).cast("string").alias("h3_res8")).limit(0)
    while not (remaining.isEmpty() or centres.isEmpty()):
        tiled = centres.withColumns({"tx": tile_of(F.col("cx"), side), "ty": tile_of(F.col("cy"), side)})
        around = F.array(*(F.lit(d) for d in (-1, 0, 1)))
        asked = remaining.withColumn("tx", F.explode(F.transform(around, lambda d: tile_of(F.col("px"), side) + d)))
        asked = asked.withColumn("ty", F.explode(F.transform(around, lambda d: tile_of(F.col("py"), side) + d)))
        best = asked.join(bounded_broadcast(tiled), ["tx", "ty"]).groupBy(key).agg(F.min(F.struct(d2.alias("d2"), "h3_index")).alias("b"))
        sure = materialize(best.where(F.col("b.d2") <= side**2).select(key, F.col("b.h3_index").alias("h3_res8")))
        found = found.union(sure)
        remaining = materialize(remaining.join(sure, key, "left_anti"))
        side *= 4
    return found


def build_zone_lookup(deduped: DataFrame, cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Zone-to-cell lookup: each zone's centroid indexed to its grid cell, with name and borough."""
    cent = deduped.select("location_id", "zone", "borough", multipolygon_centroid(F.col("polygons")).alias("c"))
    pts = cent.select("location_id", F.col("c.lng").alias("lng"), F.col("c.lat").alias("lat"))
    near = nearest_cells(pts, cells, "location_id", grid)
    return cent.join(near, "location_id", "left").select(
        "location_id", "h3_res8", F.col("zone").alias("zone_name"), "borough"
    )


def cell_polygons(cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Closed hexagon ring of every grid cell."""
    return cells.select("h3_index", hexagon_ring(F.col("h3_centroid_lng"), F.col("h3_centroid_lat"), grid).alias("boundary"))


def zone_cell_coverage(features: DataFrame, cells: DataFrame, lookup: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """How much of each zone its grid cells cover, and how much its single lookup cell does.

    A zone holds the cells whose centres lie in one of its polygons (edges count
    as inside). Shares are areas in the lng/lat plane, holes taken off, over all
    polygons of all features of the zone; they are null for a zone without area.
    """
    zones = features.where("location_id IS NOT NULL").select("location_id", "polygons")
    centres = cells.select("h3_index", F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat"))
    held = points_in_zones(centres, zones, ["location_id"], boundary_inside=True).select("location_id", "h3_index").distinct()
    chosen = lookup.where("h3_res8 IS NOT NULL").select("location_id", F.col("h3_res8").alias("h3_index"), F.lit(True).alias("chosen"))
    pairs = held.withColumn("held", F.lit(True)).join(chosen, ["location_id", "h3_index"], "full").join(cell_polygons(cells, grid), "h3_index")

    def net(area) -> Column:
        signed = F.flatten(F.transform("polygons", lambda poly: F.transform(poly, lambda ring, i: F.when(i == 0, area(ring)).otherwise(-area(ring)))))
        return F.aggregate(signed, F.lit(0.0), lambda total, one: total + one)

    areas = zones.groupBy("location_id").agg(F.sum(net(lambda ring: geo.ring_area_centroid(ring)["area"])).alias("area"))
    common = zones.join(pairs, "location_id").withColumn("common", net(lambda ring: geo.area_within(ring, F.col("boundary"))))
    covered = common.groupBy("location_id").agg(
        F.count_distinct(F.when(F.col("held"), F.col("h3_index"))).alias("held_cells"),
        F.sum(F.when(F.col("held"), F.col("common"))).alias("covered"),
        F.max(F.when(F.col("chosen"), F.col("h3_index"))).alias("lookup_cell"),
        F.sum(F.when(F.col("chosen"), F.col("common"))).alias("in_lookup_cell"),
    )
    area = F.nullif("area", F.lit(0.0))
    return areas.join(covered, "location_id", "left").select(
        "location_id",
        F.coalesce("held_cells", F.lit(0)).alias("held_cells"),
        (F.coalesce("covered", F.lit(0.0)) / area).alias("covered_share"),
        "lookup_cell",
        (F.col("in_lookup_cell") / area).alias("lookup_share"),
    )


def validate_boroughs(named: DataFrame, cells: DataFrame, features: DataFrame) -> DataFrame:
    """Each analysed cell's borough label against the zone polygon holding its centre.

    Containment is even-odd with holes excluded; a centre on an edge is held
    by every polygon it touches, so one on a shared border is never left
    unmatched. When several polygons hold the centre, the smallest zone id
    wins, then the smallest feature index.
    """
    centres = named.select("h3_cell", F.col("borough").alias("label_borough")).join(
        cells.select(F.col("h3_index").alias("h3_cell"), F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat")),
        "h3_cell",
        "left",
    )
    hits = points_in_zones(
        centres.filter(F.col("lng").isNotNull()).select("h3_cell", "lng", "lat"),
        features,
        ["location_id", "feature_index", "borough"],
        boundary_inside=True,
    )
    best = hits.groupBy("h3_cell").agg(
        F.min_by("borough", F.struct(F.col("location_id"), F.col("feature_index"))).alias("located_borough")
    )
    out = centres.join(best, "h3_cell", "left")
    result = (
        F.when(F.col("located_borough").isNull(), "unmatched")
        .when(F.col("label_borough") == F.col("located_borough"), "match")
        .otherwise("mismatch")
    )
    return out.select("h3_cell", "label_borough", "located_borough", result.alias("check_result"))


def cells_near_hubs(under: DataFrame, cells: DataFrame, hubs: DataFrame, rules: HubRules = HubRules(), grid: HexGrid = HexGrid()) -> DataFrame:
    """Pairs of hub and undersupplied cell whose centre lies within the radius (great circle).

    ``under`` carries ``h3_cell``, ``zone_name``, ``borough`` and the loss.
    Hubs are exploded to the plane tiles their search circle covers (with a
    margin for the plane's distortion), cells to the tile of their centre.
    The reported distance is from the hub to the cell's hexagon, 0 inside.
    """
    side = 1000.0
    reach = rules.radius_m * 1.01 + 10.0
    c = under.join(
        cells.select(F.col("h3_index").alias("h3_cell"), "h3_centroid_lng", "h3_centroid_lat"), "h3_cell"
    )
    c = c.withColumn("tx", tile_of(plane_x(F.col("h3_centroid_lng"), grid.plane), side)).withColumn(
        "ty", tile_of(plane_y(F.col("h3_centroid_lat"), grid.plane), side)
    )
    hx = plane_x(F.col("hub_lng"), grid.plane)
    hy = plane_y(F.col("hub_lat"), grid.plane)
    # The plane stretches distances along a parallel by the ratio of the cosines.
    edge = F.least(F.abs("hub_lat") + reach / 110_000, F.lit(89.9))
    reach_x = reach * F.greatest(F.lit(1.0), math.cos(math.radians(grid.plane.ref_lat)) / F.cos(F.radians(edge)))
    h = hubs.select(F.col("name").alias("hub_name"), F.col("lng").alias("hub_lng"), F.col("lat").alias("hub_lat"))
    h = h.select("*", F.explode(tile_span(hx - reach_x, hx + reach_x, side)).alias("tx"))
    h = h.select("*", F.explode(tile_span(hy - reach, hy + reach, side)).alias("ty"))
    pairs = c.join(bounded_broadcast(h), ["tx", "ty"])  # hub search tiles: a fixed dimension
    dist = geo.haversine_m(F.col("hub_lng"), F.col("hub_lat"), F.col("h3_centroid_lng"), F.col("h3_centroid_lat"), rules.earth_radius_m)
    near = pairs.filter(dist <= rules.radius_m)
    ring = hexagon_ring(F.col("h3_centroid_lng"), F.col("h3_centroid_lat"), grid)
    plane_ring = F.transform(ring, lambda p: F.struct(plane_x(p["lng"], grid.plane).alias("lng"), plane_y(p["lat"], grid.plane).alias("lat")))
    to_hexagon = geo.point_ring_distance(hx, hy, plane_ring)
    return near.select(
        "hub_name",
        "h3_cell",
        "zone_name",
        "borough",
        F.col("estimated_revenue_loss_usd"),
        F.round(F.col("estimated_revenue_loss_usd").cast("decimal(38,2)"), 0).cast("bigint").alias("revenue_loss"),
        F.round(to_hexagon.cast("decimal(38,6)"), 0).cast("bigint").alias("distance_meters"),
    )


def hub_loss_summary(hubs: DataFrame, near: DataFrame) -> DataFrame:
    """Per hub (all hubs): nearby undersupplied cells and their summed loss."""
    per_hub = near.groupBy("hub_name").agg(
        F.count(F.lit(1)).alias("near_cells"),
        F.sum(F.col("estimated_revenue_loss_usd").cast("decimal(38,2)")).alias("_loss"),
    )
    return (
        hubs.select(F.col("name").alias("hub_name"))
        .join(per_hub, "hub_name", "left")
        .select(
            "hub_name",
            F.coalesce(F.col("near_cells"), F.lit(0)).cast("bigint").alias("near_cells"),
            F.coalesce(F.col("_loss").cast("double"), F.lit(0.0)).alias("loss_usd"),
        )
    )


def index_zones(features: DataFrame, cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Index each zone feature to grid cells: its centroid's cell and the cells whose centres it holds.

    Uses the given resolution-8 cell table as the grid: points go to the
    cell with the nearest centre, polygons to the cells whose centres lie
    inside them (edges count). Each feature's cell list is bounded by the
    grid. Features that hold no centre get an empty list.
    """
    cent = features.select("feature_index", "location_id", multipolygon_centroid(F.col("polygons")).alias("c"))
    pts = cent.filter(F.col("c.lng").isNotNull()).select("feature_index", F.col("c.lng").alias("lng"), F.col("c.lat").alias("lat"))
    centroid_cell = nearest_cells(pts, cells, "feature_index", grid).withColumnRenamed("h3_res8", "centroid_cell")
    centres = cells.select("h3_index", F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat"))
    held = points_in_zones(centres, features, ["feature_index"], boundary_inside=True)
    filled = held.groupBy("feature_index").agg(F.array_sort(F.collect_set("h3_index")).alias("cells"))
    return (
        cent.select("feature_index", "location_id")
        .join(centroid_cell, "feature_index", "left")
        .join(filled, "feature_index", "left")
        .select(
            "feature_index",
            "location_id",
            "centroid_cell",
            F.coalesce(F.col("cells"), F.array().cast("array<string>")).alias("cells"),
        )
        .withColumn("cell_count", F.size("cells"))
    )
