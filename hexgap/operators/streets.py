"""Drivable streets from map ways and nodes, and road density per cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.config import DRIVABLE_CLASSES, HexGrid, StudyArea
from hexgap.functions import geometry as geo
from hexgap.functions.grid import hexagon_ring, plane_x, plane_y, tile_span
from hexgap.sources.storage import bounded_broadcast

# Side of the square tiles pairing street segments with hexagons, in degrees.
SEGMENT_TILE = 0.01


def drivable_ways(ways: DataFrame, classes: tuple[str, ...] = DRIVABLE_CLASSES) -> DataFrame:
    """Ways whose ``highway`` tag is exactly one of the drivable classes (case-sensitive)."""
    highway = F.try_element_at(F.col("tags"), F.lit("highway"))
    return ways.filter(highway.isin(*classes)).select(
        F.col("id").alias("osm_id"),
        "version",
        highway.alias("highway"),
        F.try_element_at(F.col("tags"), F.lit("name")).alias("name"),
        "node_ids",
    )


def assemble_streets(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each way's ordered node ids to a line of (lng, lat); repeats of a row stay.

    Rows equal in (osm_id, version) are copies, so each distinct way is
    assembled once and then repeated. Node ids are exploded with their
    position and joined to the nodes (a shuffle join; adaptive execution
    splits hot nodes), then gathered back per way in position order; a
    way's gathered list is as long as its own node list. A way with fewer
    than 2 nodes or with any unknown node is skipped.
    """
    key = ["osm_id", "version"]
    distinct_ways = (
        ways.filter(F.size("node_ids") >= 2)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first("highway").alias("highway"),
            F.first("name").alias("name"),
            F.first("node_ids").alias("node_ids"),
        )
    )
    refs = distinct_ways.select(
        *key, "highway", "name", "_copies", F.size("node_ids").alias("_n"), F.posexplode("node_ids").alias("_pos", "_node")
    )
    # Way attributes travel on the first node reference only (NULL elsewhere), so the ways are read once.
    first = F.col("_pos") == 0
    refs = refs.select(
        *key,
        "_n",
        "_pos",
        "_node",
        F.when(first, F.col("highway")).alias("highway"),
        F.when(first, F.col("name")).alias("name"),
        F.when(first, F.col("_copies")).alias("_copies"),
    )
    pts = nodes.select(F.col("id").alias("_node"), "lng", "lat")
    located = refs.join(pts, "_node", "left")
    lines = located.groupBy(*key).agg(
        F.first("_n").alias("_n"),
        F.count("lng").alias("_found"),
        F.max("highway").alias("highway"),
        F.max("name").alias("name"),
        F.max("_copies").alias("_copies"),
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("lng"), F.col("lat")))).alias("_pts"),
    )
    complete = lines.filter(F.col("_found") == F.col("_n")).select(
        *key, "highway", "name", "_copies", F.transform("_pts", lambda p: F.struct(p["lng"].alias("lng"), p["lat"].alias("lat"))).alias("line")
    )
    return complete.select(
        "osm_id", "version", "highway", "name", "line", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_c")
    ).drop("_c")


def streets_in_bbox(streets: DataFrame, area: StudyArea = StudyArea()) -> DataFrame:
    """Streets whose envelope overlaps or touches the study box; lines are kept whole."""
    env = geo.envelope(F.col("line"))
    return streets.filter(
        (env["max_lng"] >= area.min_lng)
        & (env["min_lng"] <= area.max_lng)
        & (env["max_lat"] >= area.min_lat)
        & (env["min_lat"] <= area.max_lat)
    )


def latest_streets(streets: DataFrame) -> DataFrame:
    """One street per way id: its highest version."""
    latest = F.max_by(F.struct("highway", "name", "line"), F.col("version"))
    return streets.groupBy("osm_id").agg(latest.alias("s")).select(
        "osm_id", F.col("s.highway").alias("highway"), F.col("s.name").alias("name"), F.col("s.line").alias("line")
    )


def streets_by_class(streets: DataFrame) -> DataFrame:
    return streets.groupBy("highway").agg(F.count(F.lit(1)).alias("streets")).orderBy(F.col("streets").desc(), "highway")


def street_segments(streets: DataFrame) -> DataFrame:
    """One row per straight segment of each line, exploded to the degree tiles its envelope covers."""
    idx = F.sequence(F.lit(0), F.size("line") - 2)
    segs = streets.filter(F.size("line") >= 2).select(
        "osm_id", F.explode(F.transform(idx, lambda i: F.struct(F.col("line")[i].alias("p"), F.col("line")[i + 1].alias("q")))).alias("seg")
    )
    p, q = F.col("seg.p"), F.col("seg.q")
    segs = segs.select(
        "osm_id",
        "seg",
        F.explode(tile_span(F.least(p["lng"], q["lng"]), F.greatest(p["lng"], q["lng"]), SEGMENT_TILE)).alias("tx"),
    )
    return segs.select(
        "osm_id", "seg", "tx", F.explode(tile_span(F.least(p["lat"], q["lat"]), F.greatest(p["lat"], q["lat"]), SEGMENT_TILE)).alias("ty")
    )


def _segment_centre_distance(p, q, cx, cy, grid: HexGrid):
    """Distance in the local plane from a hexagon centre to a segment (plain arithmetic, codegen'd)."""
    px, py = plane_x(p["lng"], grid.plane), plane_y(p["lat"], grid.plane)
    qx, qy = plane_x(q["lng"], grid.plane), plane_y(q["lat"], grid.plane)
    dx, dy = qx - px, qy - py
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((cx - px) * dx + (cy - py) * dy) / len2))).otherwise(F.lit(0.0))
    ex, ey = px + t * dx - cx, py + t * dy - cy
    return F.sqrt(ex * ex + ey * ey)


def road_density(cells: DataFrame, grid_cells: DataFrame, streets: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Distinct streets whose polyline meets each cell's closed hexagon; 0 when none.

    ``cells`` lists the analysed ``h3_cell`` ids; ``grid_cells`` gives their
    centres. Hexagons and segments meet on degree tiles. Each candidate is
    first classified by its distance to the hexagon centre in the metric
    plane, where the hexagon is regular: within the inradius it certainly
    meets, beyond the circumradius it certainly misses. Only segments in
    between run the exact segment-hexagon test. (cell, street) pairs are
    counted once.
    """
    hexes = cells.select("h3_cell").join(
        grid_cells.select(F.col("h3_index").alias("h3_cell"), "h3_centroid_lng", "h3_centroid_lat"), "h3_cell"
    ).select(
        "h3_cell",
        plane_x(F.col("h3_centroid_lng"), grid.plane).alias("cx"),
        plane_y(F.col("h3_centroid_lat"), grid.plane).alias("cy"),
        hexagon_ring(F.col("h3_centroid_lng"), F.col("h3_centroid_lat"), grid).alias("ring"),
    )
    env = geo.envelope(F.col("ring"))
    hexes = hexes.select("h3_cell", "cx", "cy", "ring", F.explode(tile_span(env["min_lng"], env["max_lng"], SEGMENT_TILE)).alias("tx"), env.alias("env"))
    hexes = hexes.select(
        "h3_cell", "cx", "cy", "ring", "tx", F.explode(tile_span(F.col("env.min_lat"), F.col("env.max_lat"), SEGMENT_TILE)).alias("ty")
    )
    # The hexagon side is bounded by the grid; broadcasting it (after a size
    # check) keeps the growing street segments from shuffling and a dense
    # tile from skewing the join.
    pairs = street_segments(streets).join(bounded_broadcast(hexes), ["tx", "ty"])
    dist = _segment_centre_distance(F.col("seg.p"), F.col("seg.q"), F.col("cx"), F.col("cy"), grid)
    inner = grid.circumradius_m * math.sqrt(3) / 2 * (1 - 1e-9)
    outer = grid.circumradius_m * (1 + 1e-9)
    near = pairs.withColumn("_d", dist).filter(F.col("_d") <= outer)
    exact = geo.segment_meets_ring_polygon(F.col("seg.p"), F.col("seg.q"), F.col("ring"))
    hits = near.filter((F.col("_d") <= inner) | exact).select("h3_cell", "osm_id").distinct()
    counts = hits.groupBy("h3_cell").agg(F.count(F.lit(1)).alias("n"))
    return cells.select("h3_cell").join(counts, "h3_cell", "left").select(
        "h3_cell", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("road_segment_count")
    )
