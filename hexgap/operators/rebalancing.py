"""A plan for moving idle taxis from oversupplied cells to undersupplied ones, nearest first."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexgap.config import HexGrid, HubRules
from hexgap.functions import geometry as geo
from hexgap.functions.grid import plane_x, plane_y, tile_of, tile_span
from hexgap.sources.storage import materialize

FIRST_REACH_M = 2_000.0
ROUNDS_AT_ONCE = 4  # between two checkpoints
ORDER = ["distance_meters", "to_cell", "from_cell"]
MOVES = "from_cell string, to_cell string, distance_meters bigint, trips bigint"


def idle_and_missing(cells: DataFrame, grid_cells: DataFrame, grid: HexGrid = HexGrid()) -> DataFrame:
    """Trips that each cell can give (positive ``spare``) or lacks (negative), with its centre; BALANCED cells are left out."""
    spare = F.col("total_supply_trips") - F.col("total_demand_trips")
    takes_part = ((F.col("zone_status") == "OVERSUPPLIED") & (spare > 0)) | ((F.col("zone_status") == "UNDERSUPPLIED") & (spare < 0))
    centres = grid_cells.select(F.col("h3_index").alias("h3_cell"), F.col("h3_centroid_lng").alias("lng"), F.col("h3_centroid_lat").alias("lat"))
    return cells.where(takes_part).select("h3_cell", spare.alias("spare")).join(centres, "h3_cell", "left")


def _pairs_within(open_cells: DataFrame, reach_m: float, grid: HexGrid, radius_m: float) -> DataFrame:
    """Pairs of a giver and a taker at most ``reach_m`` apart, with what each has left; found on tiles of that size."""
    x, y = plane_x(F.col("lng"), grid.plane), plane_y(F.col("lat"), grid.plane)
    margin = reach_m * 1.01 + 10.0
    # The plane stretches distances along a parallel by the ratio of the cosines.
    edge = F.least(F.abs("lat") + margin / 110_000, F.lit(89.0))
    margin_x = margin * F.greatest(F.lit(1.0), math.cos(math.radians(grid.plane.ref_lat)) / F.cos(F.radians(edge)))
    givers = open_cells.where("spare > 0").select(
        F.col("h3_cell").alias("from_cell"), F.col("spare").alias("idle"), F.col("lng").alias("from_lng"), F.col("lat").alias("from_lat"), tile_of(x, reach_m).alias("tx"), tile_of(y, reach_m).alias("ty")
    )
    takers = open_cells.where("spare < 0").select("*", F.explode(tile_span(x - margin_x, x + margin_x, reach_m)).alias("tx"))
    takers = takers.select(F.col("h3_cell").alias("to_cell"), (-F.col("spare")).alias("lacking"), "lng", "lat", "tx", F.explode(tile_span(y - margin, y + margin, reach_m)).alias("ty"))
    metres = F.round(geo.haversine_m(F.col("from_lng"), F.col("from_lat"), F.col("lng"), F.col("lat"), radius_m)).cast("bigint")
    pairs = givers.join(takers, ["tx", "ty"]).select("from_cell", "to_cell", metres.alias("distance_meters"), "idle", "lacking")
    return pairs.where(F.col("distance_meters") <= reach_m)


def _served_once(pairs: DataFrame) -> DataFrame:
    """One round: every open pair that comes first for both its cells moves its ``trips``; pairs that can't move any are dropped."""
    is_open = (F.col("idle") > 0) & (F.col("lacking") > 0)
    giver, taker = Window.partitionBy("from_cell"), Window.partitionBy("to_cell")
    order = [F.when(is_open, 0).otherwise(1), *ORDER]
    ranked = pairs.withColumn("_giver", F.row_number().over(giver.orderBy(*order))).withColumn("_taker", F.row_number().over(taker.orderBy(*order)))
    moved = F.when(is_open & (F.col("_giver") == 1) & (F.col("_taker") == 1), F.least("idle", "lacking")).otherwise(0)
    left = ranked.withColumn("_moved", moved).withColumn("_taken", F.sum("_moved").over(taker)).withColumn("_given", F.sum("_moved").over(giver))
    served = left.select(
        "from_cell", "to_cell", "distance_meters", (F.col("idle") - F.col("_given")).alias("idle"), (F.col("lacking") - F.col("_taken")).alias("lacking"), (F.col("trips") + F.col("_moved")).alias("trips")
    )
    return served.where("trips > 0 OR idle > 0 AND lacking > 0")


def serve_in_rounds(pairs: DataFrame) -> list[DataFrame]:
    """Moves along ``pairs``, as if each pair were served in order of distance, taker and giver.

    A pair that comes first among the open pairs of both its cells is touched by no
    pair before it, so all such pairs are served at once. That uses up one of the two cells,
    whose pairs close, and the next round finds new firsts.
    """
    moves = []
    pairs = pairs.withColumn("trips", F.lit(0).cast("bigint"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            pairs = _served_once(pairs)
        done = materialize(pairs)
        moves.append(done.where("trips > 0").select("from_cell", "to_cell", "distance_meters", "trips"))
        pairs = done.where("trips = 0")
        if pairs.isEmpty():
            return moves


def rebalancing_plan(cells: DataFrame, grid_cells: DataFrame, grid: HexGrid = HexGrid(), radius_m: float = HubRules().earth_radius_m) -> DataFrame:
    """Trips to move from oversupplied to undersupplied cells, and what each taker still lacks afterwards.

    Pairs are served in order of distance (whole metres between cell centres), then
    taker, then giver; each moves as much as the giver has left and the taker lacks. A
    taker that stays short has one more row without ``from_cell`` and distance. Cells
    without a centre in ``grid_cells`` move nothing.

    Near pairs are served first and only cells still open look farther, so few of
    all pairs are ever formed.
    """
    start = materialize(idle_and_missing(cells, grid_cells, grid))
    moves = start.sparkSession.createDataFrame([], MOVES)
    open_cells, reach = start.where("lng IS NOT NULL AND lat IS NOT NULL"), FIRST_REACH_M
    while open_cells.agg(F.max("spare") > 0, F.min("spare") < 0).first()[:] == (True, True):
        for served in serve_in_rounds(_pairs_within(open_cells, reach, grid, radius_m)):
            moves = moves.union(served)
        moved = moves.select(F.inline(F.array(*(F.struct(F.col(c).alias("h3_cell"), (sign * F.col("trips")).alias("moved")) for c, sign in (("from_cell", -1), ("to_cell", 1))))))
        left = start.join(moved.groupBy("h3_cell").agg(F.sum("moved").alias("moved")), "h3_cell", "left")
        open_cells = materialize(left.select("h3_cell", (F.col("spare") + F.coalesce("moved", F.lit(0))).alias("spare"), "lng", "lat").where("spare != 0 AND lng IS NOT NULL AND lat IS NOT NULL"))
        reach *= 4
    covered = moves.groupBy(F.col("to_cell").alias("h3_cell")).agg(F.sum("trips").alias("covered"))
    missing = -F.col("spare") - F.coalesce("covered", F.lit(0))
    short = start.where("spare < 0").join(covered, "h3_cell", "left").where(missing > 0)
    return moves.union(short.select(F.lit(None).cast("string"), "h3_cell", F.lit(None).cast("bigint"), missing))
