"""Resolution-8 grid expressions: local plane, hexagon boundary and parent ids.

Cell ids are 15 hex digits in the hierarchical 64-bit layout: bits 52 to 55
hold the resolution, and every unused 3-bit digit below the resolution is
set to one. A parent at resolution ``r`` therefore writes ``r`` into bits
52 to 55 and sets the low ``3 * (15 - r)`` bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexgap.config import HexGrid, LocalPlane


def parent_cell(cell: Column, resolution: int = 7) -> Column:
    """Parent id at ``resolution`` of a cell id, lower-case hex without leading zeros."""
    value = F.conv(cell, 16, 10).cast("decimal(20,0)").cast("long")
    res_mask = 0xF << 52
    low_bits = (1 << (3 * (15 - resolution))) - 1
    cleared = value.bitwiseAND(F.lit(~res_mask))
    with_res = cleared.bitwiseOR(F.lit(resolution << 52)).bitwiseOR(F.lit(low_bits))
    return F.lower(F.hex(with_res))


def cell_resolution(cell: Column) -> Column:
    """Resolution stored in bits 52 to 55 of a cell id."""
    value = F.conv(cell, 16, 10).cast("decimal(20,0)").cast("long")
    return F.shiftright(value, 52).bitwiseAND(F.lit(0xF)).cast("int")


def plane_x(lng: Column, plane: LocalPlane = LocalPlane()) -> Column:
    """East offset in metres of the local plane."""
    k = plane.metres_per_degree * math.cos(math.radians(plane.ref_lat))
    return (lng - F.lit(plane.origin_lng)) * F.lit(k)


def plane_y(lat: Column, plane: LocalPlane = LocalPlane()) -> Column:
    """North offset in metres of the local plane."""
    return (lat - F.lit(plane.ref_lat)) * F.lit(plane.metres_per_degree)


def hexagon_ring(center_lng: Column, center_lat: Column, grid: HexGrid = HexGrid()) -> Column:
    """Closed ring of 7 points: vertices at bearings 0, 60, ..., 300 degrees, then the first again."""
    plane = grid.plane
    dlng = grid.circumradius_m / (plane.metres_per_degree * math.cos(math.radians(plane.ref_lat)))
    dlat = grid.circumradius_m / plane.metres_per_degree

    def vertex(i: Column) -> Column:
        bearing = F.radians((i % 6) * F.lit(60.0))
        return F.struct(
            (center_lng + F.lit(dlng) * F.sin(bearing)).alias("lng"),
            (center_lat + F.lit(dlat) * F.cos(bearing)).alias("lat"),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(6)), vertex)


def tile_of(value: Column, tile: float) -> Column:
    """Index of the square tile (side ``tile``) holding a coordinate."""
    return F.floor(value / F.lit(tile)).cast("long")


def tile_span(low: Column, high: Column, tile: float) -> Column:
    """Tile indices covering ``[low, high]``."""
    return F.sequence(tile_of(low, tile), tile_of(high, tile))
