"""The plan for moving taxis equals serving all pairs one after the other."""

import math
import random

import pytest

from hexgap.config import GapRules
from hexgap.operators.rebalancing import rebalancing_plan
from hexgap.plans.gap import gap_cells
from hexgap.plans.geometry import fleet_rebalancing_plan

CELLS = "h3_cell string, zone_status string, total_demand_trips bigint, total_supply_trips bigint"
CENTRES = "h3_index string, h3_centroid_lng double, h3_centroid_lat double"


def serially(cells, centres):
    """The same by one loop over all pairs in order."""
    places = {i: (math.radians(x), math.radians(y)) for i, x, y in centres}

    def metres(a, b):
        (x, y), (u, v) = places[a], places[b]
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return math.floor(2 * 6_371_008.8 * math.asin(math.sqrt(h)) + 0.5)

    idle = {c: s - d for c, status, d, s in cells if status == "OVERSUPPLIED" and s > d}
    lacking = {c: d - s for c, status, d, s in cells if status == "UNDERSUPPLIED" and s < d}
    rows = []
    for m, to, giver in sorted((metres(g, t), t, g) for g in idle for t in lacking if g in places and t in places):
        trips = min(idle[giver], lacking[to])
        if trips:
            rows.append((giver, to, m, trips))
            idle[giver] -= trips
            lacking[to] -= trips
    return sorted(rows + [(None, t, None, n) for t, n in lacking.items() if n], key=str)


def planned(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize(("seed", "gives", "size"), [(1, 3, 40), (2, 1, 60), (3, 9, 30)])
def test_equal_to_serving_pairs_in_order(spark, seed, gives, size):
    draw = random.Random(seed)
    # Centres on a lattice, so that many distances are equal.
    centres = [(f"c{i:02}", -74 + 0.01 * draw.randrange(12), 40.7 + 0.01 * draw.randrange(8)) for i in range(size)]
    cells = [(c, draw.choice(["OVERSUPPLIED", "UNDERSUPPLIED", "BALANCED"]), 100, 100) for c, *_ in centres]
    cells = [(c, status, d, s + {"OVERSUPPLIED": gives, "UNDERSUPPLIED": -4}.get(status, 0) * draw.randint(1, 9)) for c, status, d, s in cells]
    cells += [("far", "OVERSUPPLIED", 0, 5), ("nowhere", "UNDERSUPPLIED", 9, 2), ("lost", "OVERSUPPLIED", 1, 90)]
    centres.append(("far", -70.0, 42.0))
    found = rebalancing_plan(spark.createDataFrame(cells, CELLS), spark.createDataFrame(centres, CENTRES))
    assert planned(found) == serially(cells, centres)


def test_no_cells(spark):
    assert rebalancing_plan(spark.createDataFrame([], CELLS), spark.createDataFrame([], CENTRES)).count() == 0


def test_job_on_trips(spark, sf001):
    rules = GapRules(min_demand=20)
    cells = [tuple(r) for r in gap_cells(spark, sf001, rules).select("h3_cell", "zone_status", "total_demand_trips", "total_supply_trips").collect()]
    centres = [tuple(r) for r in spark.read.parquet(f"{sf001}/hex_cells.parquet").select("h3_index", "h3_centroid_lng", "h3_centroid_lat").collect()]
    found = planned(fleet_rebalancing_plan(spark, sf001, rules))
    assert len(found) > 20 and found == serially(cells, centres)
