"""Where a hand-kept zone lookup disagrees with the zone polygons, and how many trips that touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = {"cell": "h3_res8", "name": "zone_name", "borough": "borough"}


def trips_per_zone(cleaned: DataFrame) -> DataFrame:
    """Trips that start or end in each zone; one within a zone counts once."""
    ends = cleaned.select(F.explode(F.array_distinct(F.array("PULocationID", "DOLocationID"))).alias("location_id"))
    return ends.groupBy("location_id").agg(F.count("*").alias("trips"))


def zone_lookup_audit(lookup: DataFrame, built: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per zone and ``issue``, with the two values compared and the trips touched.

    ``built`` is the lookup that the polygons give. An issue is ``missing`` (only
    ``built`` has the zone), ``unknown`` (only ``lookup`` has it), or the ``cell``, ``name`` or
    ``borough`` in which the two differ. Values are compared exactly, and NULL equals only NULL.
    """
    sides = [df.select("location_id", F.struct(*COMPARED.values()).alias(side)) for df, side in ((lookup, "kept"), (built, "polygon"))]
    both = sides[0].join(sides[1], "location_id", "full")

    def issue(name: str, column: str, applies: Column) -> Column:
        values = (F.col(f"{side}.{column}").alias(value) for side, value in (("kept", "lookup_value"), ("polygon", "polygon_value")))
        return F.when(applies, F.struct(F.lit(name).alias("issue"), *values))

    in_both = F.col("kept").isNotNull() & F.col("polygon").isNotNull()
    issues = [issue("missing", "h3_res8", F.col("kept").isNull()), issue("unknown", "h3_res8", F.col("polygon").isNull())]
    issues += [issue(n, c, in_both & ~F.col(f"kept.{c}").eqNullSafe(F.col(f"polygon.{c}"))) for n, c in COMPARED.items()]
    found = both.select("location_id", F.inline(F.array_compact(F.array(*issues))))
    return found.join(trips_per_zone(cleaned), "location_id", "left").select(
        "location_id", "issue", "lookup_value", "polygon_value", F.coalesce("trips", F.lit(0)).alias("trips")
    )
