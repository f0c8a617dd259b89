"""Trip cleaning, cell attachment and weekly buckets."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgap.config import CleaningRules



def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a wall-clock timestamp, truncated to whole seconds."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def trip_checks(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """What a plausible trip must satisfy, by name. Bounds are inclusive; NULL and NaN fail.

    - ``time``: both times present, drop-off strictly after pickup, and at most
      ``max_duration_s`` later counting whole seconds;
    - ``zone``: both zones present and not an unknown zone;
    - ``passengers``: the integer part of the count within bounds;
    - ``distance``, ``fare`` and ``total`` within bounds.
    """
    pick, drop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    pc = F.col("passenger_count")
    duration = whole_seconds(drop) - whole_seconds(pick)
    return {
        "time": pick.isNotNull() & drop.isNotNull() & (drop > pick) & (duration <= rules.max_duration_s),
        "zone": pu.isNotNull() & do.isNotNull() & ~pu.isin(*rules.excluded_zones) & ~do.isin(*rules.excluded_zones),
        # integer part within [min, max]  <=>  min <= x < max + 1 ; NaN compares greater
        "passengers": (pc >= rules.min_passengers) & (pc < rules.max_passengers + 1),
        "distance": F.col("trip_distance").between(rules.min_distance, rules.max_distance),
        "fare": F.col("fare_amount").between(rules.min_amount, rules.max_amount),
        "total": F.col("total_amount").between(rules.min_amount, rules.max_amount),
    }


def plausible_trip(rules: CleaningRules = CleaningRules()) -> Column:
    """Predicate of a trip that passes all ``trip_checks``."""
    return reduce(and_, trip_checks(rules).values())


def rejected_trips(trips: DataFrame, lookup: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The rows that ``enrich_trips`` drops, unchanged, with ``reasons``: the checks that each fails, in order.

    ``cell`` stands last: a zone that is known but has no cell in ``lookup``.
    """
    known = [F.col(zone).isNotNull() & ~F.col(zone).isin(*rules.excluded_zones) & F.col(cell).isNull() for zone, cell in (("PULocationID", "h3_pickup_res8"), ("DOLocationID", "h3_dropoff_res8"))]
    failed = {name: ~F.coalesce(passed, F.lit(False)) for name, passed in trip_checks(rules).items()} | {"cell": known[0] | known[1]}
    reasons = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in failed.items())))
    return attach_cells(trips, lookup).select(*trips.columns, reasons.alias("reasons")).where(F.size("reasons") > 0)


def clean_trips(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Keep plausible trips; rows are unchanged and repeats stay.

    The predicate is a plain conjunction (a NULL result drops the row), so
    the optimizer splits it and pushes the bounds into the Parquet scan.
    """
    return trips.filter(plausible_trip(rules))


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Zone id (bigint) and cell of a zone-to-cell lookup with ``location_id`` and ``h3_res8``."""
    return lookup.select(F.col("location_id").cast("bigint").alias("location_id"), F.col("h3_res8"))


def attach_cells(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join the lookup twice to add ``h3_pickup_res8`` and ``h3_dropoff_res8``.

    ``lookup`` must be unique on ``location_id`` (otherwise trips multiply);
    pass it already marked for broadcast when its size is checked.
    """
    pu = lookup.select(F.col("location_id").alias("_pu_zone"), F.col("h3_res8").alias("h3_pickup_res8"))
    do = lookup.select(F.col("location_id").alias("_do_zone"), F.col("h3_res8").alias("h3_dropoff_res8"))
    return (
        trips.join(pu, trips["PULocationID"] == pu["_pu_zone"], "left")
        .join(do, trips["DOLocationID"] == do["_do_zone"], "left")
        .drop("_pu_zone", "_do_zone")
    )


def drop_unmapped_trips(trips: DataFrame) -> DataFrame:
    """Drop trips whose pickup or drop-off has no cell."""
    return trips.filter(F.col("h3_pickup_res8").isNotNull() & F.col("h3_dropoff_res8").isNotNull())


def add_week_buckets(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """``day_of_week`` (Monday 0 .. Sunday 6) and ``hour_of_day`` of the pickup time."""
    return trips.withColumn("day_of_week", F.weekday(ts).cast("int")).withColumn("hour_of_day", F.hour(ts).cast("int"))


def enrich_trips(normalized: DataFrame, lookup: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean, attach both cells, drop unmapped trips and add the weekly bucket."""
    enriched = add_week_buckets(drop_unmapped_trips(attach_cells(clean_trips(normalized, rules), lookup)))
    return enriched.drop("year", "month") if "year" in enriched.columns else enriched


def stage_trips(enriched: DataFrame) -> DataFrame:
    """Staging view of enriched trips: twelve columns, both cells required."""
    return enriched.filter(F.col("h3_pickup_res8").isNotNull() & F.col("h3_dropoff_res8").isNotNull()).select(
        "h3_pickup_res8",
        "h3_dropoff_res8",
        "day_of_week",
        "hour_of_day",
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )
