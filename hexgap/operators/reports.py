"""Headline numbers and breakdowns of the analysed cells and of the trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexgap.config import STATUSES, GapRules
from hexgap.functions.rounding import clamp_unit, round_ratio

_LOSS = "estimated_revenue_loss_usd"


def _money(c: str = _LOSS):
    """A 2-place money column as an exact decimal, for sums."""
    return F.col(c).cast("decimal(38,2)")


def gap_kpis(cells: DataFrame) -> DataFrame:
    """One row: total loss, cell counts and shares, and the worst undersupplied cell."""
    under = F.col("zone_status") == "UNDERSUPPLIED"
    over = F.col("zone_status") == "OVERSUPPLIED"
    worst = F.min_by(
        F.struct(F.col("zone_name"), F.col(_LOSS), F.col("unmet_demand_rate")),
        F.when(under, F.struct((-F.col(_LOSS)).alias("k"), F.col("h3_cell").alias("c"))),
    )
    agg = cells.agg(
        F.coalesce(F.sum(F.when(under, _money())), F.lit(0).cast("decimal(38,2)")).alias("_total"),
        F.count(F.lit(1)).alias("cells_analyzed"),
        F.count_if(under).alias("undersupplied_cells"),
        F.count_if(over).alias("oversupplied_cells"),
        worst.alias("w"),
    )
    n = F.col("cells_analyzed")
    total = F.col("_total").cast("double")
    return agg.select(
        total.alias("total_loss_usd"),
        "cells_analyzed",
        "undersupplied_cells",
        "oversupplied_cells",
        F.when(n > 0, F.lit(100.0) * F.col("undersupplied_cells") / n).alias("undersupplied_pct"),
        F.when(n > 0, F.lit(100.0) * F.col("oversupplied_cells") / n).alias("oversupplied_pct"),
        F.col("w.zone_name").alias("worst_zone_name"),
        F.col(f"w.{_LOSS}").alias("worst_loss_usd"),
        F.when(total != 0, F.lit(100.0) * F.col(f"w.{_LOSS}") / total).alias("worst_loss_share_pct"),
        F.col("w.unmet_demand_rate").alias("worst_unmet_rate"),
    )


def status_breakdown(cells: DataFrame) -> DataFrame:
    """Exactly three rows, one per status, with count and percent; zero counts included."""
    agg = cells.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("zone_status") == s).alias(s) for s in STATUSES])
    rows = F.array(*[F.struct(F.lit(s).alias("zone_status"), F.col(s).alias("cell_count")) for s in STATUSES])
    out = agg.select(F.inline(rows), "_n")
    return out.select(
        "zone_status",
        F.initcap(F.lower(F.col("zone_status"))).alias("status_label"),
        "cell_count",
        F.when(F.col("_n") > 0, F.lit(100.0) * F.col("cell_count") / F.col("_n")).alias("pct"),
    )


def loss_by_borough(cells: DataFrame, high: float = 10_000_000, medium: float = 1_000_000) -> DataFrame:
    """Undersupplied loss per named borough, share of the largest borough and a size tier."""
    per = (
        cells.filter((F.col("zone_status") == "UNDERSUPPLIED") & F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.sum(_money()).cast("double").alias("loss_usd"))
    )
    top = F.max("loss_usd").over(Window.partitionBy())  # one row per borough
    tier = F.when(F.col("loss_usd") > high, "high").when(F.col("loss_usd") > medium, "medium").otherwise("low")
    return per.select(
        "borough",
        "loss_usd",
        F.when(top != 0, F.lit(100.0) * F.col("loss_usd") / top).alias("pct_of_max"),
        tier.alias("tier"),
    ).orderBy(F.col("loss_usd").desc(), F.col("borough"))


def loss_intensity(cells: DataFrame, scale: float = 4500.0) -> DataFrame:
    """Each undersupplied cell's loss over the largest one, and that times ``scale``."""
    under = cells.filter(F.col("zone_status") == "UNDERSUPPLIED")
    m = F.max(_LOSS).over(Window.partitionBy())  # cell grain, bounded by the grid
    intensity = F.when(m > 0, F.col(_LOSS) / m).otherwise(F.lit(0.0))
    return under.select("h3_cell", "zone_name", "borough", _LOSS, intensity.alias("intensity")).withColumn(
        "elevation", F.col("intensity") * F.lit(scale)
    )


def distinct_boroughs(cells: DataFrame) -> DataFrame:
    return cells.select("borough").filter(F.col("borough").isNotNull()).distinct().orderBy("borough")


def borough_gap_summary(cells: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Per borough (NULL its own group): cells, totals, rates of totals, undersupplied cells and loss."""
    agg = cells.groupBy("borough").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("total_demand_trips").cast("bigint").alias("total_demand_trips"),
        F.sum("total_supply_trips").cast("bigint").alias("total_supply_trips"),
        F.count_if(F.col("zone_status") == "UNDERSUPPLIED").alias("undersupplied_cells"),
        F.sum(_money()).cast("double").alias("revenue_loss_usd"),
    )
    d, s = F.col("total_demand_trips"), F.col("total_supply_trips")
    return agg.select(
        "borough",
        "cells",
        "total_demand_trips",
        "total_supply_trips",
        round_ratio(s, d, rules.rate_places).alias("supply_demand_ratio"),
        clamp_unit(d - s, d, rules.rate_places).alias("unmet_demand_rate"),
        "undersupplied_cells",
        "revenue_loss_usd",
    )


def unmapped_zone_report(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per trip end, zone ids with no lookup row and the cleaned trips carrying them.

    Both ends are counted in one pass (each trip emits a pickup and a
    drop-off zone); only one row per (end, zone) reaches the anti-join.
    """
    ids = lookup.select(F.col("location_id").cast("bigint").alias("location_id"))
    ends = cleaned.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("trip_end"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("trip_end"), F.col("DOLocationID").alias("location_id")),
            )
        )
    )
    per_zone = ends.groupBy("trip_end", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    return per_zone.join(ids, "location_id", "left_anti").select("trip_end", "location_id", "trips")


def unmapped_trip_pairs(cleaned: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent zone pairs among cleaned trips with an end missing from the lookup."""
    pairs = cleaned.groupBy(
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id")
    ).agg(F.count(F.lit(1)).alias("trips"))
    ids = lookup.select(F.col("location_id").cast("bigint").alias("_id"), F.lit(True).alias("_known"))
    pu = ids.select(F.col("_id").alias("_pu"), F.col("_known").alias("_pu_known"))
    do = ids.select(F.col("_id").alias("_do"), F.col("_known").alias("_do_known"))
    flagged = pairs.join(pu, pairs["pu_location_id"] == pu["_pu"], "left").join(do, pairs["do_location_id"] == do["_do"], "left")
    return (
        flagged.filter(F.col("_pu_known").isNull() | F.col("_do_known").isNull())
        .select("pu_location_id", "do_location_id", "trips")
        .orderBy(F.col("trips").desc(), "pu_location_id", "do_location_id")
        .limit(k)
    )


def lookup_cardinality(lookup: DataFrame) -> DataFrame:
    """Rows, distinct zone ids, distinct cells and cells shared by two or more zones."""
    zones_in_cell = F.size(F.collect_set("location_id").over(Window.partitionBy("h3_res8")))
    flagged = lookup.withColumn("_zones", zones_in_cell)
    return flagged.agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.count_distinct("location_id").alias("distinct_location_ids"),
        F.count_distinct("h3_res8").alias("distinct_cells"),
        F.count_distinct(F.when((F.col("_zones") >= 2) & F.col("h3_res8").isNotNull(), F.col("h3_res8"))).alias("shared_cells"),
    )


def late_arrival_matrix(trips: DataFrame) -> DataFrame:
    """Trips by landing month against pickup month, with an on-time, late, future or unknown status."""
    pick = F.col("tpep_pickup_datetime")
    counts = trips.groupBy(
        "year", "month", F.year(pick).alias("pickup_year"), F.month(pick).alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    landed = F.col("year") * 12 + F.col("month")
    picked = F.col("pickup_year") * 12 + F.col("pickup_month")
    status = (
        F.when(F.col("pickup_year").isNull(), "unknown")
        .when(picked == landed, "on_time")
        .when(picked < landed, "late")
        .otherwise("future")
    )
    return counts.select(
        "year", "month", F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"), "trips", status.alias("status")
    )
