"""Demand, supply and their gap per cell and weekly bucket, and the cell marts.

Demand is pickups per cell; supply is drop-offs per cell, bucketed by the
trip's pickup weekday and hour. Rates are ratios of totals, never averages of
ratios, and every published rate is rounded exactly (see
``hexgap.functions.rounding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexgap.config import GapRules
from hexgap.functions.rounding import clamp_unit, exact, exact_mean, mean_of_ratios, round_ratio
from hexgap.sources.storage import bounded_broadcast

BUCKET = ("h3_cell", "day_of_week", "hour_of_day")


def demand_by_bucket(trips: DataFrame) -> DataFrame:
    """Pickups per cell, weekday and hour, with mean fare and distance to 2 places."""
    agg = trips.groupBy(F.col("h3_pickup_res8").alias("h3_cell"), "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("demand_trips"),
        F.sum(exact(F.col("fare_amount"))).alias("_fare"),
        F.sum(exact(F.col("trip_distance"))).alias("_dist"),
        F.count("fare_amount").alias("_n_fare"),
        F.count("trip_distance").alias("_n_dist"),
    )
    return agg.select(
        *BUCKET,
        "demand_trips",
        exact_mean(F.col("_fare"), F.col("_n_fare"), 2).alias("avg_fare"),
        exact_mean(F.col("_dist"), F.col("_n_dist"), 2).alias("avg_distance"),
    )


def supply_by_bucket(trips: DataFrame) -> DataFrame:
    """Drop-offs per drop-off cell and the trip's pickup weekday and hour."""
    return trips.groupBy(F.col("h3_dropoff_res8").alias("h3_cell"), "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("supply_trips")
    )


def gap_metrics(d: Column, s: Column) -> list[Column]:
    """Gap, ratio and clamped unmet rate of one bucket; both rates NULL when d = 0."""
    ratio = F.when(d > 0, s.cast("double") / d.cast("double"))
    unmet = F.when(d > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (d - s).cast("double") / d.cast("double"))))
    return [
        (s - d).cast("bigint").alias("supply_demand_gap"),
        ratio.alias("bucket_supply_demand_ratio"),
        unmet.alias("bucket_unmet_demand_rate"),
    ]


def bucket_gap(trips: DataFrame) -> DataFrame:
    """Demand and supply aligned per cell and bucket, in one aggregation.

    Each trip emits a demand event at its pickup cell and a supply event at
    its drop-off cell; one grouped sum counts both sides. This equals the
    full outer join of the two bucket tables (keys are never NULL), with a
    single shuffle of partial counts instead of two aggregations and a join.
    """
    events = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("h3_pickup_res8").alias("h3_cell"), F.lit(1).alias("d"), F.lit(0).alias("s")),
                F.struct(F.col("h3_dropoff_res8").alias("h3_cell"), F.lit(0).alias("d"), F.lit(1).alias("s")),
            )
        ).alias("e"),
        "day_of_week",
        "hour_of_day",
    ).select(F.col("e.h3_cell").alias("h3_cell"), "day_of_week", "hour_of_day", F.col("e.d").alias("d"), F.col("e.s").alias("s"))
    counts = events.groupBy(*BUCKET).agg(F.sum("d").cast("bigint").alias("demand_trips"), F.sum("s").cast("bigint").alias("supply_trips"))
    return counts.select(*BUCKET, "demand_trips", "supply_trips", *gap_metrics(F.col("demand_trips"), F.col("supply_trips")))


def align_demand_supply(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Full outer join of separately built bucket tables; a missing side counts 0."""
    joined = demand.select(*BUCKET, "demand_trips").join(supply.select(*BUCKET, "supply_trips"), list(BUCKET), "full")
    d = F.coalesce(F.col("demand_trips"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("supply_trips"), F.lit(0)).cast("bigint")
    return joined.select(*BUCKET, d.alias("demand_trips"), s.alias("supply_trips"), *gap_metrics(d, s))


def cell_totals(gap: DataFrame) -> DataFrame:
    """Per cell: demand and supply sums, active buckets and undersupplied buckets (s < d)."""
    return gap.groupBy("h3_cell").agg(
        F.sum("demand_trips").cast("bigint").alias("total_demand_trips"),
        F.sum("supply_trips").cast("bigint").alias("total_supply_trips"),
        F.count(F.lit(1)).alias("active_time_buckets"),
        F.count_if(F.col("supply_trips") < F.col("demand_trips")).alias("undersupplied_buckets"),
    )


def status_of(ratio: Column, rules: GapRules = GapRules()) -> Column:
    """Three-way status of an already-rounded supply-to-demand ratio."""
    return (
        F.when(ratio < rules.low_ratio, F.lit("UNDERSUPPLIED"))
        .when(ratio > rules.high_ratio, F.lit("OVERSUPPLIED"))
        .otherwise(F.lit("BALANCED"))
    )


def rate_columns(d: Column, s: Column, places: int) -> tuple[Column, Column, Column]:
    """Ratio S/D, unmet (D-S)/D clamped to [0,1], oversupply max(0,(S-D)/D), exactly rounded."""
    ratio = round_ratio(s, d, places)
    unmet = clamp_unit(d - s, d, places)
    over = F.when(d > 0, F.when(s > d, round_ratio(s - d, d, places)).otherwise(F.lit(0.0)))
    return ratio, unmet, over


def significant_cells(totals: DataFrame, min_demand: int) -> DataFrame:
    """Cells whose total demand is at least ``min_demand``, whatever their supply."""
    return totals.filter(F.col("total_demand_trips") >= min_demand)


def rank_cells(scored: DataFrame) -> DataFrame:
    """``gap_rank``: by rounded unmet rate, then demand, both descending; ties share a rank.

    A window over all kept cells, whose number is bounded by the grid.
    """
    order = Window.orderBy(F.col("unmet_demand_rate").desc(), F.col("total_demand_trips").desc())
    return scored.withColumn("gap_rank", F.rank().over(order).cast("int"))


def gap_cells(gap: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Busy cells scored, classified and ranked.

    Cells with at least ``min_demand`` pickups are kept. Status and rank use
    the rates already rounded to ``rate_places``.
    """
    totals = significant_cells(cell_totals(gap), rules.min_demand)
    d, s = F.col("total_demand_trips"), F.col("total_supply_trips")
    ratio, unmet, over = rate_columns(d, s, rules.rate_places)
    scored = totals.select(
        "h3_cell",
        "total_demand_trips",
        "total_supply_trips",
        ratio.alias("supply_demand_ratio"),
        unmet.alias("unmet_demand_rate"),
        over.alias("oversupply_ratio"),
        round_ratio(F.col("undersupplied_buckets"), F.col("active_time_buckets"), rules.rate_places).alias("undersupply_frequency"),
        "active_time_buckets",
        "undersupplied_buckets",
    ).withColumn("zone_status", status_of(F.col("supply_demand_ratio"), rules))
    return rank_cells(scored)


def primary_zone(lookup: DataFrame) -> DataFrame:
    """One zone per cell: name and borough of the smallest ``location_id``."""
    first = F.min_by(F.struct("zone_name", "borough"), F.col("location_id"))
    return lookup.groupBy(F.col("h3_res8").alias("h3_cell")).agg(first.alias("z")).select(
        "h3_cell", F.col("z.zone_name").alias("zone_name"), F.col("z.borough").alias("borough")
    )


def gap_cells_named(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    """Label each cell with its primary zone's name and borough; unmatched cells keep NULLs."""
    names = bounded_broadcast(primary_zone(lookup))
    return cells.join(names, "h3_cell", "left").select(
        "h3_cell",
        "zone_name",
        "borough",
        "total_demand_trips",
        "total_supply_trips",
        "supply_demand_ratio",
        "unmet_demand_rate",
        "oversupply_ratio",
        "zone_status",
        "undersupply_frequency",
        "active_time_buckets",
        "gap_rank",
    )


def revenue_loss_cells(named: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Price unmet demand of undersupplied cells at a flat fare.

    loss = D * u * fare and unmet trips = D * u, with ``u`` the rounded
    unmet rate, computed in decimals and rounded half away from zero. Other
    statuses get 0. The grand total repeats on every row (a window over the
    analysed cells, bounded by the grid).
    """
    under = F.col("zone_status") == "UNDERSUPPLIED"
    du = F.col("total_demand_trips").cast("decimal(20,0)") * F.col("unmet_demand_rate").cast("decimal(12,6)")
    loss_dec = F.when(under, F.round(du * F.lit(rules.fare_usd).cast("decimal(10,2)"), 2)).otherwise(F.lit(0).cast("decimal(38,2)"))
    trips = F.when(under, F.round(du, 0).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    out = named.select(
        "h3_cell",
        "zone_name",
        "borough",
        "total_demand_trips",
        "total_supply_trips",
        "supply_demand_ratio",
        "unmet_demand_rate",
        "oversupply_ratio",
        "zone_status",
        "gap_rank",
        loss_dec.cast("decimal(38,2)").alias("_loss"),
        trips.alias("estimated_unmet_trips"),
    )
    return with_total_loss(out)


def with_total_loss(priced: DataFrame) -> DataFrame:
    """Repeat the grand total of the decimal ``_loss`` on every row (a window at cell grain)."""
    total = F.sum("_loss").over(Window.partitionBy())
    return priced.select(
        *[c for c in priced.columns if c not in ("_loss", "estimated_unmet_trips")],
        F.col("_loss").cast("double").alias("estimated_revenue_loss_usd"),
        "estimated_unmet_trips",
        total.cast("double").alias("total_revenue_loss_usd"),
    )


def temporal_patterns(gap: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Weekly profile over buckets with demand: totals, mean and median bucket ratio, undersupplied share.

    ``gap`` has one row per cell and bucket, so each weekday-hour group holds
    at most one row per grid cell. The median is approximate; the mean is exact
    before its rounding.
    """
    with_demand = gap.filter(F.col("demand_trips") > 0)
    agg = with_demand.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("demand_trips").cast("bigint").alias("total_demand_trips"),
        F.sum("supply_trips").cast("bigint").alias("total_supply_trips"),
        F.percentile_approx("bucket_supply_demand_ratio", 0.5, 10_000).alias("median_supply_demand_ratio"),
        F.count_if(F.col("supply_trips") < F.col("demand_trips")).alias("undersupplied_cell_count"),
        F.count(F.lit(1)).alias("active_cell_count"),
        mean_of_ratios(F.col("supply_trips"), F.col("demand_trips"), rules.rate_places).alias("avg_supply_demand_ratio"),
    )
    return agg.select(
        "day_of_week",
        "hour_of_day",
        "total_demand_trips",
        "total_supply_trips",
        "avg_supply_demand_ratio",
        F.col("median_supply_demand_ratio").cast("double").alias("median_supply_demand_ratio"),
        "undersupplied_cell_count",
        "active_cell_count",
        round_ratio(F.col("undersupplied_cell_count"), F.col("active_cell_count"), rules.rate_places).alias("undersupply_cell_rate"),
    )


def lost_revenue_windows(gap: DataFrame, named: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Unbroken stretches of the week in which a cell of ``named`` runs short of taxis, with the revenue lost.

    An hour is short when there is demand and less than ``low_ratio`` of it is met.
    The week is a circle: a stretch may run from Sunday night into Monday. One that never
    ends starts on Monday at 0. A cell has at most 168 hours, so windows over a cell stay small.
    """
    short = F.col("supply_trips") < F.col("demand_trips") * F.lit(str(rules.low_ratio)).cast("decimal(10,6)")
    hours = gap.where((F.col("demand_trips") > 0) & short).withColumn("at", 24 * F.col("day_of_week") + F.col("hour_of_day"))
    cell = Window.partitionBy("h3_cell")
    before = F.coalesce(F.lag("at").over(cell.orderBy("at")), F.max("at").over(cell) - 168)
    starts = hours.withColumn("starts", F.when(F.col("at") - before != 1, F.col("at")))
    # Hours before the first start go on from the end of the week.
    number = F.count("starts").over(cell.orderBy("at"))
    numbered = starts.withColumn("number", F.when(number == 0, F.count("starts").over(cell)).otherwise(number))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("demand_trips", "supply_trips")]
    found = numbered.groupBy("h3_cell", "number").agg(F.coalesce(F.max("starts"), F.lit(0)).alias("start"), F.count("*").cast("int").alias("hours"), *sums)
    unmet = F.col("demand_trips") - F.col("supply_trips")
    return found.join(named.select("h3_cell", "zone_name", "borough"), "h3_cell").select(
        "h3_cell",
        F.floor(F.col("start") / 24).cast("int").alias("start_day"),
        (F.col("start") % 24).cast("int").alias("start_hour"),
        "hours",
        "zone_name",
        "borough",
        "demand_trips",
        "supply_trips",
        unmet.alias("unmet_trips"),
        (unmet * F.lit(rules.fare_usd).cast("decimal(10,2)")).cast("double").alias("estimated_revenue_loss_usd"),
    )


def parent_cell_rollup(gap: DataFrame, parent, rules: GapRules = GapRules()) -> DataFrame:
    """Bucket gap rolled up to parent cells, with no volume floor; rates from totals.

    Buckets are summed per cell first, then cells per parent, so child cells
    are counted without a distinct aggregate. ``parent`` maps ``h3_cell`` to
    the parent id.
    """
    per_cell = gap.groupBy("h3_cell").agg(
        F.sum("demand_trips").alias("d"), F.sum("supply_trips").alias("s")
    )
    agg = per_cell.groupBy(parent.alias("parent_cell")).agg(
        F.count(F.lit(1)).alias("child_cells"),
        F.sum("d").cast("bigint").alias("total_demand_trips"),
        F.sum("s").cast("bigint").alias("total_supply_trips"),
    )
    d, s = F.col("total_demand_trips"), F.col("total_supply_trips")
    return agg.select(
        "parent_cell",
        "child_cells",
        "total_demand_trips",
        "total_supply_trips",
        round_ratio(s, d, rules.rate_places).alias("supply_demand_ratio"),
        clamp_unit(d - s, d, rules.rate_places).alias("unmet_demand_rate"),
    )


def top_pickup_cells(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cells with most pickups; ties go to the smaller cell id."""
    return (
        trips.groupBy(F.col("h3_pickup_res8").alias("h3_cell"))
        .agg(F.count(F.lit(1)).alias("pickups"))
        .orderBy(F.col("pickups").desc(), F.col("h3_cell").asc())
        .limit(k)
    )


def top_cell_gap(gap: DataFrame, k: int = 5) -> DataFrame:
    """Every gap bucket of the ``k`` busiest pickup cells, ordered by cell, weekday, hour.

    A cell's pickups are the sum of its buckets' demand (every enriched trip
    is one demand event at its pickup cell), so the ranking reads only the
    bucket table; ties go to the smaller cell id.
    """
    busiest = (
        gap.groupBy("h3_cell")
        .agg(F.sum("demand_trips").alias("pickups"))
        .filter(F.col("pickups") > 0)
        .orderBy(F.col("pickups").desc(), F.col("h3_cell").asc())
        .limit(k)
        .select("h3_cell")
    )
    return gap.join(F.broadcast(busiest), "h3_cell", "left_semi").orderBy(*BUCKET)  # at most k rows broadcast


def frequency_table(trips: DataFrame, column: str, name: str = "trips") -> DataFrame:
    """Rows per value of ``column``, in key order."""
    return trips.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(column)


def bucket_totals(trips: DataFrame, flags: dict[str, Column] | None = None) -> DataFrame:
    """Per cell and bucket, everything the demand, supply and gap tables need, in one pass.

    Each trip emits a pickup event (carrying its fare and distance) and a
    drop-off event; one aggregation sums both sides. The result is bounded by
    cells x 168 buckets whatever the number of trips. Optional ``flags``
    (name -> row predicate) are counted on pickup events, one per trip, as
    columns ``_flag_<i>`` in the order given.
    """
    flags = flags or {}
    fare, dist = exact(F.col("fare_amount")), exact(F.col("trip_distance"))
    pick = F.struct(
        F.col("h3_pickup_res8").alias("h3_cell"), F.lit(1).alias("d"), F.lit(0).alias("s"),
        fare.alias("fare"), dist.alias("dist"),
        F.col("fare_amount").isNotNull().cast("int").alias("nf"), F.col("trip_distance").isNotNull().cast("int").alias("nd"),
        *[F.coalesce(cond, F.lit(False)).cast("int").alias(f"_flag_{i}") for i, cond in enumerate(flags.values())],
    )
    drop = F.struct(
        F.col("h3_dropoff_res8").alias("h3_cell"), F.lit(0).alias("d"), F.lit(1).alias("s"),
        exact(F.lit(None)).alias("fare"), exact(F.lit(None)).alias("dist"),
        F.lit(0).alias("nf"), F.lit(0).alias("nd"),
        *[F.lit(0).alias(f"_flag_{i}") for i in range(len(flags))],
    )
    events = trips.select(F.inline(F.array(pick, drop)), "day_of_week", "hour_of_day")
    return events.groupBy(*BUCKET).agg(
        F.sum("d").cast("bigint").alias("demand_trips"),
        F.sum("s").cast("bigint").alias("supply_trips"),
        F.sum("fare").alias("_fare"),
        F.sum("dist").alias("_dist"),
        F.sum("nf").alias("_n_fare"),
        F.sum("nd").alias("_n_dist"),
        *[F.sum(f"_flag_{i}").alias(f"_flag_{i}") for i in range(len(flags))],
    )


def flag_counts(totals: DataFrame, names: list[str]) -> DataFrame:
    """One row per flag of ``bucket_totals`` with its total count (``test_name``, ``failing_rows``)."""
    sums = totals.agg(*[F.coalesce(F.sum(f"_flag_{i}"), F.lit(0)).cast("bigint").alias(f"_flag_{i}") for i in range(len(names))])
    pairs = F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(f"_flag_{i}").alias("failing_rows")) for i, n in enumerate(names)])
    return sums.select(F.inline(pairs))


def gap_from_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("h3_cell").isNotNull()).select(
        *BUCKET, "demand_trips", "supply_trips", *gap_metrics(F.col("demand_trips"), F.col("supply_trips"))
    )


def demand_from_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("demand_trips") > 0).select(
        *BUCKET,
        "demand_trips",
        exact_mean(F.col("_fare"), F.col("_n_fare"), 2).alias("avg_fare"),
        exact_mean(F.col("_dist"), F.col("_n_dist"), 2).alias("avg_distance"),
    )


def supply_from_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("supply_trips") > 0).select(*BUCKET, "supply_trips")




def monthly_cell_gap(trips: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """Demand, supply and rates of totals per cell and pickup month, to see whether gaps persist.

    Both sides use the trip's pickup month (as the weekly buckets use its
    pickup weekday and hour). One aggregation counts pickup and drop-off
    events; rates are exact, rounded to ``rate_places``, NULL without demand.
    """
    month = F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month").alias("pickup_month")
    pick = F.struct(F.col("h3_pickup_res8").alias("h3_cell"), F.lit(1).alias("d"), F.lit(0).alias("s"))
    drop = F.struct(F.col("h3_dropoff_res8").alias("h3_cell"), F.lit(0).alias("d"), F.lit(1).alias("s"))
    events = trips.select(F.inline(F.array(pick, drop)), month)
    agg = events.groupBy("h3_cell", "pickup_month").agg(
        F.sum("d").cast("bigint").alias("demand_trips"), F.sum("s").cast("bigint").alias("supply_trips")
    )
    d, s = F.col("demand_trips"), F.col("supply_trips")
    return agg.select(
        "h3_cell",
        "pickup_month",
        "demand_trips",
        "supply_trips",
        round_ratio(s, d, rules.rate_places).alias("supply_demand_ratio"),
        clamp_unit(d - s, d, rules.rate_places).alias("unmet_demand_rate"),
    )
