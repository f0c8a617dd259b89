"""Serving table with road counts, and the reports read from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexgap.config import DEFAULT_COLOUR, STATUS_COLOURS, STATUSES
from hexgap.functions.formatting import dollars, fixed, percent
from hexgap.functions.rounding import round_ratio

_LOSS = "estimated_revenue_loss_usd"


def serving_cells(revenue: DataFrame, density: DataFrame) -> DataFrame:
    """Revenue mart plus ``road_segment_count`` (0 when a cell has no count)."""
    return revenue.join(density, "h3_cell", "left").withColumn(
        "road_segment_count", F.coalesce(F.col("road_segment_count"), F.lit(0)).cast("bigint")
    )


def road_stats_by_status(cells: DataFrame) -> DataFrame:
    """Per status: cells, exact mean road count to 1 place, minimum and maximum."""
    roads = F.col("road_segment_count")
    agg = cells.groupBy("zone_status").agg(
        F.count(F.lit(1)).alias("zone_count"),
        round_ratio(F.sum(roads), F.count(roads), 1).alias("avg_road_segments"),
        F.min(roads).alias("min_segments"),
        F.max(roads).alias("max_segments"),
    )
    return agg.orderBy(F.col("avg_road_segments").desc(), "zone_status")


def road_access_verdict(cells: DataFrame, factor: float = 0.8) -> DataFrame:
    """Mean road count of under- and oversupplied cells (0 if none) and a comparability verdict."""
    roads = F.col("road_segment_count").cast("double")
    agg = cells.agg(
        F.coalesce(F.avg(F.when(F.col("zone_status") == "UNDERSUPPLIED", roads)), F.lit(0.0)).alias("avg_under"),
        F.coalesce(F.avg(F.when(F.col("zone_status") == "OVERSUPPLIED", roads)), F.lit(0.0)).alias("avg_over"),
    )
    verdict = F.when(F.col("avg_under") >= F.lit(factor) * F.col("avg_over"), "comparable").otherwise("lower")
    return agg.select("avg_under", "avg_over", verdict.alias("verdict"))


def road_distribution(cells: DataFrame) -> DataFrame:
    """Box-plot numbers per status: linear-interpolated quartiles, 1.5 IQR whiskers, outlier count."""
    x = F.col("road_segment_count").cast("double")
    by_status = Window.partitionBy("zone_status")  # cell grain, bounded by the grid
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(by_status)
    framed = cells.select("zone_status", x.alias("x"), q.alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    lo = F.col("q")[0] - 1.5 * iqr
    hi = F.col("q")[2] + 1.5 * iqr
    agg = framed.groupBy("zone_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col("q")).alias("q"),
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"),
    )
    return agg.select(
        "zone_status",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def undersupplied_report(cells: DataFrame) -> DataFrame:
    """Undersupplied cells by loss: road count, unmet percent (1 place) and loss in millions (2 places)."""
    return (
        cells.filter(F.col("zone_status") == "UNDERSUPPLIED")
        .orderBy(F.col(_LOSS).desc(), "h3_cell")
        .select(
            "h3_cell",
            "zone_name",
            "road_segment_count",
            F.round(F.col("unmet_demand_rate").cast("decimal(20,6)") * 100, 1).cast("double").alias("unmet_pct"),
            round_ratio((F.col(_LOSS).cast("decimal(38,2)") * 100).cast("decimal(38,0)"), F.lit(100_000_000), 2).alias("loss_m"),
        )
    )


def zone_detail(cells: DataFrame, statuses: Sequence[str] = STATUSES, borough: str | None = None) -> DataFrame:
    """Formatted detail rows of the chosen statuses (and borough), by loss descending."""
    kept = cells.filter(F.col("zone_status").isin(*statuses))
    if borough is not None:
        kept = kept.filter(F.col("borough") == borough)
    return kept.orderBy(F.col(_LOSS).desc(), "h3_cell").select(
        "h3_cell",
        F.col("zone_name").alias("zone"),
        "borough",
        F.col("zone_status").alias("status"),
        F.col("total_demand_trips").alias("demand_trips"),
        F.col("total_supply_trips").alias("supply_trips"),
        fixed(F.col("supply_demand_ratio"), 2).alias("sd_ratio"),
        percent(F.col("unmet_demand_rate"), 1).alias("unmet_rate"),
        F.col("road_segment_count").alias("road_segments"),
        dollars(F.col(_LOSS)).alias("revenue_loss"),
    )


def status_colour():
    colour = F.array(*[F.lit(v) for v in DEFAULT_COLOUR])
    for status, rgba in reversed(list(STATUS_COLOURS.items())):
        colour = F.when(F.col("zone_status") == status, F.array(*[F.lit(v) for v in rgba])).otherwise(colour)
    return colour


def export_cell_features(cells: DataFrame, polygons: DataFrame) -> DataFrame:
    """One map record per cell: hexagon, names ('Unknown' if NULL), formatted metrics, fill colour."""
    zero = F.lit(0)
    joined = cells.join(polygons.select(F.col("h3_index").alias("h3_cell"), "boundary"), "h3_cell", "left")
    return joined.select(
        "h3_cell",
        "boundary",
        F.coalesce(F.col("zone_name"), F.lit("Unknown")).alias("zone"),
        F.coalesce(F.col("borough"), F.lit("Unknown")).alias("borough"),
        F.col("zone_status").alias("status"),
        dollars(F.coalesce(F.col(_LOSS), zero)).alias("revenue_loss"),
        percent(F.coalesce(F.col("unmet_demand_rate"), zero), 1).alias("unmet_rate"),
        fixed(F.coalesce(F.col("supply_demand_ratio"), zero), 2).alias("ratio"),
        F.coalesce(F.col("road_segment_count"), zero).cast("bigint").alias("road_segs"),
        status_colour().cast("array<int>").alias("fill_color"),
    )
