"""Data-quality checks. Row checks return offending rows; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexgap.config import STATUSES, GapRules, LandingGates


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key repeats, with the key's row count, sorted by key."""
    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return counted.filter(F.col("_n") > 1).drop("_n").orderBy(*key)


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct row value that occurs at least twice, with its number of occurrences.

    NULL equals NULL and floating values compare by value, as in grouping.
    Rows are first counted by a 64-bit hash; only those whose hash repeats are
    shuffled and compared in full.
    """
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return df.join(repeated, row_hash == repeated["_hash"], "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column (NaN is not NULL), with the row count, in one pass."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    return wide.select(F.inline(pairs), "total_rows")


def failing_rows(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """One row per named predicate with the number of rows for which it holds."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"t{i}") for i, cond in enumerate(tests.values())])
    pairs = F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(f"t{i}").alias("failing_rows")) for i, n in enumerate(tests)])
    return wide.select(F.inline(pairs))


def staged_trip_tests() -> dict[str, Column]:
    """Not-null and accepted-value tests of the staged trips."""
    dow = F.col("day_of_week")
    return {
        "stg_pickup_cell_not_null": F.col("h3_pickup_res8").isNull(),
        "stg_dropoff_cell_not_null": F.col("h3_dropoff_res8").isNull(),
        "stg_weekday_not_null": dow.isNull(),
        "stg_weekday_accepted": dow.isNotNull() & ~dow.isin(*range(7)),
        "stg_hour_not_null": F.col("hour_of_day").isNull(),
    }


def gap_cell_tests() -> dict[str, Column]:
    """Not-null, accepted-value and range tests of the gap mart."""
    unmet, ratio, status = F.col("unmet_demand_rate"), F.col("supply_demand_ratio"), F.col("zone_status")
    return {
        "gap_unmet_rate_not_null": unmet.isNull(),
        "gap_ratio_not_null": ratio.isNull(),
        "gap_status_accepted": status.isNotNull() & ~status.isin(*STATUSES),
        "gap_ratio_non_negative": ratio < 0,
        "gap_unmet_rate_range": (unmet < 0) | (unmet > 1),
    }


def mart_data_tests(staged: DataFrame, cells: DataFrame) -> DataFrame:
    """The ten data tests: five on staged trips, five on the gap mart (two passes)."""
    return failing_rows(staged, staged_trip_tests()).unionByName(failing_rows(cells, gap_cell_tests()))


def mart_data_tests_one_pass(staged: DataFrame, rules: GapRules = GapRules()) -> DataFrame:
    """The ten data tests with one pass over the staged trips.

    The staging checks ride along the bucket aggregation as flag counts on
    pickup events (one per trip); the bucket table, bounded by cells x 168,
    is materialised once and yields both the staging counts and the gap mart.
    """
    from hexgap.operators.gap import bucket_totals, flag_counts, gap_cells, gap_from_totals
    from hexgap.sources.storage import materialize

    tests = staged_trip_tests()
    totals = materialize(bucket_totals(staged, tests))
    return flag_counts(totals, list(tests)).unionByName(failing_rows(gap_cells(gap_from_totals(totals), rules), gap_cell_tests()))


def check_row_count(df: DataFrame, low: int, high: int) -> DataFrame:
    """One row with the count when it lies outside [low, high]; empty when it passes."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).filter(~F.col("row_count").between(low, high))


def audit_landed_files(files: DataFrame, gates: LandingGates = LandingGates()) -> DataFrame:
    """One row per (file version, failed ingest gate); lengths exactly at a floor pass."""
    path, length = F.col("path"), F.col("length")
    trip_file = path.endswith(".parquet") & path.contains("/yellow_trips/")
    zone_file = path.endswith(".geojson")
    marker = F.contains(F.substring(F.col("head"), 1, gates.head_bytes), F.lit(bytearray(gates.zone_marker)))
    checks = F.array(
        F.when(trip_file & (length < gates.min_trip_file_bytes), F.lit("trip_file_too_small")),
        F.when(zone_file & (length < gates.min_zone_file_bytes), F.lit("zone_file_too_small")),
        F.when(zone_file & ~F.coalesce(marker, F.lit(False)), F.lit("zone_file_not_feature_collection")),
    )
    return files.select("path", "modification_time", "length", F.explode(F.array_compact(checks)).alias("issue"))
