"""The enriched table is replaced as a whole or by month, for every session, and survives failed writes."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hexgap.plans.build import run_trip_enrichment
from hexgap.plans.trips import enriched_trips, zone_lookup
from hexgap.operators.trips import enrich_trips
from hexgap.sources.enriched_table import ENRICHED_COLUMNS, read_enriched, replace_rows
from hexgap.sources.lake import land_months
from hexgap.sources.storage import read_table
from hexgap.sources.trips import normalize_trips, union_trip_schemas
from hexgap.streaming.republished import run_month_refresh

OTHER_SESSION = """
import sys
from pyspark.sql import SparkSession
from hexgap.sources.enriched_table import read_enriched
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", read_enriched(spark, sys.argv[1]).count())
"""


def same(a, b):
    a, b = a.select(*ENRICHED_COLUMNS), b.select(*ENRICHED_COLUMNS)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def stored(spark, folder, landed):
    return enriched_trips(spark, folder).withColumn("landed_month", F.lit(landed))


def test_another_session_reads_the_newest_rows(spark, sf0001, scratch):
    table = f"{scratch}/table"
    run_trip_enrichment(spark, sf0001, table)
    replace_rows(stored(spark, sf0001, 202301).limit(70), table)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", OTHER_SESSION, table], capture_output=True, text=True, timeout=120, cwd=root, check=True)
    assert "rows 70" in done.stdout


def test_failed_writes_and_old_releases(spark, sf0001, scratch):
    table, rows = f"{scratch}/table", stored(spark, sf0001, 202301)
    with pytest.raises(FileNotFoundError):
        read_enriched(spark, table)
    for n in (10, 20, 30):
        replace_rows(rows.limit(n), table)
    assert len([f for f in os.listdir(table) if f.startswith("release=")]) == 2  # the newest and the one before
    broken = rows.withColumn("VendorID", F.raise_error(F.lit("made-up failure")).cast("bigint"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_rows(broken, table)
    assert read_enriched(spark, table).count() == 30
    replace_rows(rows.limit(0), table)
    assert read_enriched(spark, table).count() == 0


def test_months_are_replaced_alone(spark, sf0001, scratch):
    table = f"{scratch}/table"
    first = stored(spark, sf0001, 202301).limit(50).union(stored(spark, sf0001, 202302).limit(60))
    replace_rows(first, table)
    replace_rows(stored(spark, sf0001, 202302).limit(5), table, months=[202302])
    assert read_enriched(spark, table).count() == 55
    replace_rows(stored(spark, sf0001, 202303).limit(0), table, months=[202301])
    assert read_enriched(spark, table).count() == 5


def test_stream_follows_new_releases_of_a_month(spark, sf0001, scratch):
    lake, table, lookup = f"{scratch}/lake", f"{scratch}/table", zone_lookup(spark, sf0001)
    late, early = (read_table(spark, sf0001, t) for t in ("yellow_trips", "yellow_trips_jan"))

    def refresh():
        run_month_refresh(spark, lake, lookup, table, f"{scratch}/checkpoint", max_files_per_trigger=3)

    def expected(*parts):
        return enrich_trips(union_trip_schemas(normalize_trips(p) for p in parts), lookup)

    land_months(late.where("month < 4"), lake)
    refresh()
    land_months(late.where("month = 4"), lake)
    land_months(early, lake)
    land_months(late.where("month = 3 AND payment_type = 1").withColumn("tip_amount", F.lit(0.0)), lake)
    land_months(late.where("month = 3 AND payment_type = 2"), lake)  # a release that no run ever saw lies between
    for _ in range(2):
        refresh()
        assert same(read_enriched(spark, table), expected(early, late.where("month IN (2, 4) OR month = 3 AND payment_type = 2")))
    land_months(late.where("month = 4"), lake)
    refresh()
    assert read_enriched(spark, table).count() == expected(early, late.where("month IN (2, 4) OR month = 3 AND payment_type = 2")).count()
