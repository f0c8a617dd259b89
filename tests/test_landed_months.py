"""Enrichment straight from a lake whose months hold several files of different schemas."""

import pytest

from hexgap.plans.build import enrich_landed_months, read_enriched
from hexgap.plans.trips import enriched_trips
from hexgap.sources.lake import month_folder
from hexgap.sources.storage import read_table
from hexgap.sources.zones import write_lookup_csv


@pytest.fixture
def lake(spark, sf0001, scratch):
    """Both schema generations in January, the later one alone in May."""
    old, new = (read_table(spark, sf0001, t).drop("year", "month") for t in ("yellow_trips_jan", "yellow_trips"))
    for rows, month in ((old, 1), (new, 1), (new.limit(500), 5)):
        rows.write.mode("append").parquet(month_folder(f"{scratch}/lake", 2023, month))
    write_lookup_csv(read_table(spark, sf0001, "zone_lookup"), f"{scratch}/lookup")
    return scratch


def test_chosen_months_replace_the_table(spark, sf0001, lake):
    def run(months=None):
        counts = enrich_landed_months(spark, f"{lake}/lake", f"{lake}/lookup", f"{lake}/table", months)
        rows = read_enriched(spark, f"{lake}/table")
        assert counts.raw_rows >= counts.cleaned_rows >= counts.enriched_rows == rows.count()
        return counts, rows

    every, _ = run()
    january, rows = run([(2023, 1)])
    assert january.raw_rows == every.raw_rows - 500
    expected = enriched_trips(spark, sf0001).select(rows.columns)
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()


@pytest.mark.parametrize("months", [[(2023, 1), (2023, 2)], [(2024, 1)]])
def test_a_month_that_has_not_landed_fails_first(spark, lake, months):
    with pytest.raises(FileNotFoundError):
        enrich_landed_months(spark, f"{lake}/lake", f"{lake}/lookup", f"{lake}/table", months)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{lake}/table")
