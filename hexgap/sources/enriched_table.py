"""The enriched trip table: releases of rows, and commits that name the ones in force.

Every write puts its rows in a release folder of its own, partitioned by pickup date.
A commit then says which release holds each landing month, and all readers, in
this session or another, follow the newest commit. It appears as one small file, so a
write that fails leaves the table as it was, and readers never see half of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import ENRICHMENT_COLUMNS, TRIP_COLUMNS
from hexgap.sources.lake import write_enriched_trips

ENRICHED_COLUMNS = [c for c, _ in TRIP_COLUMNS] + [c for c, _ in ENRICHMENT_COLUMNS]
STORED = ", ".join(f"`{c}` {t}" for c, t in (*TRIP_COLUMNS, *ENRICHMENT_COLUMNS, ("landed_month", "int"), ("release", "string"), ("pickup_date", "date")))
COMMIT = "number bigint, source string, landed_month int, release string"

# Release folders written by this process, by table. Only these are ever removed.
_WRITTEN: dict[str, list[str]] = {}


@dataclass(frozen=True)
class Commit:
    """The release of each landing month that was replaced on its own, and of all others."""

    number: int = 0
    source: str = ""
    others: str | None = None
    months: dict[int, str] = field(default_factory=dict)

    def releases(self) -> set[str]:
        return {r for r in (self.others, *self.months.values()) if r}


def commits(spark: SparkSession, table: str, last: int = 1) -> list[Commit]:
    """The ``last`` newest commits of ``table``, newest first; none if it has never been written."""
    try:
        rows = spark.read.schema(COMMIT).option("recursiveFileLookup", True).json(f"{table}/_commits")
    except AnalysisException:
        return []
    newest = rows.agg(F.max("number")).first()[0]
    found: dict[int, Commit] = {}
    for r in rows.where(F.col("number") > (newest or 0) - last).collect():
        known = found.get(r.number, Commit(r.number, r.source))
        others, months = (r.release, known.months) if r.landed_month is None else (known.others, known.months | {r.landed_month: r.release})
        found[r.number] = Commit(r.number, r.source, others, months)
    return [found[n] for n in sorted(found, reverse=True)]


def _commit(spark: SparkSession, table: str, new: Commit) -> None:
    """Put ``new`` in force; fails if another writer has committed under the same number."""
    rows = [(new.number, new.source, month, release) for month, release in [(None, new.others), *new.months.items()]]
    spark.createDataFrame(rows, COMMIT).coalesce(1).write.json(f"{table}/_commits/{new.number:010d}")


def _remove_old(spark: SparkSession, table: str) -> None:
    """Remove releases of this process that neither the newest commit names nor the one before, which may still be read."""
    named = set().union(*(c.releases() for c in commits(spark, table, last=2)))
    for release in [r for r in _WRITTEN.get(table, []) if r not in named]:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/release={release}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _WRITTEN[table].remove(release)


def replace_rows(enriched: DataFrame, table: str, source: str = "", months: Iterable[int] | None = None) -> None:
    """Replace the rows of the landing ``months`` (such as 202301), by default the whole table.

    ``enriched`` has the enriched columns and ``landed_month``. ``source`` describes what the
    table is made from.
    """
    spark, release = enriched.sparkSession, f"r-{uuid.uuid4().hex}"
    before = next(iter(commits(spark, table)), Commit())
    write_enriched_trips(enriched, f"{table}/release={release}")
    _WRITTEN.setdefault(table, []).append(release)
    if months is None:
        new = Commit(before.number + 1, source, release)
    else:
        new = Commit(before.number + 1, source, before.others, before.months | dict.fromkeys(months, release))
    _commit(spark, table, new)
    _remove_old(spark, table)


def read_enriched(spark: SparkSession, table: str) -> DataFrame:
    """The rows in force; fails if the table has never been written."""
    found = commits(spark, table)
    if not found:
        raise FileNotFoundError(f"no enriched trip table in {table}")
    now = found[0]
    rows = spark.read.schema(STORED).option("basePath", table).parquet(*(f"{table}/release={r}" for r in sorted(now.releases())))
    if now.months:
        of_month = F.create_map(*(F.lit(x) for pair in now.months.items() for x in pair))
        rows = rows.where(F.col("release") == F.coalesce(F.try_element_at(of_month, F.col("landed_month")), F.lit(now.others)))
    return rows.select(*ENRICHED_COLUMNS)
