"""Landed trip files: per-schema reads, the normalised trip schema and the union.

Trip files changed physical schema over time: ids and codes moved between
int, bigint and double, and the airport fee column changed letter case.
Parquet readers refuse to merge such files, so each schema generation is read
on its own, cast to one trip schema, and the generations are unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import LANDING_PARTITION, TRIP_COLUMNS


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")


def normalize_trips(df: DataFrame, keep_partition: bool = True) -> DataFrame:
    """Select the 19 trip columns, cast each to its normalised type.

    Names are matched ignoring case, so ``Airport_fee`` and ``airport_fee``
    both become ``airport_fee``. Values are otherwise unchanged; casts that
    are no-ops are dropped by the optimizer, so filters on untouched columns
    still reach the Parquet scan.
    """
    types = dict(df.dtypes)
    cols = []
    wanted = list(TRIP_COLUMNS) + (list(LANDING_PARTITION) if keep_partition else [])
    for name, typ in wanted:
        src = resolve_column(df, name)
        c = F.col(f"`{src}`")
        if types[src] != typ:
            c = c.cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols)


def union_trip_schemas(frames: Iterable[DataFrame]) -> DataFrame:
    """Union normalised schema generations by name; repeated rows stay."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def read_trip_generations(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each path (one schema generation each), normalise and union them."""
    return union_trip_schemas(normalize_trips(spark.read.parquet(p)) for p in paths)
