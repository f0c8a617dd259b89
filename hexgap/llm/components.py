"""Connected components of links between keys, as repeated joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.sources.storage import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``a``, or ``a`` itself where it is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Smallest key reachable from every linked key.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter.
    Returns ``key`` and ``root`` for every key in a link; an empty input gives
    no rows, and links with a null end are ignored.

    Each pass hangs larger neighbours of a key on its smallest neighbour, then
    smaller neighbours likewise, until every component is a star around its
    smallest key. Only grouped minima are gathered by key, so a key with very
    many links costs no more than others. Passes are checkpointed.
    """
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(smaller.union(low.select("a", F.col("m").alias("b"))).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("a").alias("key"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct()
    )
