"""A keyed street table: loads append only ways whose id is not yet present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hexgap.sources.storage import materialize

STREET_SCHEMA = "osm_id bigint, version int, highway string, name string, line array<struct<lng:double,lat:double>>"


def create_street_table(spark: SparkSession, path: str) -> None:
    """Create (or reset) an empty street table at ``path``."""
    spark.createDataFrame([], STREET_SCHEMA).write.mode("overwrite").parquet(path)


def read_street_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STREET_SCHEMA).parquet(path)


def insert_new_streets(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Append the rows of ``batch`` whose ``osm_id`` is not in the table; first row per id wins.

    Within a batch the highest version (then the smallest name) is kept for
    each id. Names are stored as given. Loading the same rows again appends
    nothing. Returns the number of rows appended.
    """
    try:
        existing = read_street_table(spark, path).select("osm_id")
    except AnalysisException:
        create_street_table(spark, path)
        existing = read_street_table(spark, path).select("osm_id")
    pick = F.max_by(F.struct("version", "highway", "name", "line"), F.struct(F.col("version"), F.col("name")))
    one_per_id = batch.groupBy("osm_id").agg(pick.alias("s")).select(
        "osm_id", "s.version", "s.highway", "s.name", "s.line"
    )
    new_rows = one_per_id.join(existing, "osm_id", "left_anti")
    # The anti-join reads the table it appends to; the new rows are fixed in shared storage first.
    staged = materialize(new_rows)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(path)
    return n
