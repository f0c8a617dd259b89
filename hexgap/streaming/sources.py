"""Streams of landed trip files, one file source per schema generation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hexgap.sources.trips import normalize_trips, union_trip_schemas


@dataclass(frozen=True)
class LandingFeed:
    """A folder where trip files of one schema generation land.

    ``glob`` selects the feed's files by name within ``folder``; ``schema``
    is that generation's file schema (a file stream needs it up front).
    """

    folder: str
    glob: str
    schema: StructType


def feed_from_sample(spark: SparkSession, folder: str, glob: str) -> LandingFeed:
    """A feed whose schema is read from the footer of the files already landed."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    return LandingFeed(folder, glob, schema)


def feed_from_table(spark: SparkSession, path: str) -> LandingFeed:
    """A feed of the Parquet table at ``path``: a single file, or a folder of files where more may land."""
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return feed_from_sample(spark, path, "*")
    folder, _, name = path.rpartition("/")
    return feed_from_sample(spark, folder, name)


def read_trip_stream(spark: SparkSession, feeds: list[LandingFeed], max_files_per_trigger: int = 1000) -> DataFrame:
    """Union of normalised file streams; each file is processed exactly once per checkpoint."""
    streams = []
    for feed in feeds:
        raw = (
            spark.readStream.schema(feed.schema)
            .option("pathGlobFilter", feed.glob)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d")  # a file may land with the times of an old original
            .parquet(feed.folder)
        )
        streams.append(normalize_trips(raw, keep_partition=False))
    return union_trip_schemas(streams)
