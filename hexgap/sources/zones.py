"""Zone lookup and grid files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

# Declared so that cell ids are always read as text, never inferred as numbers.
LOOKUP_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("h3_res8", StringType()),
        StructField("zone_name", StringType()),
        StructField("borough", StringType()),
    ]
)


# The short layout of the lookup: zone id and cell only.
SHORT_LOOKUP_SCHEMA = StructType([StructField("LocationID", IntegerType()), StructField("h3_res8", StringType())])

ZONE_FEATURES_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType()),
                        StructField(
                            "properties",
                            StructType(
                                [
                                    StructField("objectid", LongType()),
                                    StructField("locationid", StringType()),
                                    StructField("zone", StringType()),
                                    StructField("borough", StringType()),
                                    StructField("shape_area", DoubleType()),
                                    StructField("shape_leng", DoubleType()),
                                ]
                            ),
                        ),
                        StructField(
                            "geometry",
                            StructType(
                                [
                                    StructField("type", StringType()),
                                    StructField("coordinates", ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed lookup CSV in either layout, as (location_id, h3_res8, zone_name, borough).

    The four-column layout is read as is; the short ``LocationID, h3_res8``
    layout gets NULL names. Types are declared, so cell ids stay text.
    """
    header = spark.read.option("header", True).csv(path).columns
    if [c.lower() for c in header[:2]] == ["locationid", "h3_res8"] and len(header) == 2:
        short = spark.read.schema(SHORT_LOOKUP_SCHEMA).option("header", True).csv(path)
        return short.select(
            F.col("LocationID").alias("location_id"),
            "h3_res8",
            F.lit(None).cast("string").alias("zone_name"),
            F.lit(None).cast("string").alias("borough"),
        )
    return read_lookup_csv(spark, path)


def read_zone_geojson(spark: SparkSession, path: str, line_delimited: bool = False) -> DataFrame:
    """Zone features of a GeoJSON file, one row per feature in file order.

    A FeatureCollection document is read whole (``multiLine``); large inputs
    should land as line-delimited features (``line_delimited=True``), which
    Spark splits across tasks. The columns match the zone feature table:
    ``feature_index`` (0-based file position), properties, geometry type and
    coordinates. With line-delimited input the index is a unique id that
    increases in file order (not dense), so no single task has to number all
    features.
    """
    if line_delimited:
        feature = ZONE_FEATURES_SCHEMA["features"].dataType.elementType
        rows = spark.read.schema(feature).json(path)
        feats = rows.select(F.monotonically_increasing_id().alias("feature_index"), F.struct("type", "properties", "geometry").alias("f"))
    else:
        doc = spark.read.schema(ZONE_FEATURES_SCHEMA).option("multiLine", True).json(path)
        kinds = [r.type for r in doc.select("type").collect()]  # one row per file
        if not kinds or set(kinds) != {"FeatureCollection"}:
            raise ValueError(f"{path} is not a feature collection")
        feats = doc.select(F.posexplode("features").alias("feature_index", "f"))
    return feats.select(
        F.col("feature_index").cast("bigint").alias("feature_index"),
        F.col("f.properties.objectid").alias("objectid"),
        F.col("f.properties.locationid").alias("locationid"),
        F.col("f.properties.zone").alias("zone"),
        F.col("f.properties.borough").alias("borough"),
        F.col("f.properties.shape_area").alias("shape_area"),
        F.col("f.properties.shape_leng").alias("shape_leng"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


# Keeps padding, line breaks, quotes and the difference between empty and NULL.
LOSSLESS_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_lookup_csv(lookup: DataFrame, path: str) -> None:
    """Write the lookup as one headed CSV file (the lookup is one row per zone)."""
    lookup.coalesce(1).write.mode("overwrite").options(**LOSSLESS_CSV, emptyValue='""', nullValue="").csv(path)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMA).options(**LOSSLESS_CSV, multiLine=True, nullValue="\\N").csv(path)


def write_grid(grid: DataFrame, path: str) -> None:
    """Write the grid as one compressed Parquet dataset."""
    grid.coalesce(1).write.mode("overwrite").option("compression", "zstd").parquet(path)
