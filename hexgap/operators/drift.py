"""Schema inventory of landed trip files and drift reports against a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.sources.storage import arrow_filesystem
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

INVENTORY_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("column_count", IntegerType()),
    ]
)


def schema_inventory(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """One row per stored column of each source: 1-based position, name as stored, Spark SQL type.

    ``sources`` maps a source name to its path. Spark reads the Parquet
    footer for the schema; no data pages are scanned.
    """
    rows = []
    for source, path in sources.items():
        fields = spark.read.parquet(path).schema.fields
        rows += [(source, i + 1, f.name, f.dataType.simpleString(), len(fields)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def schema_drift_report(inventory: DataFrame, baseline: str, compared: str) -> DataFrame:
    """By name (case-sensitive): retyped, missing and added columns of ``compared`` against ``baseline``."""
    old = inventory.filter(F.col("source") == baseline).select("column_name", F.col("data_type").alias("old_type"))
    new = inventory.filter(F.col("source") == compared).select("column_name", F.col("data_type").alias("new_type"))
    both = old.join(new, "column_name", "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("missing"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.select(F.lit(compared).alias("source"), "column_name", change.alias("change"), "old_type", "new_type").filter(
        F.col("change").isNotNull()
    )


def schema_position_check(inventory: DataFrame, baseline: str, compared: str) -> DataFrame:
    """Position by position up to the shorter schema: only positions whose type changed."""
    old = inventory.filter(F.col("source") == baseline).select(
        "position", F.col("column_name").alias("baseline_name"), F.col("data_type").alias("old_type")
    )
    new = inventory.filter(F.col("source") == compared).select(
        "position", F.col("column_name").alias("compared_name"), F.col("data_type").alias("new_type")
    )
    return (
        old.join(new, "position", "inner")
        .filter(F.col("old_type") != F.col("new_type"))
        .select("position", "baseline_name", "compared_name", "old_type", "new_type")
    )


def _spark_type_name(arrow_type) -> str:
    """Spark SQL type name of a Parquet column as Spark reads it."""
    import pyarrow as pa

    t = arrow_type
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def landed_schemas(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``file_schema_inventory`` of every Parquet file under ``folders``, listed and read by Spark's tasks."""
    listing = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(folders)
    return file_schema_inventory(spark, listing.select(F.col("path").alias("file")))


def file_schema_inventory(spark: SparkSession, files: DataFrame | list[str]) -> DataFrame:
    """Columns of every ``file`` from its own Parquet footer, read on the executors.

    One row per (file, column): 1-based position, name as stored, Spark SQL
    type name, and the file's column count. Only footers are read, spread
    over tasks, so thousands of landed files are inventoried without
    scanning data or merging their schemas.
    """
    import pyarrow as pa

    def read_footers(batches):
        import pyarrow.parquet as pq

        for batch in batches:
            out = {"file": [], "position": [], "column_name": [], "data_type": [], "column_count": []}
            for path in batch.column("file").to_pylist():
                filesystem, local = arrow_filesystem(path)
                schema = pq.read_schema(local, filesystem=filesystem)
                for i, field in enumerate(schema):
                    out["file"].append(path)
                    out["position"].append(i + 1)
                    out["column_name"].append(field.name)
                    out["data_type"].append(_spark_type_name(field.type))
                    out["column_count"].append(len(schema))
            yield pa.record_batch(
                [
                    pa.array(out["file"], pa.string()),
                    pa.array(out["position"], pa.int32()),
                    pa.array(out["column_name"], pa.string()),
                    pa.array(out["data_type"], pa.string()),
                    pa.array(out["column_count"], pa.int32()),
                ],
                names=list(out),
            )

    listing = files if isinstance(files, DataFrame) else spark.createDataFrame([(f,) for f in files], "file string")
    return listing.select("file").repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_footers, "file string, position int, column_name string, data_type string, column_count int"
    )


def file_generations(inventory: DataFrame) -> DataFrame:
    """``file`` and its ``generation``: the file's schema written as ``name type, ...``."""
    return inventory.groupBy("file").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "column_name", "data_type"))),
                lambda c: F.concat(c["column_name"], F.lit(" "), c["data_type"]),
            ),
            ", ",
        ).alias("generation")
    )


def schema_generations(inventory: DataFrame) -> DataFrame:
    """Files grouped by identical schema (names, types and order): one row per generation.

    ``files`` counts a generation's files and ``first_file``/``last_file`` bound
    them by path.
    """
    return file_generations(inventory).groupBy("generation").agg(
        F.count(F.lit(1)).alias("files"), F.min("file").alias("first_file"), F.max("file").alias("last_file")
    )
