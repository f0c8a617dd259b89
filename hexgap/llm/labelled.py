"""Labelled documents to fit classifiers on, and features of whole texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.tokens import slices
from hexgap.sources.storage import shared_root

SAMPLE_ROWS = 20_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that Spark knows its size.

    Spark deletes the shuffle files of the write as soon as it is done.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/hexgap/saved/{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and integer ``label`` of at most ``limit`` labelled documents.

    The documents are those with the lowest hashes of their ids, so the sample
    does not depend on how tables are stored. Documents without a text or with
    a label that is null or contradicted by another row are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(label).cast("int").alias("label"), F.max(label).alias("other")
    )
    chosen = known.where("label = other AND label IN (0, 1)").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    return saved(texts.join(F.broadcast(chosen), "doc_id"))


def with_features(rows: DataFrame, features: Callable[[], Callable[[str], list[float]]], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``rows`` and ``features``, an array of numbers for each ``text``.

    ``features`` is called once in a task and gives the function of a text. A null
    text counts as empty.
    """
    from pyspark.sql.types import ArrayType, DoubleType, StructType

    schema = StructType([*rows.select(*keep).schema.fields]).add("features", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = features()
        for batch in slices(batches):
            found = pa.array([of(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(c) for c in keep), found], [*keep, "features"])

    return rows.select(*dict.fromkeys(["text", *keep])).mapInArrow(run, schema)
