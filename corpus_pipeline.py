"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one
before it kept, and returns documents with the same columns; the last returns
packed pieces. ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.llm import packing, passages, quality, simhash, toxicity
from hexgap.llm.labelled import saved
from hexgap.llm.queries import BYTE_TOKENIZER
from hexgap.llm.tokens import tokenizer_path
from hexgap.sources.storage import read_table, work_dir

OWN_COLUMNS = ("doc_id", "text", "source", "lang")


def with_plain_names(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` applied to ``docs`` while its extra columns have names that no operator uses."""
    names = docs.columns
    plain = [name if name in OWN_COLUMNS else f"extra column {i}" for i, name in enumerate(names)]
    return stage(docs.toDF(*plain)).select(*(f"`{name}`" for name in plain)).toDF(*names)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    labels = read_table(spark, data_dir, "labels")
    return with_plain_names(docs, lambda d: quality.score_quality(d, labels, keep=d.columns).where(F.col("score") >= quality.KEEP_FROM))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    labels = read_table(spark, data_dir, "labels")
    return with_plain_names(docs, lambda d: toxicity.score_toxicity(d, labels, keep=d.columns).where(F.col("score") < 0.5))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and rows without ``doc_id``."""
    found = simhash.near_duplicates(docs.select("doc_id", "text"))
    others = saved(found.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return with_plain_names(docs, passages.find_repeats)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    folder = f"{work_dir(spark, 'corpus', data_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
