"""Jobs over a folder of named tables; each takes ``(spark, data_dir)``.

They apply an operator to the whole of its table with production parameters.
Token ids, texts and spans are digested where comparing them is enough.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.llm import bpe, licenses, minhash, neighbours, packing, pages, passages, quality, sequences, simhash, toxicity
from hexgap.llm.tokens import tokenizer_path
from hexgap.sources.storage import read_table, work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids and decoded texts."""
    found = bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    return found.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as files of equal-length sequences and read their ids back."""
    folder = f"{work_dir(spark, 'token_files', data_dir)}/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    sequences.write_sequences(docs, tokenizer_path(WORD_TOKENIZER), folder, end_id=2)
    return sequences.read_sequences(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it is in."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), end_id=0).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of all documents and of their edited texts, their likeness, and the component of near copies each document is in.

    Rows that share a ``doc_id`` share the smallest ``component_id`` of their texts.
    """
    docs = read_table(spark, data_dir, "documents")
    components = minhash.near_copies(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    found = minhash.fingerprint_edits(docs).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
    return found.join(components, "doc_id", "left")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from those outside the held-out fold."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", (toxicity.bucket(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents from their own evidence and the record of their source and language."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.score_quality(docs, labels).withColumn("kept", F.col("score") >= quality.KEEP_FROM)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of over 50 words that a document shares with an earlier one, exact or slightly changed."""
    found = passages.find_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all documents, with the share of the template they cover."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without what its site repeats."""
    return pages.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
