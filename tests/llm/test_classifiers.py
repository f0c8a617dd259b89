"""Classifiers tell labelled kinds apart on documents that they have not seen."""

import random
import zlib

from pyspark.sql import Observation
from pyspark.sql import functions as F

from hexgap.llm.quality import score_quality
from hexgap.llm.toxicity import score_toxicity
from tests.llm.helpers import ODD_TEXTS, prose

# Made-up insults for the test.
INSULTS = ["grobnik", "vlarst", "zumpfel"]


def labelled(spark, rows):
    docs = spark.createDataFrame([(i, t, f"host{i % 7}" if i % 11 else None, "a", 1) for i, t, _, _ in rows], "doc_id long, text string, source string, lang string, score int")
    labels = spark.createDataFrame([(i, q, x) for i, _, q, x in rows if q is not None], "doc_id long, quality int, toxic int")
    return docs, labels


def made_up_rows():
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words, kind = prose(i, draw.randint(30, 200)), i % 6
        if kind == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        if kind == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(kind != 1), int(kind == 0)))
    return rows + [(1000 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)]


def test_toxicity_of_held_out_documents(spark):
    rows = made_up_rows()
    found = {r.doc_id: r.score for r in score_toxicity(*labelled(spark, rows)).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    unseen = [(i, x) for i, _, _, x in rows if x is not None and zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((found[i] >= 0.5) == x for i, x in unseen) >= 0.97 * len(unseen)


def test_toxicity_with_folds_that_lack_labels(spark):
    rows = made_up_rows()[:240]
    docs, labels = labelled(spark, rows)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    for known in (labels.where(fold != 4), labels.where(fold == 4), labels.where((fold != 4) | (labels.toxic == 0))):
        found = {r.doc_id: r.score for r in score_toxicity(docs, known).collect()}
        assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
        assert sum((found[i] >= 0.5) == x for i, _, _, x in rows) >= 0.9 * len(rows)


def test_quality_keeps_clean_documents(spark):
    rows = made_up_rows()
    docs, labels = labelled(spark, rows)
    found = {r.doc_id: r.score for r in score_quality(docs, labels.where("doc_id % 2 = 0 OR doc_id % 6 = 1")).collect()}
    assert len(found) == len(rows)
    assert all((found[i] >= 0.5) == q for i, _, q, _ in rows if q is not None)


def test_quality_in_a_session_that_observed_a_job(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    docs, labels = labelled(spark, made_up_rows()[:60])
    assert score_quality(docs, labels).count() == 60
    assert score_quality(docs, labels, keep=docs.columns[:2]).columns == ["doc_id", "text", "evidence", "score"]


def test_without_labels(spark):
    docs, labels = labelled(spark, made_up_rows()[:20])
    none = labels.limit(0)
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.0}
    assert {r.score for r in score_quality(docs, none).collect()} == {1.0}
    assert score_toxicity(docs.limit(0), labels).count() == score_quality(docs.limit(0), labels).count() == 0
