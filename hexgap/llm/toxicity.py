"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned from labelled documents: word beginnings found far more
often in toxic ones. Trees then weigh its density against second-person words
near hits, capitals, punctuation and disguised spellings, and an isotonic fit on
documents that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgap.llm.labelled import labelled_sample, saved, with_features
from hexgap.llm.tokens import slices

STEMS = (4, 5, 6)
NEAR_WORDS = 5
EDGES = "\"'.,;:!?()[]{}«»„“”‘’¡¿-…"
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros tus".split()
)
# Digits and signs written for letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "*": None, "_": None})


def stems(word: str) -> list[str]:
    """The beginnings of a word that the lexicon may hold; a short word is its own."""
    return [word[:n] for n in STEMS if len(word) >= n] or [word]


def learn_lexicon(sample: DataFrame, entries: int | None = None) -> dict[str, float]:
    """Log ratio of each word beginning's document rates, toxic to clean, where high.

    Beginnings need three toxic documents and four times the rate. With ``entries``,
    at most that many are kept, the surest first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in slices(batches):
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = {w.strip(EDGES) for w in text.lower().split()}
                seen[label].update({s for w in words if w for s in stems(w)})
        terms = list(seen[0] | seen[1])
        columns = [pa.array(terms, pa.string()), *(pa.array([seen[i][t] for t in terms], pa.int64()) for i in (0, 1))]
        yield pa.record_batch(columns, ["term", "clean", "toxic"])

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    terms = sample.select("text", "label").mapInArrow(count, "term string, clean long, toxic long")
    counted = terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    best = counted.withColumn("weight", ratio).where(F.col("weight") > math.log(4)).orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "term")
    return {r.term: r.weight for r in (best if entries is None else best.limit(entries)).collect()}


class WordWeights(dict):
    """Lexicon weight of each word seen: 0 where it has none, -1 for second-person words.

    A hit that only shows once its disguise is undone counts 100 more.
    """

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def _weight(self, word: str) -> float:
        return max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0) if word else 0.0

    def __missing__(self, word: str) -> float:
        plain = word.strip(EDGES)
        weight = -1.0 if plain in SECOND_PERSON else self._weight(plain)
        if weight == 0 and not plain.isalpha():
            shown = self._weight(plain.translate(DISGUISES))
            weight = shown + 100 if shown else 0.0
        if len(self) > 200_000:
            self.clear()
        self[word] = weight
        return weight


def text_features(lexicon: dict[str, float]) -> Callable[[str], list[float]]:
    """The function that turns a whole text into its features."""
    import numpy as np

    weights = WordWeights(lexicon)
    capitals, marks = bytes(range(65, 91)), b"!?"

    def of(text: str) -> list[float]:
        words = text.lower().split()
        found = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
        at = np.nonzero(found > 0)[0]
        hits, n, data = found[at], max(1, len(words)), text.encode()
        hidden = hits > 100
        hits = hits - 100 * hidden
        persons = np.nonzero(found < 0)[0]
        near = 0
        if len(at) and len(persons):
            after = np.searchsorted(persons, at)
            gaps = [abs(persons[np.clip(after - i, 0, len(persons) - 1)] - at) for i in (0, 1)]
            near = int((np.minimum(*gaps) <= NEAR_WORDS).sum())
        return [
            len(hits) / n,
            float(hits.sum()) / n,
            float(hits.max(initial=0.0)),
            float(np.sort(hits)[-3:].sum()),
            math.log1p(len(hits)),
            near / n,
            (len(data) - len(data.translate(None, capitals))) / max(1, len(data)),
            (len(data) - len(data.translate(None, marks))) / max(1, len(data)),
            float(hidden.sum()) / n,
        ]

    return of


def bucket(doc_id: Column) -> Column:
    """Fold of a document, from 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default ``doc_id``) of every document and its toxicity ``score``.

    Learns from labelled documents outside fold 0 only, at most ``SAMPLE_ROWS`` of
    them: lexicon and trees on folds 1 to 3, calibration on fold 4. Where fold 4 or
    the others lack documents of either kind, lexicon and trees learn from all four
    folds and their own probability is the score. Scores lie between 0 and
    1 and rank by the trees where the calibration is flat. Only texts are used
    to score; a null text counts as empty. Without labels of both kinds every
    score is the share of toxic labels, or 0 without any.
    """
    # Imported here because tasks import this module too, and need none of it in their memory.
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.regression import IsotonicRegression

    keep = keep or ["doc_id"]
    sample = labelled_sample(docs, labels.where(bucket(F.col("doc_id")) != 0), "toxic")
    last = bucket(F.col("doc_id")) == 4
    found = {(r.last, r.label): r["count"] for r in sample.groupBy(last.alias("last"), "label").count().collect()}
    counts = [found.get((False, i), 0) + found.get((True, i), 0) for i in (0, 1)]
    if min(counts) < 5:
        return docs.select(*keep, F.lit(counts[1] / max(1, sum(counts))).alias("score"))
    calibrate = len(found) == 4
    lexicon = learn_lexicon(sample.where(~last) if calibrate else sample)

    def features() -> Callable[[str], list[float]]:
        return text_features(lexicon)

    known = saved(with_features(sample, features, ["doc_id", "label"]).coalesce(8)).select(
        F.col("label").cast("double").alias("label"), bucket(F.col("doc_id")).alias("fold"), array_to_vector("features").alias("features")
    )
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, maxBins=64, seed=7).fit(known.where("fold < 4") if calibrate else known)
    raised = vector_to_array("probability")[1]
    vectors = with_features(docs, features, keep).withColumn("features", array_to_vector("features"))
    scored = trees.transform(vectors).withColumn("raised", raised)
    if not calibrate:
        return scored.select(*keep, F.col("raised").alias("score"))
    unseen = trees.transform(known.where("fold = 4")).select("label", raised.alias("raised"))
    calibrated = IsotonicRegression(featuresCol="raised", predictionCol="calibrated").fit(unseen)
    return calibrated.transform(scored).select(*keep, (0.99 * F.col("calibrated") + 0.01 * F.col("raised")).alias("score"))
