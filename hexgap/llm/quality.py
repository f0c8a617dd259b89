"""Quality by hierarchical empirical Bayes: a document's own evidence and its site's record.

A logistic classifier gives each document a probability of being good. Grouped
sums of these over all documents give every host and every path of a host a
posterior rate. Paths are shrunk toward their host and hosts toward the whole
collection, the more so the fewer documents they have; how strongly follows from
how much such rates differ. The rate of a document's path, without the document
itself, is its prior, which its own evidence then updates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexgap.llm.labelled import labelled_sample, saved, with_features

CAPITALS = bytes(range(65, 91))
SIGNS = b"#$%&*+<=>@\\^_`{|}~"
MARKS = b"!?"
KEEP_FROM = 0.5


def text_features() -> Callable[[str], list[float]]:
    """The function that turns a whole text into shares of noise, each from 0 to 1."""

    def of(text: str) -> list[float]:
        data, words = text.encode(), text.split()
        size, n = max(1, len(data)), max(1, len(words))

        def share(signs: bytes) -> float:
            return (len(data) - len(data.translate(None, signs))) / size

        repeated = sum(map(eq, words, words[1:])) / (n + 20)
        return [
            min(1.0, 2 * share(CAPITALS)),
            min(1.0, 20 * share(SIGNS)),
            min(1.0, 20 * share(MARKS)),
            min(1.0, 3 * repeated),
            share(b"0123456789"),
            0.0 if words else 1.0,
        ]

    return of


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def prior_strength(sites: DataFrame, mean: Column) -> float:
    """Documents that a site's prior counts as, from how far site rates stray from ``mean``.

    By moments: the variance of rates beyond what chance gives sites of their
    size is that of the prior. Between 1 and 10,000.
    """
    rate = F.col("good") / F.col("n")
    row = sites.where("n > 1").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * (rate - mean) ** 2 - rate * (1 - rate)).alias("beyond"), F.sum(F.col("n") * mean * (1 - mean)).alias("spread")
    ).first()
    if not row.n or row.beyond <= 0:
        return 10_000.0
    return min(10_000.0, max(1.0, row.spread / row.beyond - 1))


def site_rates(evidence: DataFrame, host: str, path: str) -> DataFrame:
    """Sums and prior rate of every path, from rows ``host``, ``path`` and ``good``.

    Null hosts and paths are sites of their own.
    """
    paths = saved(evidence.groupBy(host, path).agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    hosts = paths.groupBy(F.col(host).alias("_host")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    mean = F.lit(total.good / total.n if total.n else 0.5)
    strength = prior_strength(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), mean)
    shrunk = hosts.select("_host", ((F.col("host_good") + strength * mean) / (F.col("host_n") + strength)).alias("host_rate"))
    placed = paths.join(shrunk, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    strength = prior_strength(placed, F.col("host_rate"))
    return saved(placed.withColumn("strength", F.lit(strength)))


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (by default ``doc_id``) of every document, its ``evidence`` and ``score``.

    ``evidence`` is the classifier's probability that the document is good,
    learned from at most ``SAMPLE_ROWS`` labelled documents; ``score`` also counts
    the record of its site. A null text counts as empty, null hosts and paths
    as sites of their own. Without labels of both kinds nothing tells good from
    bad, and every document scores 1.
    """
    # Imported here because tasks import this module too, and need none of it in their memory.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    keep = keep or ["doc_id"]
    sample = labelled_sample(docs, labels, "quality")
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 5:
        return docs.select(*keep, F.lit(1.0).alias("evidence"), F.lit(1.0).alias("score"))
    known = saved(with_features(sample, text_features, ["label"]).coalesce(8))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(known.select("label", array_to_vector("features").alias("features")))

    # The coefficients alone go to the tasks: a fitted model holds the session that made it.
    terms = [F.lit(float(c)) * F.col("features")[i] for i, c in enumerate(model.coefficients)]
    evidence = 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))

    columns = list(dict.fromkeys([*keep, host, path]))

    def judged(columns: list[str]) -> DataFrame:
        return with_features(docs, text_features, columns).select(*columns, evidence.alias("evidence"))

    if "text" in columns:  # texts are read twice rather than stored again
        every, record = judged(columns), judged([host, path])
    else:
        every = record = saved(judged(columns))
    sites = site_rates(record.select(host, path, F.col("evidence").alias("good")), host, path)
    sites = sites.select(F.col(host).alias("_host"), F.col(path).alias("_path"), "n", "good", "host_rate", "strength")
    placed = every.join(sites, every[host].eqNullSafe(F.col("_host")) & every[path].eqNullSafe(F.col("_path")))
    prior = (F.col("good") - F.col("evidence") + F.col("strength") * F.col("host_rate")) / (F.col("n") - 1 + F.col("strength"))
    base = math.log(counts[1] / counts[0])
    score = 1 / (1 + F.exp(-(_logit(F.col("evidence")) - base + _logit(prior))))
    return placed.select(*keep, "evidence", score.alias("score"))
