"""Approximate nearest neighbours through learned partitions.

The nearest-neighbour graph of a sample is cut into equal parts that break few
of its edges. A small classifier learns the part from the vector alone. It files
every vector under its likeliest part and sends each query to several parts,
whose vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 6_000
PARTS = 16
GRAPH_NEIGHBOURS = 10
BASE_BLOCK, QUERY_BLOCK = 4096, 1024


def neighbour_graph(vectors, k: int = GRAPH_NEIGHBOURS):
    """Rows of the ``k`` largest inner products of each vector, itself left out."""
    import numpy as np

    found = []
    for start in range(0, len(vectors), 200):
        likeness = vectors[start : start + 200] @ vectors.T
        likeness[np.arange(len(likeness)), start + np.arange(len(likeness))] = -np.inf
        found.append(np.argpartition(likeness, -k, axis=1)[:, -k:])
    return np.concatenate(found)


def balanced_parts(vectors, graph, parts: int, rounds: int = 12):
    """Part of each vector: equal in size, with most edges of ``graph`` inside a part.

    Starts from the nearest of ``parts`` spread-out vectors. In each round the
    vectors whose neighbours agree most choose first, among parts with room.
    """
    import numpy as np

    n, room = len(vectors), -(-len(vectors) * 21 // (20 * parts))
    centres = [0]
    for _ in range(parts - 1):
        centres.append(int((vectors @ vectors[centres].T).max(axis=1).argmin()))
    votes = vectors @ vectors[centres].T
    for _ in range(rounds):
        own = np.full(n, -1)
        left = np.full(parts, room)
        choices = np.argsort(-votes, axis=1, kind="stable")
        ranked = np.sort(votes, axis=1)
        for i in np.argsort(ranked[:, -2] - ranked[:, -1], kind="stable"):
            own[i] = next(p for p in choices[i] if left[p])
            left[own[i]] -= 1
        votes = np.zeros((n, parts))
        rows = np.repeat(np.arange(n), graph.shape[1])
        np.add.at(votes, (rows, own[graph.ravel()]), 1.0)
        np.add.at(votes, (graph.ravel(), own[rows]), 1.0)
        votes[np.arange(n), own] += 0.5
    return own


def fit_router(vectors, own, parts: int, steps: int = 300):
    """Weights of a softmax classifier from a vector (with a constant 1) to its part."""
    import numpy as np

    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights, speed = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
    target = np.eye(parts)[own]
    for _ in range(steps):
        guess = np.exp((z := x @ weights) - z.max(axis=1, keepdims=True))
        guess /= guess.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (target - guess) / len(x)
        weights += 4.0 * speed
    return weights


def probes_needed(vectors, graph, weights, recall: float) -> int:
    """How many parts a query must visit to find the share ``recall`` of its neighbours in ``graph``."""
    import numpy as np

    scores = vectors @ weights[:-1] + weights[-1]
    order = np.argsort(-scores, axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of each part in a query's order
    visits = np.take_along_axis(place, order[graph, 0], axis=1)
    return int(np.quantile(visits, recall, method="higher")) + 1


def unit(vectors):
    """Vectors scaled to length 1, for the router only."""
    import numpy as np

    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that are finite and not zero."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _routed(rows: DataFrame, weights, probes: int) -> DataFrame:
    """Each row once for each of its ``probes`` likeliest parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            if not len(batch):
                continue
            vectors = unit(np.stack(batch.column(1).to_numpy(zero_copy_only=False)))
            scores = vectors @ weights[:-1] + weights[-1]
            part = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
            row = pa.array(np.repeat(np.arange(len(batch)), part.shape[1]))
            yield pa.record_batch([batch.column(0).take(row), batch.column(1).take(row), pa.array(part.ravel(), pa.int32())], ["vec_id", "embedding", "part"])

    return rows.mapInArrow(run, "vec_id long, embedding array<double>, part int")


def _best(queries: pd.DataFrame, base: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``base`` for every query, scored in double precision.

    A matrix product finds candidates within rounding of the ``k``-th best. Their
    scores are then summed in one fixed order, so equal vectors score equally.
    """
    import numpy as np

    out = []
    if len(queries) and len(base):
        ids, vectors = base.vec_id.to_numpy(), np.stack(base.embedding.to_numpy())
        asked = np.stack(queries.embedding.to_numpy())
        rough = asked @ vectors.T
        floor = np.partition(rough, max(0, len(ids) - k - 1), axis=1)[:, max(0, len(ids) - k - 1)]
        slack = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
        for i, query in enumerate(queries.vec_id.to_numpy()):
            near = np.nonzero((rough[i] >= floor[i] - slack[i]) & (ids != query))[0]
            scores = (vectors[near] * asked[i]).sum(axis=1)
            first = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][first], "score": scores[first]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = PARTS, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for every query by inner product.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, nearest first and ties by the smaller id. A query is
    not its own neighbour. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows without ``vec_id``.

    The partition is learned from at most ``SAMPLE`` vectors, and every vector is
    filed. A part is dealt in blocks of vectors and blocks of queries, so no task
    grows with the size of a part. Queries visit as many parts as the sample needs to
    find the share ``recall`` of its neighbours. With so few vectors that a part would
    hold fewer than 5 ``k``, all parts are searched.
    """
    import numpy as np

    base, asked = usable(vectors), usable(queries)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if len(sample) < 5 * k * parts:
        parts = probes = 1
        weights = np.zeros((len(sample.embedding[0]) + 1 if len(sample) else 1, 1))
    else:
        own = np.stack(sample.embedding.to_numpy())
        known = unit(own)
        weights = fit_router(known, balanced_parts(known, neighbour_graph(known), parts), parts)
        probes = probes_needed(known, neighbour_graph(own), weights, recall)
    filed, sent = _routed(base, weights, 1), _routed(asked, weights, probes)

    sizes = {r.part: r["count"] for r in filed.groupBy("part").count().collect()}
    calls = {r.part: r["count"] for r in sent.groupBy("part").count().collect()}
    blocks = [(p, -(-n // BASE_BLOCK), -(-calls.get(p, 0) // QUERY_BLOCK)) for p, n in sizes.items()]
    dealt = F.broadcast(vectors.sparkSession.createDataFrame(blocks, "part int, base_blocks int, query_blocks int"))

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.when(F.col(of) > 0, F.sequence(F.lit(0), F.col(of) - 1)))

    left = sent.join(dealt, "part").select("vec_id", "embedding", "part", block("query_blocks").alias("asking"), every("base_blocks").alias("held"))
    right = filed.join(dealt, "part").select("vec_id", "embedding", "part", block("base_blocks").alias("held"), every("query_blocks").alias("asking"))
    keys = ["part", "held", "asking"]

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _best(a, b, k)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
