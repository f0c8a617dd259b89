"""Hard negatives: rows of another label that an anchor scores almost as high as its own kind.

Anchors and candidates meet in blocks of bounded size. A block passes on only the
pairs that can be among an anchor's first positives, then only those that can be
among the first negatives of one of them. Pair scores are shuffled by anchor and
sorted within partitions by descending score, then id. One pass over this order
is enough: a positive opens the window of scores that are hard for it, and
rows of other labels are handed to the open windows as they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexgap.llm.labelled import saved

VECTORS, ANCHORS = 8192, 4096  # rows of a block
PAIR = "anchor_id long, score long, negative boolean, vec_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LARGEST = 2.0**56  # scores are held within this bound


@dataclass(frozen=True)
class HardNegatives:
    """How many positives an anchor has, how many negatives each of them gets, and their scores in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    from_percent: int = 50
    to_percent: int = 95


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the vector times ``scale`` rounded down, of rows that can be compared."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("v"))


def inner_products(a, b):
    """Exact inner products of rows of whole numbers, as integers."""
    import numpy as np

    scores = np.clip(a @ b.T, -LARGEST, LARGEST)
    large = np.abs(a).max(axis=1)[:, None] * np.abs(b).max(axis=1) * a.shape[1] >= 2.0**53
    scores = scores.astype(np.int64)
    for i, j in zip(*np.nonzero(large), strict=True):  # too large for floating point to be exact
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j], strict=True))
        scores[i, j] = max(-int(LARGEST), min(int(LARGEST), exact))
    return scores


def first_of(rows, scores, ids, k: int):
    """The ``k`` of ``rows`` with the highest scores, ties to smaller ids."""
    import numpy as np

    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def _dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
    """``rows`` dealt evenly to ``count`` blocks, each repeated for the ``others`` blocks of the other side.

    Both block numbers are of one type: equal numbers of different types have different hashes, so their rows would not meet.
    """
    dealt = rows.withColumn(own, (F.monotonically_increasing_id() % count).cast("int"))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("width", F.size("v"))


def _pairs(anchors: DataFrame, vectors: DataFrame, rules: HardNegatives) -> DataFrame:
    """Scores of pairs that matter: positives where ``anchors`` has no ``known`` ones, negatives in their windows otherwise."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        import numpy as np

        out = []
        if len(left) and len(right):
            width = left["width"][0].as_py()
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            values = right["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            for start in range(0, len(left), 256):
                part = left.slice(start, 256)
                own = part["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
                for row, scores in zip(part.select(["vec_id", "label", "known"]).to_pylist(), inner_products(own, values), strict=True):
                    if row["known"] is None:
                        alike = np.flatnonzero((labels == row["label"]) & (ids != row["vec_id"]))
                        rows = first_of(alike, scores, ids, rules.positives)
                    else:
                        unlike = np.flatnonzero((labels != row["label"]) & (ids != row["vec_id"]))
                        percent = 100 * scores[unlike]
                        windows = [unlike[(percent >= rules.from_percent * p) & (percent <= rules.to_percent * p)] for p in set(row["known"])]
                        rows = np.unique(np.concatenate([first_of(w, scores, ids, rules.negatives) for w in windows]))
                    out += [(row["vec_id"], int(scores[i]), row["known"] is not None, int(ids[i])) for i in rows]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_(), pa.int64()), strict=True)], ["anchor_id", "score", "negative", "vec_id"])

    groups, blocks = max(1, -(-anchors.count() // ANCHORS)), max(1, -(-vectors.count() // VECTORS))
    place = ["width", "group", "block"]
    left, right = _dealt(anchors, "group", groups, "block", blocks), _dealt(vectors, "block", blocks, "group", groups)
    return left.groupBy(*place).cogroup(right.groupBy(*place)).applyInArrow(compare, PAIR)


def _negatives_in_order(pairs: DataFrame, rules: HardNegatives) -> DataFrame:
    """Negatives of every positive, from pairs in the order of anchor, descending score and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, of, given = window
                    if given < rules.negatives and rules.from_percent * of <= 100 * score <= rules.to_percent * of:
                        window[2] += 1
                        out.append((anchor_id, positive_id, window[2], vec_id, of, score))
            if out:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    # At equal scores positives come first, so that their windows are open.
    order = ["anchor_id", F.desc("score"), "negative", "vec_id"]
    return pairs.repartition("anchor_id").sortWithinPartitions(*order).mapInArrow(run, FOUND)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, rules: HardNegatives = HardNegatives()) -> DataFrame:
    """The first hard negatives of the first positives of every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are the rows where
    ``is_anchor`` holds. Components are multiplied by ``scale`` and rounded down, so
    that a score, the inner product with the anchor, is a whole number and the same on
    every machine. Higher scores come first, ties by smaller ``vec_id``.
    Positives are the first rows of the anchor's label; the negatives of one are
    the first rows of other labels whose score lies between ``from_percent`` and
    ``to_percent`` of its own. Results are ranked from 1.

    Rows with a null id or label, or a vector that is null, empty or holds null or
    non-finite components, take no part; vectors of different lengths are not
    compared. Rows are told apart by ``vec_id``: a row with the anchor's id is
    never its positive or negative, the least of several rows with an anchor's id is the
    anchor, and other repeated rows count as often as they are there.
    """
    every = whole_vectors(vectors, scale)
    least = F.min(F.struct("label", "v")).alias("least")
    anchors = saved(whole_vectors(vectors.where(is_anchor), scale).groupBy("vec_id").agg(least).select("vec_id", "least.*"))
    place = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    unknown = F.lit(None).cast("array<long>").alias("known")
    alike = _pairs(anchors.select("*", unknown), every, rules).withColumn("place", F.row_number().over(place))
    positives = saved(alike.where(F.col("place") <= rules.positives).drop("place"))
    known = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("known"))
    return _negatives_in_order(positives.union(_pairs(anchors.join(known, "vec_id"), every, rules)), rules)
