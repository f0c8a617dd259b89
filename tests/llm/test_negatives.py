"""Hard negatives equal those of a direct search over all pairs."""

import math
import random

from pyspark.sql import functions as F

from hexgap.llm import negatives
from hexgap.llm.negatives import HardNegatives, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def direct(rows, rules=HardNegatives()):
    """The same by sorting all candidates of every anchor."""
    known = [(i, [math.floor(x * 256) for x in v], label) for i, v, label, _ in rows if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i in {i for i, _, _ in known if i % 5 == 0}:
        label, own = min((label, v) for j, v, label in known if j == i)
        ranked = sorted((-sum(map(int.__mul__, own, v)), j, x) for j, v, x in known if j != i and len(v) == len(own))
        for p, positive, _ in [r for r in ranked if r[2] == label][: rules.positives]:
            hard = [r for r in ranked if r[2] != label and rules.from_percent * -p <= -100 * r[0] <= rules.to_percent * -p]
            found |= {(i, positive, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(hard[: rules.negatives])}
    return found


def made_up_vectors():
    """Vectors with many ties, copies and odd components."""
    draw = random.Random(7)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5, 0.7]) for _ in range(4)], draw.randrange(4), "x") for i in range(300)]
    rows += [(400 + i, [0.5, 0.5, 0.5, 0.5], i % 3, "x") for i in range(60)]  # copies of one vector
    rows += [(None, [1.0] * 4, 1, "x"), (500, None, 1, "x"), (505, [1.0, None, 1.0, 1.0], 1, "x"), (510, [math.nan] * 4, 1, "x"), (515, [math.inf] * 4, 1, "x")]
    rows += [(520, [1.0] * 4, None, "x"), (525, [], 1, "x"), (530, [1.0, 1.0], 1, "x"), (531, [1.0, 0.9], 1, "x"), (532, [0.9, 0.7], 2, "x"), (540, [0.0] * 4, 1, "x")]
    return rows


def test_equal_to_a_direct_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "VECTORS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 30)
    rows = made_up_vectors()
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({(r.anchor_id, r.positive_id, r.rank) for r in found}) > 500
    assert {tuple(r) for r in found} == direct(rows)


def test_blocks_meet_in_many_partitions(spark, monkeypatch):
    """Small shuffles are merged into one partition, where rows meet by any key; here they stay apart."""
    monkeypatch.setattr(negatives, "VECTORS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 30)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = made_up_vectors()
        found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.set(merging, before)
    assert {tuple(r) for r in found} == direct(rows)


def test_repeated_rows(spark):
    rows = made_up_vectors()[:40] + made_up_vectors()[:20]
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    assert {tuple(r) for r in found} == direct(rows)


def test_large_components_stay_exact(spark):
    rows = [(5, [3e5 + 1, 1.0], 1, ""), (6, [4e5, 1.0], 1, ""), (7, [2e5 + 0.5, 3.0], 2, ""), (8, [1e30, 1e30], 3, "")]
    rows = [(i, [float(x) for x in v], label, e) for i, v, label, e in rows]
    doubles = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    assert {tuple(r) for r in mine_negatives(doubles, F.col("vec_id") == 5).collect()} == direct(rows)


def test_empty_table(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
