"""MinHash fingerprints of texts, how they follow an edit, and near copies found by them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.components import components
from hexgap.llm.labelled import saved
from hexgap.llm.tokens import slices

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BANDS, BAND_VALUES = 21, 6
MIN_JACCARD = 0.8


@lru_cache(maxsize=1)
def permutations():
    """Factors (odd) and offsets of universal hash permutations of the 32-bit numbers."""
    import numpy as np

    draw = np.random.default_rng(20_240)
    factor, offset = draw.integers(0, 2**32, (2, PERMUTATIONS, 1), np.uint32)
    return factor | np.uint32(1), offset


def shingle_hashes(text: str):
    """64-bit hashes of the runs of five words in ``text``; a shorter text is one run."""
    from zlib import crc32

    import numpy as np

    words = text.encode().split()
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1)), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed + hashes[i : i + len(mixed)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def signature(text: str):
    """Least value of every permutation over the shingles, cut to 16 bits.

    Equal texts have equal signatures; a text without words has the highest
    value everywhere.
    """
    import numpy as np

    factor, offset = permutations()
    least = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    hashes = (shingle_hashes(text) >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(hashes), 1024):
        np.minimum(least, (hashes[start : start + 1024] * factor + offset).min(axis=1), out=least)
    return least.astype("<u2")


def likeness(a, b) -> float:
    """Share of equal values in two signatures: an estimate of their shingles' Jaccard similarity."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


EDITS = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def in_descending_runs(docs: DataFrame) -> DataFrame:
    """Documents in runs of falling ``doc_id``, each run ended by the first document of the next one.

    Rows are dealt by ranges of ``doc_id``, so texts are shuffled once. Only the
    limits of the ranges and their highest ids pass through Spark's driver.
    Columns: ``bucket``, ``ends`` (true for the added row), ``doc_id``, ``text``.
    """
    # Imported here because tasks import this module too, and need none of it in their memory.
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place")
    )
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = rows.select(F.percentile_approx("place", [i / n for i in range(1, n)], 20 * n)).first()[0] or []
    splits = [-float("inf"), *sorted({0.0, *map(float, limits)}), float("inf")]
    split = Bucketizer(splits=splits, inputCol="place_double", outputCol="bucket")
    dealt = split.transform(rows.withColumn("place_double", F.col("place").cast("double"))).drop("place_double")
    heads = sorted(dealt.groupBy("bucket").agg(F.max("place")).collect())
    follows = [(place, heads[(i + 1) % len(heads)][0]) for i, (_, place) in enumerate(heads)]
    ends = F.broadcast(spark.createDataFrame(follows, "place long, before double"))
    copies = F.array(F.struct("bucket", F.lit(False).alias("ends")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("ends")))
    return (
        dealt.join(ends, "place", "left")
        .select("place", "doc_id", "text", F.explode(F.filter(copies, lambda c: c["bucket"].isNotNull())).alias("copy"))
        .select("copy.*", "place", "doc_id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "ends", F.desc("place"), "text")
        .select("bucket", "ends", "doc_id", "text")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of the text with its last third replaced.

    The replacement is the beginning of the next document in descending
    ``doc_id`` order; the first follows the last. Returns ``doc_id``, ``n_chars``
    (code points), ``edited``, both fingerprints, and the likeness of the text's
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A null text counts as empty. Rows without ``doc_id`` come
    last, rows that share one in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in slices(batches):
            out = []
            for bucket, ends, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if before and before[0] != bucket:
                    before = None  # its run has ended
                if ends and before is None:
                    continue
                own = signature(text)
                if before:
                    _, earlier_id, earlier, print_ = before
                    changed = edited(earlier, text)
                    other = signature(changed)
                    out.append(
                        (earlier_id, len(earlier), changed, print_.tobytes(), other.tobytes(), likeness(print_, other), likeness(print_, own))
                    )
                before = None if ends else (bucket, doc_id, text, own)
            columns = zip(*out) if out else [[]] * 7
            types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
            names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return in_descending_runs(docs).mapInArrow(run, EDITS)


def band_keys(signatures):
    """A 64-bit key for each band of each signature (one per row); equal bands have equal keys."""
    import numpy as np

    values = signatures[:, : BANDS * BAND_VALUES].reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_VALUES):
        keys = (keys + values[:, :, i] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _signed(texts: DataFrame) -> DataFrame:
    """Digest, number of distinct shingles and band keys of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in slices(batches):
            own = batch.column("text").to_pylist()
            if own:
                sizes = pa.array([len(np.unique(shingle_hashes(t))) for t in own], pa.int32())
                keys = band_keys(np.stack([signature(t) for t in own]))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), sizes, bands], ["doc_id", "digest", "size", "bands"])

    return texts.mapInArrow(run, "doc_id long, digest string, size int, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """Distinct shingle hashes of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in slices(batches):
            sets = [np.unique(shingle_hashes(t)).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets have a Jaccard similarity of ``least`` or more."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return both.where((union == 0) | (common / F.nullif(union, F.lit(0)) >= least)).select("a", "b")


def near_copies(docs: DataFrame, least: float = MIN_JACCARD) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document: the smallest ``doc_id`` reachable over near copies.

    Two texts are near copies if their shingles' Jaccard similarity is at least
    ``least``. Candidates share a band of their signatures (at a similarity of 0.8
    all but one pair in 500 do), and each is verified on the full shingle sets.

    Equal texts count once. Where many texts share a band, they are not paired with
    one another: all are held against a few leaders, twice as many in each pass,
    and only while they are not yet in the leader's component. A leader then leaves
    the band, and so do bands within one component. Passes end when none is left,
    so every candidate pair is either verified or connected already.

    A null text counts as empty, and texts without words are near copies of each
    other. Rows that share a ``doc_id`` are returned each. Rows without one take no
    part and have a null ``component_id``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.where("doc_id IS NOT NULL")
    signed = saved(_signed(texts.withColumn("digest", F.md5(F.col("text").cast("binary")))))
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    filed = firsts.select("node", "size", F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    left = saved(filed.join(shared, "band").withColumn("root", F.col("node")))
    sets = saved(_shingle_sets(texts.join(left.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")))
    links, groups, leaders_per_band = None, None, 1
    while not left.isEmpty():
        slot = F.pmod(F.xxhash64("node"), F.lit(leaders_per_band))
        leaders = left.groupBy("band", slot.alias("slot")).agg(F.min(F.struct("node", "size", "root")).alias("leader")).select("band", "leader")
        alike_in_size = F.least("size", "leader.size") >= least * F.greatest("size", "leader.size")
        pairs = left.join(leaders, "band").where((F.col("root") != F.col("leader.root")) & alike_in_size)
        new = saved(_verified(pairs.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct(), sets, least))
        links = new if links is None else links.union(new)
        groups = saved(components(links))
        left = left.join(leaders.select("band", F.col("leader.node").alias("node")), ["band", "node"], "left_anti").drop("root")
        left = left.join(groups.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = left.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
        left = saved(left.join(apart, "band", "left_semi"))
        leaders_per_band *= 2
    named = firsts.select("digest", "node")
    if groups is not None:
        named = named.join(groups.toDF("node", "root"), "node", "left").select("digest", F.coalesce("root", "node").alias("node"))
    found = signed.select("doc_id", "digest").join(named, "digest").select("doc_id", F.col("node").alias("component_id"))
    return found.union(rows.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long")))
