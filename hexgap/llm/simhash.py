"""SimHash near-duplicates, found through the binary Golay code.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ
in at most two bits, one segment is equal in both, and every other segment
differs in at most two bits. The Golay code maps any 23-bit word to exactly one
codeword within three bits. Taking the codewords of a segment and of all words
one bit away from it gives one to six keys, and two segments at most two bits
apart always share one: that of a word between them. So an equal segment
together with a shared codeword of the next one finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.components import components
from hexgap.llm.tokens import slices
from hexgap.sources.storage import materialize

GOLAY_POLYNOMIAL = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 2


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of ``text``: a bit is set where over half the shingle hashes have it."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[start : start + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (signed long) of every whole text.

    A-Z count as a-z, ASCII white space separates words, and repeated shingles
    count each time. A shorter text is one shingle; a text without words, or a
    null one, has fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in slices(batches):
            found = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=1)
def golay_tables():
    """Syndromes of 12-bit halves, and the error of up to three bits for each syndrome."""
    import numpy as np

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    single = [syndrome(1 << b) for b in range(23)]
    low, high, errors = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64), np.zeros(1 << 11, np.int64)
    for table, first in ((low, 0), (high, 12)):
        for b in range(12 - first // 12):
            table[1 << b : 2 << b] = table[: 1 << b] ^ single[first + b]
    for weight in range(4):
        for bits in combinations(range(23), weight):
            at = 0
            for b in bits:
                at ^= single[b]
            errors[at] = sum(1 << b for b in bits)
    return low, high, errors


def golay_index(words):
    """Index (12 bits) of the codeword within three bits of each 23-bit word."""
    low, high, errors = golay_tables()
    return (words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]) >> 11


def golay_keys(fingerprint):
    """Join keys of each fingerprint, and the row that each key belongs to."""
    import numpy as np

    near = np.array([0, *(1 << b for b in range(23))])
    parts = [(fingerprint >> np.uint64(first)).astype(np.int64) & ((1 << size) - 1) for first, size in SEGMENTS]
    keys, rows = [], []
    for i, equal in enumerate(parts):
        index = np.sort(golay_index(parts[(i + 1) % 3][:, None] ^ near), axis=1)
        new = np.concatenate([np.ones((len(index), 1), bool), index[:, 1:] != index[:, :-1]], axis=1)
        row, column = np.nonzero(new)
        keys.append((i << 34) + (equal[row] << 12) + index[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def near_links(prints: DataFrame, dense: int = 50) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most two bits apart.

    ``prints`` has one ``fingerprint`` per row. Fingerprints that share a key are
    compared bit by bit. Where over ``dense`` of them share one, comparing pairs
    would grow with the square of their number. Each of those is instead filed
    under itself and the 64 words one bit away, and linked to the smallest
    fingerprint filed there: two fingerprints meet there exactly if they are at
    most two bits apart, and no word holds more than 65.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            own = batch.column(0).to_numpy()
            keys, rows = golay_keys(own.view(np.uint64))
            yield pa.record_batch([pa.array(keys), pa.array(own[rows])], ["key", "fingerprint"])

    keyed = prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keyed = materialize(keyed.join(shared, "key"))
    few = keyed.where(F.col("n") <= dense)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where(f"a < b AND bit_count(a ^ b) <= {MAX_BITS}")
        .select("a", "b")
        .distinct()
    )
    near = F.expr("transform(sequence(-1, 63), b -> if(b < 0, 0L, shiftleft(1L, b)))")
    filed = (
        keyed.where(F.col("n") > dense)
        .select("fingerprint")
        .distinct()
        .select(F.col("fingerprint").alias("b"), F.explode(near).alias("flip"))
        .select("b", F.col("b").bitwiseXOR(F.col("flip")).alias("word"))
    )
    least = filed.groupBy("word").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(filed.join(least, "word").where("a < b").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``: the
    smallest ``doc_id`` reachable over fingerprints at most two bits apart, itself
    included. One row per input row; rows without ``doc_id`` are linked like
    others but name no component.
    """
    found = materialize(fingerprints(docs, shingle_words))
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(prints)).select(F.col("key").alias("fingerprint"), "root")
    named = prints.join(groups, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(named.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
