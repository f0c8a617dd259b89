"""Packing documents into training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.bpe import boundary_encoder
from hexgap.llm.tokens import blocks, slices

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def sequence_sizes(n_tokens: int, limit: int) -> list[int]:
    """Sizes that hold exactly ``n_tokens``: full sequences, then falling powers of two.

    A sequence whose size is a power of two needs no padding, so none is padded.
    """
    rest = n_tokens % limit
    return [limit] * (n_tokens // limit) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(lengths: list[int], limit: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns (document, start, length, sequence, offset).

    A piece of ``n`` tokens costs ``n + quadratic * n * n``: linear layers and
    attention within the piece. Whole sequences are cut off long documents
    first. The rests go, longest first, to the sequence of lowest cost that has
    room, and are cut where they don't fit.
    """
    placed = []
    full = 0
    rests = []
    for doc, n in enumerate(lengths):
        for start in range(0, n - limit + 1, limit):
            placed.append((doc, start, limit, full, 0))
            full += 1
        if n % limit:
            rests.append((n % limit, doc))
    sizes = sequence_sizes(sum(n for n, _ in rests), limit)
    used = [0] * len(sizes)
    open_ = [(0.0, i) for i in range(len(sizes))]
    for left, doc in sorted(rests, key=lambda r: (-r[0], r[1])):
        while left:
            cost, i = open_[0]
            n = min(left, sizes[i] - used[i])
            placed.append((doc, lengths[doc] - left, n, full + i, used[i]))
            used[i] += n
            left -= n
            if used[i] < sizes[i]:
                heapq.heapreplace(open_, (cost + n + quadratic * n * n, i))
            else:
                heapq.heappop(open_)
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, limit: int = 1024, quadratic: float = 1 / 1024, group_tokens: int = 2_000_000
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``limit`` tokens.

    ``end_id`` follows each document. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every id lies in one piece, and pieces fill their sequence without gaps.

    Tasks pack groups of about ``group_tokens`` tokens as they read them, so texts
    are never shuffled. A null text counts as empty, a null ``doc_id`` stays null,
    and repeated rows are packed each on its own. ``limit`` is a power of two.
    """

    def packed(doc_ids: list[int | None], ids: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(i) // 4 for i in ids]
        rows = pack(lengths, limit, quadratic)
        columns = [
            pa.array([doc_ids[d] for d, *_ in rows], pa.int64()),
            pa.array([start for _, start, *_ in rows], pa.int64()),
            pa.array([ids[d][4 * start : 4 * (start + n)] for d, start, n, *_ in rows], pa.binary()),
            pa.array([lengths[d] for d, *_ in rows], pa.int64()),
            pa.array([first + s for *_, s, _ in rows], pa.int64()),
            pa.array([offset for *_, offset in rows], pa.int64()),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = boundary_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0
        for batch in slices(batches):
            keys, at = batch.column(0).to_pylist(), 0
            for texts in blocks(batch.column(1).to_pylist()):
                doc_ids += keys[at : at + len(texts)]
                at += len(texts)
                new = [i + end for i in encoder.encode(texts)]
                ids += new
                size += sum(map(len, new)) // 4
                if size >= group_tokens:
                    out = packed(doc_ids, ids, first)
                    yield out
                    first += size
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield packed(doc_ids, ids, first)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, PIECES)
