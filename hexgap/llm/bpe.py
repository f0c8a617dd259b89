"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that stand side by side in no token of the vocabulary
can never be merged, so a text may be cut between them. White space is such a
boundary everywhere, and so are many pairs inside words. The fragments between
cuts are encoded on their own, each distinct fragment once per task, and their
ids are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexgap.llm.tokens import INNER, NEXT, TextEncoder, blocks, byte_alphabet, slices


class BoundaryEncoder(TextEncoder):
    """Encoder that also cuts pre-tokens between bytes that no token of the vocabulary joins."""

    def __init__(self, path: str):
        import numpy as np

        super().__init__(path)
        byte = {c: b for b, c in byte_alphabet().items()}
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        tokens = [[byte[c] for c in t.removesuffix(self.suffix)] for t in self.vocabulary if t not in special]
        self.apart = np.ones((256, 256), bool)
        self.apart[: ord(INNER) + 1] = self.apart[:, : ord(INNER) + 1] = False
        for token in tokens:
            self.apart[token[:-1], token[1:]] = False
        self.cut_marks = [ord(m) for m in (INNER + NEXT if self.suffix else NEXT)]

    def fragments(self, data):
        import numpy as np

        cuts = np.flatnonzero(self.apart[data[:-1], data[1:]]) + 1
        return np.insert(data, np.repeat(cuts, len(self.cut_marks)), np.tile(np.array(self.cut_marks, np.uint8), len(cuts)))


@lru_cache(maxsize=1)
def boundary_encoder(path: str) -> BoundaryEncoder:
    """The encoder of ``path``, shared by the tasks that a Python worker runs."""
    return BoundaryEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, one row per input row, repeated rows too. A null text counts as
    empty and gives no ids; a null ``doc_id`` stays null. Other columns of
    ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder = boundary_encoder(path)
        for batch in slices(batches):
            at = 0
            for texts in blocks(batch.column(1).to_pylist()):
                ids = encoder.encode(texts)
                decoded = encoder.decode([np.frombuffer(i, "<u4").tolist() for i in ids])
                columns = [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])
                at += len(texts)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary, decoded string")
