"""Token ids in Arrow files of equal-length sequences, for random access without copying.

A folder holds pairs of Arrow files. ``*.tokens.arrow`` has columns ``ids`` and
``mask``, both fixed-size lists of ``length`` items in batches of ``BATCH``
sequences, so sequence ``i`` is row ``i % BATCH`` of batch ``i // BATCH`` and can
be read in place from a memory map. Documents follow one another; only the
last sequence of a file is padded, where its mask is false. ``*.documents.arrow``
says where each document begins. The ``files`` table lists the files in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexgap.llm.bpe import boundary_encoder
from hexgap.llm.tokens import blocks, slices
from hexgap.sources.storage import arrow_filesystem

BATCH = 256
FILES = "part int, path string, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes token ids to one file of equal-length sequences as they arrive."""

    def __init__(self, sink, length: int, item: pa.DataType):
        self.length, self.item = length, item
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list = []
        self.n_waiting = self.n_tokens = 0

    def add(self, ids) -> None:
        """Append the numpy array ``ids``."""
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        if self.n_waiting >= BATCH * self.length:
            self._write(self.n_waiting // (BATCH * self.length) * BATCH * self.length)

    def _write(self, count: int) -> None:
        import numpy as np

        every = np.concatenate(self.waiting)
        ids, rest = every[:count], every[count:]
        self.waiting, self.n_waiting = [rest], len(rest)
        padded = np.zeros(-(-count // self.length) * self.length, self.item.to_pandas_dtype())
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_table(pa.Table.from_arrays(lists, schema=self.schema), max_chunksize=BATCH)

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.file.close()


class SequenceReader:
    """Random access to the sequences and tokens of one file, in place where it can be mapped."""

    def __init__(self, path: str):
        from pyarrow import fs

        files, at = arrow_filesystem(path)
        source = pa.memory_map(at) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(at)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, i: int):
        """Ids and mask of sequence ``i``."""
        batch = self.file.get_batch(i // BATCH)
        return tuple(batch.column(c)[i % BATCH].values.to_numpy(zero_copy_only=c == 0) for c in (0, 1))

    def tokens(self, start: int, count: int):
        """``count`` ids from position ``start`` of the file."""
        import numpy as np

        per, parts = BATCH * self.length, []
        while count > 0:
            ids = self.file.get_batch(start // per).column(0).values.to_numpy()
            part = ids[start % per : start % per + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int, length: int = 1024) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order and write them under ``folder``.

    ``end_id`` follows each document. Returns the table of files: ``part`` (their
    order), ``path`` and ``n_tokens``. Rows with a null ``doc_id`` come first, rows
    that share a ``doc_id`` in the order of their texts; a null text counts as
    empty. A task run again writes new files, and only those of the run that
    finished are listed.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder = boundary_encoder(tokenizer)
        item = pa.uint16() if max(encoder.vocabulary.values()) < 2**16 else pa.uint32()
        end = np.array([end_id], item.to_pandas_dtype())
        files, root = arrow_filesystem(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        files.create_dir(root, recursive=True)
        with (
            files.open_output_stream(f"{root}/{name}.tokens.arrow") as tokens,
            files.open_output_stream(f"{root}/{name}.documents.arrow") as documents,
            pa.ipc.new_file(documents, DOCUMENTS) as index,
        ):
            writer = SequenceWriter(tokens, length, item)
            for batch in slices(batches):
                starts, counts = [], []
                for texts in blocks(batch.column(1).to_pylist()):
                    for ids in encoder.encode(texts):
                        starts.append(writer.n_tokens)
                        writer.add(np.frombuffer(ids, "<u4").astype(end.dtype))
                        writer.add(end)
                        counts.append(writer.n_tokens - starts[-1])
                index.write_batch(pa.record_batch([batch.column(0), pa.array(starts), pa.array(counts)], schema=DOCUMENTS))
            writer.close()
        if writer.n_tokens:
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([writer.n_tokens])], ["part", "path", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FILES).write.parquet(f"{folder}/files")
    return spark.read.schema(FILES).parquet(f"{folder}/files")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back from ``folder``: ``doc_id``, ``start`` among all ids, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Each file is read by a
    task of its own.
    """
    files = spark.read.schema(FILES).parquet(f"{folder}/files")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                reader = SequenceReader(f"{path}.tokens.arrow")
                store, at = arrow_filesystem(f"{path}.documents.arrow")
                with store.open_input_file(at) as source:
                    index = pa.ipc.open_file(source).read_all()
                for part in index.to_batches(max_chunksize=1000):
                    doc_ids, starts, counts = part.columns
                    ids = [reader.tokens(s, n).astype("<u4").tobytes() for s, n in zip(starts.to_pylist(), counts.to_pylist(), strict=True)]
                    columns = [doc_ids, pa.array([s + offset for s in starts.to_pylist()], pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    return placed.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, ids binary")
