"""GeoParquet street files: lines as little-endian WKB with a ``geo`` footer.

Spark's Parquet writer cannot add the ``geo`` key to a file footer, so each
task encodes its partition's lines to WKB with NumPy and writes one file with
PyArrow. File names derive from the partition id, so a retried task rewrites
the same file instead of adding a copy. Reading decodes WKB back to vertex
arrays batch by batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hexgap.sources.storage import arrow_filesystem

POINT_TYPE = pa.struct([("lng", pa.float64()), ("lat", pa.float64())])
_HEADER = np.dtype([("order", "u1"), ("kind", "<u4"), ("count", "<u4")])
_LINESTRING = 2


# EPSG:4326 as a PROJJSON object, which GeoParquet asks for.
WGS84 = {
    "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json",
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {"name": "WGS 84", "semi_major_axis": 6378137, "inverse_flattening": 298.257223563},
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {"name": "Geodetic latitude", "abbreviation": "Lat", "direction": "north", "unit": "degree"},
            {"name": "Geodetic longitude", "abbreviation": "Lon", "direction": "east", "unit": "degree"},
        ],
    },
    "id": {"authority": "EPSG", "code": 4326},
}
STORED = "osm_id bigint, highway string, name string, geometry binary"


def geo_metadata(column: str = "geometry") -> dict:
    """GeoParquet 1.0 file metadata for one WKB LineString column in EPSG:4326."""
    return {
        "version": "1.0.0",
        "primary_column": column,
        "columns": {column: {"encoding": "WKB", "geometry_types": ["LineString"], "crs": WGS84}},
    }


def encode_wkb(lines: pa.ListArray) -> pa.BinaryArray:
    """WKB LineStrings of a list<struct<lng, lat>> array, vectorised over the batch."""
    counts = np.diff(lines.offsets.to_numpy()).astype(np.int64)
    flat = lines.flatten()
    xy = np.empty((len(flat), 2), dtype="<f8")
    xy[:, 0] = flat.field("lng").to_numpy(zero_copy_only=False)
    xy[:, 1] = flat.field("lat").to_numpy(zero_copy_only=False)
    sizes = 9 + 16 * counts
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    buf = np.zeros(int(offsets[-1]), dtype=np.uint8)
    header = np.zeros(len(counts), dtype=_HEADER)
    header["order"], header["kind"], header["count"] = 1, _LINESTRING, counts
    hpos = offsets[:-1, None] + np.arange(9)
    buf[hpos] = header.view(np.uint8).reshape(-1, 9)
    if len(flat):
        row_of_point = np.repeat(np.arange(len(counts)), counts)
        first_point = np.repeat(np.cumsum(counts) - counts, counts)
        k = np.arange(len(flat)) - first_point
        ppos = (offsets[:-1][row_of_point] + 9 + 16 * k)[:, None] + np.arange(16)
        buf[ppos] = xy.view(np.uint8).reshape(-1, 16)
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(buf)])


def decode_wkb(blobs: pa.Array) -> pa.ListArray:
    """Vertex arrays of little-endian WKB LineStrings."""
    blobs = blobs.cast(pa.large_binary())
    _, offset_buf, data_buf = blobs.buffers()
    offsets = np.frombuffer(offset_buf, dtype=np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    starts = offsets[:-1]
    cnt_bytes = data[(starts + 5)[:, None] + np.arange(4)]
    counts = cnt_bytes.copy().view("<u4").reshape(-1).astype(np.int64)
    total = int(counts.sum())
    row_of_point = np.repeat(np.arange(len(counts)), counts)
    first_point = np.repeat(np.cumsum(counts) - counts, counts)
    k = np.arange(total) - first_point
    ppos = (starts[row_of_point] + 9 + 16 * k)[:, None] + np.arange(16)
    xy = data[ppos].copy().view("<f8").reshape(-1, 2) if total else np.zeros((0, 2))
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], fields=list(POINT_TYPE))
    list_offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=list_offsets[1:])
    return pa.ListArray.from_arrays(pa.array(list_offsets), points)


def _writer(path: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        filesystem, root = arrow_filesystem(path)
        target = f"{root}/part-{part:05d}.parquet"
        writer = None
        rows = 0
        for batch in batches:
            table = pa.table(
                {
                    "osm_id": batch.column("osm_id"),
                    "highway": batch.column("highway"),
                    "name": batch.column("name"),
                    "geometry": encode_wkb(batch.column("line")),
                }
            )
            if writer is None:
                schema = table.schema.with_metadata({b"geo": json.dumps(geo_metadata()).encode()})
                writer = pq.ParquetWriter(target, schema, filesystem=filesystem, compression="zstd")
            writer.write_table(table.cast(writer.schema))
            rows += len(table)
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array([target]), pa.array([rows], pa.int64())], names=["file", "rows"])

    return write


def write_street_geoparquet(streets: DataFrame, path: str) -> DataFrame:
    """Write streets (``osm_id``, ``highway``, ``name``, ``line``) as GeoParquet under a new folder ``path``.

    Returns the per-file row counts as a DataFrame (already computed).
    """
    from pyarrow import fs

    filesystem, root = arrow_filesystem(path)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"street file folder already exists: {path}")
    filesystem.create_dir(root, recursive=True)
    cols = streets.select("osm_id", "highway", "name", "line")
    written = cols.mapInArrow(_writer(path), "file string, rows long")
    return cols.sparkSession.createDataFrame(written.collect(), "file string, rows long")


def read_street_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoParquet street file back to (osm_id, highway, name, line)."""
    raw = spark.read.schema(STORED).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch(
                [b.column("osm_id"), b.column("highway"), b.column("name"), decode_wkb(b.column("geometry"))],
                names=["osm_id", "highway", "name", "line"],
            )

    return raw.mapInArrow(decode, "osm_id bigint, highway string, name string, line array<struct<lng:double,lat:double>>")


def parquet_footer_metadata(path: str) -> dict:
    """The ``geo`` footer of every file under ``path``, keyed by file (for audits)."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    filesystem, root = arrow_filesystem(path)
    out = {}
    for info in filesystem.get_file_info(fs.FileSelector(root)):
        if info.base_name.endswith(".parquet"):
            meta = pq.read_metadata(info.path, filesystem=filesystem).metadata or {}
            out[info.path] = json.loads(meta.get(b"geo", b"null"))
    return out

