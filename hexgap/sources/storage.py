"""Named tables in a folder, shared work folders and bounded broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexgap.config import MAX_BROADCAST_ROWS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """Folder every executor can reach: ``spark.checkpoint.dir``, else the warehouse.

    The cluster names its shared checkpoint folder in ``spark.checkpoint.dir``;
    the session's warehouse is the fallback. Neither is set here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable shared folder for the outputs of ``job`` over the tables in ``data_dir``.

    The same job over the same inputs always lands in the same folder, so a
    re-run replaces its own earlier output (and a stream resumes its own
    checkpoint). The library version is part of the path, so a changed job
    never resumes a checkpoint written by another version.
    """
    from hexgap import __version__

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/hexgap/v{__version__}/{job}/{tag}"


def arrow_filesystem(path: str):
    """PyArrow's file system for a path that Spark uses, and the path within it.

    Spark's names for object stores (``s3a://``, ``s3n://``, ``gs://``) and mounted
    folders (``dbfs:/``) are translated; a scheme unknown to PyArrow raises
    a ValueError that names it.
    """
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    if "/" in scheme or not rest:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme == "dbfs":
        return fs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    uri = f"s3:{rest}" if scheme in ("s3a", "s3n") else path
    try:
        return fs.FileSystem.from_uri(uri)
    except (ValueError, NotImplementedError) as error:
        raise ValueError(f"PyArrow cannot open {scheme}:// paths such as {path}") from error


# Row counts already proven for a plan over a given set of files, per session.
_PROVEN_ROWS: dict[tuple, int] = {}


def proven_rows(df: DataFrame) -> int:
    """Row count of ``df``, counted once per session, plan and set of input files.

    Only plans that read files are remembered; anything else is counted each time.
    """
    try:
        files = tuple(sorted(df.inputFiles()))
        key = (id(df.sparkSession), df.semanticHash(), files)
    except Exception:
        return df.count()
    if not files:
        return df.count()
    if key not in _PROVEN_ROWS:
        _PROVEN_ROWS[key] = df.count()
    return _PROVEN_ROWS[key]


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner falls back to a
    shuffle join (which adaptive execution may still turn into a broadcast
    from measured sizes). The count is remembered for the same plan over the
    same files, so a dimension read by many queries is counted once.
    """
    if proven_rows(df) <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for small results read several times.

    Uses a reliable checkpoint in the session's checkpoint folder (shared by
    the cluster); without one, writes Parquet under the shared root and reads
    it back. Meant for results bounded by the grid or the zone list, not for
    trip-sized data.
    """
    spark = df.sparkSession
    try:
        has_dir = spark.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = False
    if has_dir:
        return df.checkpoint(eager=True)
    import uuid

    path = f"{shared_root(spark)}/hexgap/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
