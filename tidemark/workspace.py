"""Session-level helpers: shared scratch folders and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and working stores.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). On a local master with no
    checkpoint directory set, a fresh temporary folder is created and installed as the checkpoint
    directory; on a cluster an unset directory is an error, since executors need a shared path.
    Sessions without a classic Spark context (Spark Connect) use the setting directly.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = sc.getCheckpointDir()
    if root is None and configured:
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def append_rows(rows: DataFrame, log: str) -> None:
    """Add rows to a log folder. Several jobs may do so at once, as each writes a folder of its own in it."""
    rows.write.parquet(f"{log}/{uuid.uuid4().hex}")


def read_log(spark: SparkSession, log: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows that were ever added to a log folder."""
    reader = spark.read.option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema else reader).parquet(log)


def qualified(spark: SparkSession, path: str):
    """A path as Hadoop writes it in full, and its file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(at), system


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run wrote its final place, where nothing may be yet. It appears there whole."""
    (at, system), (to, _) = qualified(spark, source), qualified(spark, target)
    system.mkdirs(to.getParent())
    if system.exists(to) or not system.rename(at, to):
        raise FileExistsError(f"{source} can't be moved to {target}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table under the shared root: made once, of known size, safe from lost executors."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
