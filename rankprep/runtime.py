"""Session and storage helpers shared by jobs, the command line and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# Settings every job relies on: adaptive execution re-plans joins and partition counts from
# runtime sizes, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "rankprep", shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UI off, UTC clock)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and progress logs.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder of its own; a cluster session must
    name a shared folder, because executors on other machines cannot see a local one.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None:
        directory = context.getCheckpointDir() or directory
    if directory:
        return directory.rstrip("/")
    if context is None or not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    directory = tempfile.mkdtemp(prefix="rankprep-work-")
    context.setCheckpointDir(directory)
    return (context.getCheckpointDir() or directory).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder (created by whoever writes to it)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and return the table read from it.

    Later steps then start from files that every executor can read: a lost executor costs a
    reread, and a table that several branches use is computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_glob(path: str) -> str:
    """A path the file stream source accepts.

    The stream source lists a folder; a table kept as a single file is turned into a glob
    that matches exactly that file.
    """
    if "://" in path and not path.startswith("file:"):
        return path
    local = path[5:] if path.startswith("file:") else path
    if os.path.isdir(local) or any(ch in local for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a parquet table, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
