"""Where jobs keep their intermediate and output folders, and small file-system checks.

Jobs write under the shared checkpoint folder named by ``spark.checkpoint.dir`` so every
executor of a cluster sees the same files. Only when that setting is missing on a local
session (tests, a laptop) is a private folder created and registered as the checkpoint
folder; on a cluster a missing setting is an error, because a machine-local folder would
be invisible to the other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="deflator-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder, e.g. ``work_dir(spark, "etl", run)``."""
    return "/".join([checkpoint_root(spark), "deflator", *parts])


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_dir`, but the same in every session with the same ``spark.checkpoint.dir``;
    Spark gives each session its own folder under that setting."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "deflator", *parts])


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system that holds it."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir`, one per call."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark's file sources report (``file:/...``)."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file; None if there is no such file."""
    return spark.read.text(path).first()[0] if exists(spark, path) else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace a small text file of one line."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    stream.write(text.encode())
    stream.close()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A text that changes when a file of ``paths`` (files or folders) is added, replaced or removed.

    Spark lists the files with their sizes and times; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    parts = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "-".join(map(str, parts))


def cut_lineage(df: DataFrame, name: str = "lineage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back,
    so later stages and task retries read the table instead of recomputing its whole plan.

    A written table is computed once; ``Dataset.checkpoint`` would compute the plan a second
    time to write it unless it were also cached in executor memory.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
