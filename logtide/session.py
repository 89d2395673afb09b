"""Session settings and shared working folders.

All jobs compute event times in UTC, so they pin the session time zone. Folders that must be
visible to every executor (stream checkpoints, staged outputs, lineage cuts) are created under
the cluster's ``spark.checkpoint.dir``; only when that is unset (local runs, tests) does the
session get a checkpoint folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every time text in this package is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory. Only a local-mode session, where driver
    and executors share one machine, may have neither: it gets a folder of its own, which is
    what local runs and tests need. A cluster session without one is refused, since a folder
    on the driver's disk is invisible to executors and lost with the driver.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="logtide-checkpoint-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark reads it from."""
    hpath, fs = filesystem(spark, path)
    return fs.makeQualified(hpath).toString()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root, for one run of one job."""
    path = qualified(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    hpath, fs = filesystem(spark, path)
    fs.mkdirs(hpath)
    return path


def filesystem(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system holds it."""
    hpath, fs = filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path`` (empty when it does not exist)."""
    hpath, fs = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run, with all it holds."""
    hpath, fs = filesystem(spark, path)
    fs.delete(hpath, True)
