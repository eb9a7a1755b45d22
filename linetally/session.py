"""Spark session settings and the shared work location.

On a cluster the session comes from ``spark-submit`` and already names a
shared ``spark.checkpoint.dir``; intermediate tables, round-trip outputs and
streaming checkpoints go under it.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _package_root() -> str:
    """Folder holding the ``linetally`` package, for local Python workers."""
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def local_session(
    cores: int = 8, app_name: str = "linetally", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on,
    UTC session time, web UI off; ``checkpoint_dir`` becomes its work folder."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.PYTHONPATH", _package_root())
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and state, from ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a new temporary folder
    is created and registered as the checkpoint folder.  A cluster session
    without the setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder; cluster jobs need one"
        )
    local = tempfile.mkdtemp(prefix="linetally-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the work folder for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for what a job keeps only while it runs.  It is deleted when the
    job ends, also if it fails."""
    path = fresh_path(spark, label)
    try:
        yield path
    finally:
        files, folder = hadoop_path(spark, path)
        files.delete(folder, True)


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) handles for ``path`` on its (possibly remote) file
    system, for metadata operations such as listing and small marker files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` made absolute and qualified with its file system scheme."""
    fs, hpath = hadoop_path(spark, path)
    return str(fs.makeQualified(hpath).toString())
