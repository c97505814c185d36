"""Session settings the jobs depend on, and where a run keeps its files.

Results depend on two session settings: the time zone (dates are derived from UTC instants) and
ANSI mode (strict casts raise instead of silently truncating).  ``prepare`` sets both.

Every job that writes something gets a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only a local-mode session without that setting, as in tests, gets a
folder under the system temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: UTC session time zone and ANSI SQL semantics."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    # Of a field that a JSON object repeats, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a temporary folder of its own; on a
    cluster a machine-local folder would not be seen by the executors, so the setting is
    required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="millrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/millrace/{job}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, job: str, location: str) -> str:
    """Create a fresh catalog database for one run of ``job``, stored under ``location``."""
    name = re.sub(r"[^a-z0-9_]", "_", f"{job}_{uuid.uuid4().hex[:10]}".lower())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (any Hadoop URI) exists."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a single file rather than a folder."""
    hpath, fs = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
