"""Outputs that a later run replaces as a whole.

An output folder holds one folder per version.  A version counts only once it is published, which is the
last step of writing it, so readers see the previous version until then, also if a run fails halfway.
Publishing creates an empty marker file, which storage systems do in one step.  Earlier versions stay in
place for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from millrace.session import hadoop_path

_MARKERS = "_published"


def new_version(path: str, number: int) -> str:
    """A folder for version ``number`` of the output at ``path``; nothing is created yet."""
    return f"{path.rstrip('/')}/{number:012d}-{uuid.uuid4().hex[:12]}"


def next_version(spark: SparkSession, path: str) -> str:
    """A folder for the version after the one published last."""
    last = current_version(spark, path)
    return new_version(path, int(last.rpartition("/")[2].partition("-")[0]) + 1 if last else 1)


def publish_version(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one."""
    path, _, name = version.rpartition("/")
    marker, files = hadoop_path(spark, f"{path}/{_MARKERS}/{name}")
    files.create(marker, False).close()


def current_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder of the latest published version, or of the latest with a number below ``before``."""
    markers, files = hadoop_path(spark, f"{path.rstrip('/')}/{_MARKERS}")
    if not files.exists(markers):
        return None
    names = [status.getPath().getName() for status in files.listStatus(markers)]
    names = [name for name in names if before is None or int(name.partition("-")[0]) < before]
    return f"{path.rstrip('/')}/{max(names)}" if names else None
