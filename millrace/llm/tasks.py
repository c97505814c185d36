"""What operators that run Python inside tasks have in common."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PACKAGE = Path(__file__).resolve().parent.parent
_shipped: set[str] = set()
_held: dict[Any, Any] = {}
#: Texts handed to Python at a time.  By default Spark hands over 10,000 rows, however long they are.
_BATCH_BYTES = 2 << 20


def ship_code(spark: SparkSession) -> None:
    """Let tasks import this library even if the session was started without it, and keep their batches small.

    Spark sends the package once per application to every executor, also to those that join later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    context = spark.sparkContext
    if context.applicationId in _shipped or not _PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="millrace-")) / "millrace_code.zip"
    with zipfile.ZipFile(archive, "w") as code:
        for source in _PACKAGE.rglob("*.py"):
            code.write(source, source.relative_to(_PACKAGE.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def hold(name: Any, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps for its next tasks: one thing at a time, so that later operators find the memory free."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def let_go() -> None:
    """Give up what this worker kept for another operator."""
    _held.clear()


def schema_with(rows: DataFrame, added: str) -> StructType:
    """The columns of the rows followed by the added ones, which may hold nulls."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(added).fields])
