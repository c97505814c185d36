"""Row filters and small relational helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def at_least(df: DataFrame, column: str, bound: int) -> DataFrame:
    """Rows whose text ``column``, read as a 64-bit integer, is at least ``bound``.

    The cast is strict (ANSI): text that is not an integer fails the job instead of being
    dropped, so bad input is never silently filtered away.
    """
    return df.where(F.col(column).cast("bigint") >= F.lit(bound))


def starts_with(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive; pushed to Parquet scans)."""
    return df.where(F.col(column).startswith(prefix))


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column missing on one side is NULL."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def preview(df: DataFrame, n: int = 10) -> list:
    """Up to ``n`` rows for a look at the data (any rows; no ordering is implied)."""
    return df.limit(n).collect()
