"""Partition keys for partitioned copies, and a reader that prunes partitions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.randomness import in_utc


def range_bucket(value: Column, start: int, end: int, step: int) -> Column:
    """``floor((value - start) / step)`` for ``start <= value < end``; NULL or outside is -1."""
    inside = (value >= start) & (value < end)
    return F.when(inside, F.floor((value - F.lit(start)) / F.lit(step))).otherwise(F.lit(-1)).cast("int")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def read_time_range(
    table: DataFrame, ts_col: str, day_col: str, start: _dt.datetime, end: _dt.datetime
) -> DataFrame:
    """Rows with ``start <= ts < end`` from a table partitioned by the day of ``ts``.

    A filter on the timestamp alone cannot prune day folders, so the matching day range is
    added as a second predicate on the partition column.  Times without a zone are in UTC.
    """
    start, end = in_utc(start), in_utc(end)
    return table.where(
        (F.col(ts_col) >= F.lit(start))
        & (F.col(ts_col) < F.lit(end))
        & (F.col(day_col) >= F.lit(start.date()))
        & (F.col(day_col) <= F.lit((end - _dt.timedelta(microseconds=1)).date()))
    )
