"""Seeded, repeatable randomness.

Each value is a pure function of a seed and a row key: the first 15 hex digits of
``md5("<seed>:<key>")`` read as an integer, reduced into the wanted range.  Retries,
re-partitioning and reruns therefore give identical values, unlike ``rand()``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, key: Column) -> Column:
    """A non-negative 60-bit integer fixed by ``seed`` and ``key`` (any column, cast to text)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(seed, key: Column, low: int, high: int) -> Column:
    """An integer in ``low..high`` (both ends possible), fixed by seed and key."""
    return (F.lit(low) + F.pmod(seeded_hash(seed, key), F.lit(high - low + 1))).cast("int")


def in_utc(moment: _dt.datetime) -> _dt.datetime:
    """The moment with an explicit UTC zone, so that the machine's own zone never matters."""
    return moment.astimezone(_dt.timezone.utc) if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc)


def uniform_second(seed, key: Column, start: _dt.datetime, end: _dt.datetime) -> Column:
    """A whole-second timestamp (no zone) in ``start..end`` inclusive, fixed by seed and key."""
    span = int((end - start).total_seconds())
    offset = F.pmod(seeded_hash(seed, key), F.lit(span + 1))
    return F.timestamp_add("SECOND", offset, F.lit(in_utc(start)).cast("timestamp_ntz"))
