"""Data tests over a model: each returns its failing rows, and a summary row per test.

A test passes when it returns no rows.  One pass over a model marks each row with the tests that it
fails; those rows can be stored, and the summary counts them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def unique_failures(df: DataFrame, column: str, count_col: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def outside_range(value: Column, low, high) -> Column:
    """True when ``value`` is NULL or outside ``low..high`` (the bounds themselves pass)."""
    return ~F.coalesce(value.between(low, high), F.lit(False))


def expect_failures(df: DataFrame, failing: Column) -> DataFrame:
    """Rows for which a custom test predicate ``failing`` is true."""
    return df.where(failing)


@dataclass(frozen=True)
class Check:
    """One data test: ``kind`` is ``not_null``, ``unique`` or a custom name with a predicate."""

    model: str
    kind: str
    column: str
    failing: Column | None = None


def failing_rows(frame: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The model's rows that fail any of its checks, with ``failed_tests``, such as ``unique(id)``."""
    marks, marked = [], frame
    for place, check in enumerate(checks):
        if check.kind == "unique":
            repeated = unique_failures(frame, check.column).select(F.col(check.column).alias(f"_repeated{place}"))
            marked = marked.join(repeated, F.col(check.column) == F.col(f"_repeated{place}"), "left")
            failing = F.col(f"_repeated{place}").isNotNull()
        else:
            failing = F.col(check.column).isNull() if check.kind == "not_null" else check.failing
        marks.append(F.when(failing, F.lit(f"{check.kind}({check.column})")))
    return marked.select(*frame.columns, F.array_compact(F.array(*marks)).alias("failed_tests")).where(F.size("failed_tests") > 0)


def summarize(spark: SparkSession, models: dict[str, DataFrame], checks: Sequence[Check], failures_dir: str | None = None) -> DataFrame:
    """One row per check with its failure count and verdict.

    A uniqueness test counts repeated values, the others count rows.  With ``failures_dir`` the failing
    rows of each model are stored as ``<model>.parquet`` in that folder (see ``failing_rows``).
    """
    parts: list[DataFrame] = []
    for model, frame in models.items():
        own = [check for check in checks if check.model == model]
        if not own:
            continue
        failing = failing_rows(frame, own)
        if failures_dir:
            failing.write.parquet(f"{failures_dir}/{model}.parquet")
            failing = spark.read.schema(failing.schema).parquet(f"{failures_dir}/{model}.parquet")
        counts = []
        for place, check in enumerate(own):
            failed = F.array_contains("failed_tests", f"{check.kind}({check.column})")
            count = F.count_distinct(F.when(failed, F.col(check.column))) if check.kind == "unique" else F.count_if(failed)
            counts.append(count.alias(f"_{place}"))
        rows = [
            F.struct(F.lit(check.model).alias("model"), F.lit(check.kind).alias("test"), F.lit(check.column).alias("column"), F.col(f"_{place}").alias("failures"))
            for place, check in enumerate(own)
        ]
        parts.append(failing.agg(*counts).select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)
