"""Grouped totals, counts, ranked top-k, and approximate summaries.

All aggregates here are decomposable, so Spark computes partial results before the shuffle
(map-side combine): a key that holds a large share of the rows costs one partial row per task,
not a hot reducer.  Top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-task top-k
followed by a single merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: Column, name: str, count_col: str = "count") -> DataFrame:
    """Rows per value of a computed key, NULL forming its own group."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_col))


def sum_by_keys(df: DataFrame, keys: Sequence[str], measure: Column, total_col: str = "total_count") -> DataFrame:
    """``sum(measure)`` per composite key; NULL measures are ignored, an all-NULL group is NULL."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(total_col))


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` (which should end in unique tie-breaks), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the distributed top-k.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def approx_quantiles(df: DataFrame, key: str, value: Column, quantiles: dict[str, float], size: int = 4096, count_col: str = "n") -> DataFrame:
    """Per ``key``: the exact count of non-NULL whole numbers and approximate quantiles of them.

    Each task keeps a mergeable KLL sketch per key, which holds about ``size`` of the values themselves,
    so all returned values occur in the data.  Their ranks are off by about a thousandth of the group.
    """
    agg = df.where(value.isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_col),
        F.kll_sketch_agg_bigint(value, F.lit(size)).alias("_sketch"),
    )
    found = agg.select(key, count_col, F.kll_sketch_get_quantile_bigint("_sketch", F.array(*map(F.lit, quantiles.values()))).alias("_q"))
    return found.select(key, count_col, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def approx_distinct(df: DataFrame, key: str, value: Column, rows_col: str, distinct_col: str, lg_config_k: int = 16) -> DataFrame:
    """Per ``key``: exact row count and an HLL sketch estimate of distinct non-NULL values.

    Each task builds one mergeable sketch per key (2^lg_config_k buckets, about 0.4% standard
    error at 16, exact for small counts); only the sketches are shuffled.  A key with no
    non-NULL value gives 0.
    """
    # Sketches ignore empty values, so every value gets a byte in front.
    marked = F.concat(F.unhex(F.lit("00")), value.cast("string").cast("binary"))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(rows_col),
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)).cast("bigint").alias(distinct_col),
    )


def heavy_hitters(df: DataFrame, item: str, weight: Column, phi: float, total_col: str = "est_total") -> DataFrame:
    """Items whose summed weight is at least ``phi`` of the grand total.

    The per-item totals are exact (partial sums before the shuffle), so the result meets any
    error bound; the grand total is a scalar subquery evaluated once.
    """
    totals = df.groupBy(item).agg(F.sum(weight).alias(total_col))
    grand = df.agg(F.sum(weight)).scalar()
    return totals.where(F.col(total_col) >= F.lit(phi) * grand)
