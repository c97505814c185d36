"""Statistics of a message log with Kafka's columns (topic, partition, offset, timestamp...).

Redelivered copies share (topic, partition, offset).  "Late" messages have a timestamp earlier
than some message at a lower offset of the same partition, i.e. below the running maximum.
A topic partition can hold a large share of all rows, so the running maximum is computed in
offset chunks: each chunk's own window is bounded by the chunk size, and the maximum of all
earlier chunks comes from a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def per_message(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its copy count and timestamp."""
    return log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts")
    )


def late_flags(messages: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``messages`` (from ``per_message``) with ``late``: timestamp below the running maximum."""
    m = messages.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    chunk_max = m.groupBy("topic", "partition", "_chunk").agg(F.max("ts").alias("_cmax"))
    earlier_chunks = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("topic", "partition", "_chunk", F.max("_cmax").over(earlier_chunks).alias("_prior"))
    inside = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    # One row per chunk of a million offsets; adaptive execution broadcasts it when it is small
    # at run time and falls back to a shuffle join otherwise.
    flagged = m.withColumn("_inside", F.max("ts").over(inside)).join(prior, ["topic", "partition", "_chunk"], "left")
    before = F.greatest(F.col("_inside"), F.col("_prior"))
    return flagged.select(
        "topic", "partition", "offset", "copies", "ts", F.coalesce(F.col("ts") < before, F.lit(False)).alias("late")
    )


def partition_stats(log: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per (topic, partition): rows, messages, redeliveries, offset and time range, gaps, late."""
    flagged = late_flags(per_message(log), chunk)
    stats = flagged.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if("late").cast("bigint").alias("late"),
    )
    return stats.select(
        "topic",
        "partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
        "late",
    )
