"""Publishing rows as messages.

Rows are sent from the executors, never gathered on the driver.  ``publish`` takes key and
value columns; ``order_by`` keeps the messages of each key in that order.  For Kafka the rows
are hash-partitioned by key and sorted, and the producer is idempotent with all replicas
acknowledging, so a retried send neither duplicates nor reorders a key's messages and a failed
send fails the task.  For a message log, offsets are assigned per topic partition in that
order, continuing after the offsets already in the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ids import with_positions
from millrace.session import path_exists
from millrace.sources.topics import LOG_SCHEMA, KafkaCluster, MessageLog

ORDERED_PRODUCER = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.max.in.flight.requests.per.connection": "1",
}


def publish(
    df: DataFrame,
    target,
    topic: str,
    value: Column,
    key: Column | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame | None:
    """Publish one message per row of ``df``; for a message log, return the written messages.
    """
    key_col = (key.cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key")
    msgs = df.select(key_col, value.cast("binary").alias("value"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    order_cols = [f"_o{i}" for i in range(len(order_by))]
    if isinstance(target, KafkaCluster):
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Messages without a key have no order to keep, so they stay where they are.
        arranged = msgs if key is None else msgs.repartition(partitions, "key").sortWithinPartitions("key", *order_cols)
        (arranged.select("key", "value").write.format("kafka")
         .options(**target.reader_options()).options(**ORDERED_PRODUCER)
         .option("topic", topic).save())
        return None
    return _append_to_log(msgs, target, topic, order_cols)


def _append_to_log(msgs: DataFrame, log: MessageLog, topic: str, order_cols: list[str]) -> DataFrame:
    spark = msgs.sparkSession
    if log.partitions > 1:
        part = F.when(F.col("key").isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in order_cols] or [F.col("value")]), F.lit(log.partitions)))
        part = part.otherwise(F.pmod(F.xxhash64("key"), F.lit(log.partitions)))
    else:
        part = F.lit(0)
    placed = msgs.withColumn("partition", part.cast("int"))
    next_offsets = None
    if path_exists(spark, log.path):
        existing = spark.read.schema(LOG_SCHEMA).parquet(log.path).where(F.col("topic") == topic)
        next_offsets = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
    # One partition needs no per-partition restart, so the numbering stays in the JVM.
    groups = ["partition"] if log.partitions > 1 else []
    positioned = with_positions(placed, order_cols or ["value"], group_cols=groups, col="_pos", start=0)
    if next_offsets is not None:
        # One row per topic partition.
        positioned = positioned.join(F.broadcast(next_offsets), "partition", "left")
        offset = F.coalesce(F.col("_next"), F.lit(0)) + F.col("_pos")
    else:
        offset = F.col("_pos")
    out = positioned.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        offset.cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(log.path)
    return spark.read.schema(LOG_SCHEMA).parquet(log.path).where(F.col("topic") == topic)
