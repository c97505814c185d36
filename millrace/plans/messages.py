"""Message log jobs: partitioned copies, audits, de-duplication, statistics, and the metrics
and key-value topics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import is_json_object, is_valid_utf8_bytes, json_integer, json_number, json_text, json_value, utf8_text
from millrace.operators.aggregates import approx_distinct
from millrace.operators.partitioning import read_time_range, utc_day
from millrace.operators.topic_stats import partition_stats
from millrace.session import run_database, run_dir
from millrace.sinks.files import read_csv
from millrace.sinks.tables import partitioned_copy
from millrace.sources.tables import read_table, table_path
from millrace.sources.topics import LOG_SCHEMA, MessageLog, read_topic, read_topic_stream
from millrace.streaming.merge import keep_newest, read_stored
from millrace.streaming.runs import csv_console_sink, dedup_stream, keep_state_on_disk, run_until_caught_up

KV_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
LATEST_SCHEMA = "key string, value string, partition int, offset bigint, updated_at timestamp"
HOURLY_SCHEMA = (
    "hour timestamp, host string, readings bigint, avg_cpu double, max_cpu double, avg_memory double, max_memory double, batch bigint"
)
EVENT_SCHEMA = (
    "partition int, offset bigint, event_time timestamp, event_id bigint, user_id bigint, event_type string, "
    "name string, email string, known boolean, value binary, readable boolean"
)


def _log(tables_dir: str) -> MessageLog:
    return MessageLog(table_path(tables_dir, "topic_messages"))


def day_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the message log into a table partitioned by the UTC day of the message time.

    Rows without a time are dropped; an existing table fails the job.  Read it back with
    ``operators.partitioning.read_time_range`` to prune day folders on a time filter.
    """
    out = run_dir(spark, "messages_day_partition")
    db = run_database(spark, "messages_day_partition", f"{out}/db")
    log = read_table(spark, tables_dir, "topic_messages")
    dated = log.where(F.col("timestamp").isNotNull()).withColumn("day", utc_day(F.col("timestamp")))
    partitioned_copy(dated, f"{db}.messages_by_day", f"{out}/db/messages_by_day", ["day"], spread_cols=[F.col("timestamp")])
    return spark.table(f"{db}.messages_by_day")


def utf8_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose non-NULL value is not well-formed UTF-8."""
    log = read_table(spark, tables_dir, "topic_messages")
    bad = F.col("value").isNotNull() & ~is_valid_utf8_bytes(F.col("value"))
    return log.where(bad).select("topic", "partition", "offset")


def replay_dedup(spark: SparkSession, tables_dir: str, watermark: tuple[str, str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), computed as a checkpointed stream.

    The set of seen offsets lives in the stream's state, so a restart from the checkpoint
    adds no row twice.  The state is kept on disk; pass ``watermark`` to bound it.  Returns the
    de-duplicated log as written by the file sink.
    """
    out = run_dir(spark, "topic_replay_dedup")
    keep_state_on_disk(spark)
    stream = read_topic_stream(spark, _log(tables_dir), None)
    unique = dedup_stream(stream, ["topic", "partition", "offset"], watermark)
    query = (
        unique.writeStream.format("parquet")
        .option("path", f"{out}/dedup")
        .option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/dedup")


def time_range_read(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.datetime = _dt.datetime(2024, 6, 10),
    end: _dt.datetime = _dt.datetime(2024, 6, 12),
) -> DataFrame:
    """Messages with ``start <= timestamp < end`` read from the day-partitioned copy; only the
    day folders in that range are scanned."""
    copy = day_partition(spark, tables_dir)
    return read_time_range(copy, "timestamp", "day", start, end).drop("day")


def per_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, messages, redeliveries, offset and time range, gaps, late."""
    return partition_stats(read_table(spark, tables_dir, "topic_messages"))


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: exact row count and estimated number of distinct non-NULL keys."""
    log = read_table(spark, tables_dir, "topic_messages").select("topic", "key")
    return approx_distinct(log, "topic", F.col("key"), "rows", "approx_keys")


def metrics_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics topic from the earliest offset: text, and CPU and memory readings when the
    message is a JSON object holding them as numbers."""
    log = read_topic(spark, _log(tables_dir), "metrics")
    texts = log.select("partition", "offset", utf8_text(F.col("value")).alias("text"))
    parsed = texts.withColumn("_v", json_value(F.col("text")))
    return parsed.select(
        "partition",
        "offset",
        "text",
        json_number(F.col("_v"), "$.cpu_percent").alias("cpu_percent"),
        json_number(F.col("_v"), "$.memory_percent").alias("memory_percent"),
    )


def json_field_presence(messages: DataFrame, field: str) -> DataFrame:
    """Per message: whether its JSON object names ``field`` (a null value still counts as
    present) and the field's text where present; messages that are not JSON objects say False."""
    text = utf8_text(F.col("value"))
    keyed = messages.select("partition", "offset", text.alias("_t")).withColumn("_keys", F.json_object_keys("_t"))
    has = F.coalesce(F.array_contains(F.col("_keys"), field), F.lit(False))
    value = F.when(has, F.get_json_object(F.col("_t"), f"$['{field}']"))
    return keyed.select("partition", "offset", has.alias("has_field"), value.alias("value"))


def events_field_presence(spark: SparkSession, tables_dir: str, field: str = "address") -> DataFrame:
    """Field presence of ``field`` in the events topic's JSON messages, from the earliest offset."""
    return json_field_presence(read_topic(spark, _log(tables_dir), "events"), field)


def kv_payload(stream: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload key and value of key-value messages, then the columns in ``keep``; anything not a JSON object is skipped."""
    valid = F.col("value").isNotNull() & is_valid_utf8_bytes(F.col("value"))
    text = F.col("value").cast("string")
    objects = stream.where(valid & is_json_object(text))
    parsed = objects.select(F.from_json(text, KV_SCHEMA).alias("_p"), *keep)
    return parsed.select(F.col("_p.key").alias("key"), F.col("_p.value").alias("value"), *keep)


def kv_stream_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the key-value topic to CSV files and the console, checkpointed; returns the rows
    the CSV files hold."""
    out = run_dir(spark, "kv_stream_passthrough")
    stream = read_topic_stream(spark, _log(tables_dir), "kv")
    run_until_caught_up(kv_payload(stream), f"{out}/checkpoint", csv_console_sink(f"{out}/csv", header=False))
    return read_csv(spark, f"{out}/csv/batch-*", KV_SCHEMA, header=False, keep_empty_strings=True, check_header=False)


def latest_by_key(spark: SparkSession, tables_dir: str, source=None, out: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored table with the newest value of every payload key, fed by the key-value topic.

    The message with the largest offset counts, then the largest partition, whatever its time.  Running
    again with the same ``out`` goes on where the last run ended.  Returns the stored rows.
    """
    out = out or run_dir(spark, "kv_latest_table")
    stream = read_topic_stream(spark, source or _log(tables_dir), "kv", max_per_trigger=max_per_trigger)
    payload = kv_payload(stream, ("partition", "offset", "timestamp")).where(F.col("key").isNotNull()).withColumnRenamed("timestamp", "updated_at")
    run_until_caught_up(payload, f"{out}/checkpoint", keep_newest(f"{out}/table", ["key"], ["offset", "partition"]))
    return read_stored(spark, f"{out}/table", LATEST_SCHEMA)


def hourly_readings(messages: DataFrame) -> DataFrame:
    """Readings, averages and maxima per UTC hour of the message time and host.

    A reading is a JSON object with a number for CPU or memory.  On a stream the groups stay open for
    ever, so late messages still count.
    """
    parsed = messages.select("timestamp", json_value(utf8_text(F.col("value"))).alias("_v"))
    readings = parsed.select(
        F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000))).alias("hour"),
        json_text(F.col("_v"), "$.host").alias("host"),
        json_number(F.col("_v"), "$.cpu_percent").alias("cpu"),
        json_number(F.col("_v"), "$.memory_percent").alias("memory"),
    ).where(F.col("cpu").isNotNull() | F.col("memory").isNotNull())
    return readings.groupBy("hour", "host").agg(
        F.count("*").alias("readings"),
        F.avg("cpu").alias("avg_cpu"),
        F.max("cpu").alias("max_cpu"),
        F.avg("memory").alias("avg_memory"),
        F.max("memory").alias("max_memory"),
    )


def metrics_by_hour(spark: SparkSession, tables_dir: str, source=None, out: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Stream the metrics topic into hourly figures per host, late messages included.

    The stream's state holds every group and every offset seen, so copies count once.  Each batch stores
    the groups it changed.  Running again with the same ``out`` goes on where the last run ended.
    """
    out = out or run_dir(spark, "metrics_hourly_by_host")
    keep_state_on_disk(spark)
    stream = read_topic_stream(spark, source or _log(tables_dir), "metrics", max_per_trigger=max_per_trigger)
    store = keep_newest(f"{out}/table", ["hour", "host"], ["batch"])

    def store_changed(batch: DataFrame, batch_id: int) -> None:
        store(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_until_caught_up(hourly_readings(dedup_stream(stream, ["partition", "offset"])), f"{out}/checkpoint", store_changed, output_mode="update")
    return read_stored(spark, f"{out}/table", HOURLY_SCHEMA).drop("batch")


def event_fields(events: DataFrame) -> DataFrame:
    """Event messages with the fields of their payload.

    ``readable`` is false where the value isn't valid UTF-8 or not one JSON object; those rows keep the
    raw ``value`` and have no other fields.
    """
    valid = F.coalesce(is_valid_utf8_bytes(F.col("value")), F.lit(False))
    parsed = events.withColumn("_v", F.when(valid, json_value(F.col("value").cast("string"))))
    readable = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    return parsed.select("partition", "offset", F.col("timestamp").alias("event_time"), "value", "_v", readable.alias("readable")).select(
        "partition", "offset", "event_time", "value", "readable",
        *[F.when(F.col("readable"), json_integer(F.col("_v"), f"$.{name}")).alias(name) for name in ("event_id", "user_id")],
        F.when(F.col("readable"), json_text(F.col("_v"), "$.event_type")).alias("event_type"),
    )


def add_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Event messages with their fields (see ``event_fields``) and those of the account they name."""
    named = accounts.select(F.col("id").alias("user_id"), "name", "email", F.lit(True).alias("known"))
    joined = event_fields(events).join(named, "user_id", "left")
    known = F.when(F.col("readable"), F.coalesce("known", F.lit(False))).alias("known")
    columns = ["partition", "offset", "event_time", "event_id", "user_id", "event_type", "name", "email"]
    return joined.select(*columns, known, F.when(~F.col("readable"), F.col("value")).alias("value"), "readable")


def _read_events(spark: SparkSession, out: str, readable: bool) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/events").where(F.col("readable") == readable).drop("batch")


def events_with_accounts(spark: SparkSession, tables_dir: str, source=None, out: str | None = None, max_per_trigger: int | None = None) -> DataFrame:
    """Stream the events topic, add each event's account, and set unreadable messages aside.

    Every message gives one row, either an event or one in quarantine (see ``quarantined_events``); both
    are written at once, so neither can be lost or repeated alone.  Redelivered copies count once.
    Running again with the same ``out`` goes on where the last run ended.  Returns the events.
    """
    out = out or run_dir(spark, "events_with_accounts")
    keep_state_on_disk(spark)
    accounts = read_table(spark, tables_dir, "app_users")
    stream = read_topic_stream(spark, source or _log(tables_dir), "events", max_per_trigger=max_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        add_accounts(batch, accounts).write.mode("overwrite").partitionBy("readable").parquet(f"{out}/events/batch={batch_id}")

    run_until_caught_up(dedup_stream(stream, ["partition", "offset"]), f"{out}/checkpoint", store)
    return _read_events(spark, out, True).drop("value", "readable")


def quarantined_events(spark: SparkSession, out: str) -> DataFrame:
    """The unreadable messages that ``events_with_accounts`` has set aside under ``out``."""
    return _read_events(spark, out, False).select("partition", "offset", "event_time", "value")
