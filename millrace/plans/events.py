"""Reports over the events topic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.partitioning import utc_day
from millrace.plans.messages import event_fields
from millrace.plans.users import history_build
from millrace.session import run_dir
from millrace.sinks.versions import current_version, next_version, publish_version
from millrace.sources.tables import read_table, table_path
from millrace.sources.topics import MessageLog, read_topic

REPORT_SCHEMA = "day date, events bigint, active_users bigint, new_users bigint, returning_users bigint"


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable events of the topic; redelivered copies give one row."""
    log = read_topic(spark, MessageLog(table_path(tables_dir, "topic_messages")), "events")
    return event_fields(log.dropDuplicates(["partition", "offset"])).where("readable").drop("value", "readable")


def point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the name and email that its account had at the time of the event.

    Events without a known account at that time stay, with NULLs.  Edits made after an event never
    change its row.
    """
    history = history_build(spark, tables_dir).withColumnRenamed("id", "user_id")
    events = read_events(spark, tables_dir).alias("e")
    began = F.col("valid_from") <= F.col("event_time")
    goes_on = F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to"))
    joined = events.join(history.alias("h"), (F.col("e.user_id") == F.col("h.user_id")) & began & goes_on, "left")
    return joined.select("e.*", "version", "name", "email")


def activity_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day: events, active users, users never seen before, and users also seen the day before.

    Events are counted per user and day first, so the window over a user's days stays short however
    many events the user has.
    """
    days = events.where("user_id IS NOT NULL").groupBy("user_id", utc_day(F.col("event_time")).alias("day")).agg(F.count("*").alias("events"))
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return days.withColumn("_before", before).groupBy("day").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("active_users"),
        F.count_if(F.col("_before").isNull()).alias("new_users"),
        F.count_if(F.date_add("_before", 1) == F.col("day")).alias("returning_users"),
    )


def daily_activity(
    spark: SparkSession, tables_dir: str, report: str | None = None, first_day: _dt.date | None = None, last_day: _dt.date | None = None
) -> DataFrame:
    """Bring the daily activity report stored at ``report`` up to date and return it.

    Only the days from ``first_day`` to ``last_day`` (both included; by default all) are replaced.  A
    day in that range without events leaves the report.  Readers see the old report until the new one
    is complete.
    """
    report = report or f"{run_dir(spark, 'events_daily_activity')}/report"
    covered = F.lit(True)
    if first_day:
        covered &= F.col("day") >= F.lit(first_day)
    if last_day:
        covered &= F.col("day") <= F.lit(last_day)
    rows = activity_by_day(read_events(spark, tables_dir)).where(covered)
    stored = current_version(spark, report)
    if stored:
        rows = rows.unionByName(spark.read.schema(REPORT_SCHEMA).parquet(stored).where(~covered))
    version = next_version(spark, report)
    rows.coalesce(1).write.parquet(version)
    publish_version(spark, version)
    return spark.read.schema(REPORT_SCHEMA).parquet(version)
