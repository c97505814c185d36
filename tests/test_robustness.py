"""Cases in which size, odd characters or the machine's time zone once changed results."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from millrace.functions.casts import unicode_integer_at_least
from millrace.functions.text import is_json_object
from millrace.operators.changes import insert_accounts
from millrace.operators.ids import with_positions
from millrace.plans.people import people_from_messages
from millrace.sinks.files import read_csv, write_csv


def test_positions_are_gapless_over_many_rows(spark):
    rows = spark.range(200_000, numPartitions=7).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("payload"))
    placed = with_positions(rows, ["key"])
    found = placed.agg(F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.max(F.length("payload"))).first()
    assert tuple(found) == (200_000, 1, 200_000, 50)


def test_new_accounts_get_gapless_ids_over_many_inserts(spark):
    snapshot = spark.createDataFrame([(5, "a", "b", dt.datetime(2024, 1, 1))], "id long, name string, email string, created_at timestamp")
    moment = F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(1_000_000)))
    edits = spark.range(200_000, numPartitions=7).select(
        F.col("id").alias("edit_id"), moment.alias("edited_at"), F.lit("insert").alias("action"), F.lit(None).cast("long").alias("user_id"),
        F.col("id").cast("string").alias("name"), F.lit("e").alias("email"),
    )
    found = insert_accounts(snapshot, edits).where("id > 5").agg(F.countDistinct("id"), F.min("id"), F.max("id"), F.countDistinct("name")).first()
    assert tuple(found) == (200_000, 6, 200_005, 200_000)


def test_csv_keeps_line_breaks_in_the_first_row(spark, tmp_path):
    rows = [("a\rb", "1"), ("c\r\nd", "2"), ("e\nf", "3"), ("g", "4")]
    for number in range(3):
        own = rows[number:] + rows[:number]
        table = spark.createDataFrame(own, "k string, v string").coalesce(1)
        write_csv(table, f"{tmp_path}/{number}", header=False)
        back = read_csv(spark, f"{tmp_path}/{number}", table.schema, header=False, check_header=False)
        assert sorted(map(tuple, back.collect())) == sorted(own)


def test_only_whole_json_objects_count(spark):
    # Made-up messages, some damaged on purpose.
    cases = {'{"a": 1}': True, ' {"a": {}} ': True, '{"a": 1}junk': False, '{"a": 1}]': False, '{"a": 1}}': False, '{"a": 1},{}': False, "{'a': 1}": False, "[1]": False, "7": False, "": False, '{"a": 1, "a": 2}': True}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(text,) for text in cases], "text string").select("text", is_json_object(F.col("text"))).collect()
    assert dict(map(tuple, rows)) == cases


def test_mistyped_message_fields_are_null(spark):
    # A made-up message.
    text = '{"Index": "17", "User Id": "u1", "First Name": 42, "Date of birth": "1990-02-03", "Job Title": null}'
    row = people_from_messages(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert (row["index"], row["user_id"], row["first_name"], row["date_of_birth"], row["job_title"]) == (None, "u1", None, dt.date(1990, 2, 3), None)


def test_ages_of_any_length_are_compared(spark):
    ages = {"19": False, "20": True, " +034 ": True, "9" * 40: True, "-" + "9" * 40: False}
    rows = spark.createDataFrame([(age,) for age in ages], "age string").select("age", unicode_integer_at_least(F.col("age"), 20)).collect()
    assert dict(map(tuple, rows)) == ages


_ELSEWHERE = """
import datetime as dt
from pyspark.sql import SparkSession, functions as F
from millrace.functions.randomness import uniform_second
from millrace.operators.partitioning import read_time_range
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
hours = spark.range(96).select(F.timestamp_seconds(F.lit(1717200000) + F.col("id") * 3600).alias("t"))
day = dt.datetime(2024, 6, 2)
found = read_time_range(hours.withColumn("day", F.to_date("t")), "t", "day", day, day + dt.timedelta(days=2))
low, high, count = found.agg(F.date_format(F.min("t"), "dd HH"), F.date_format(F.max("t"), "dd HH"), F.count("*")).first()
at = spark.range(1).select(uniform_second(1, F.col("id"), day, day).cast("string")).first()[0]
print("FOUND", low, high, count, at)
"""


def test_times_do_not_depend_on_the_machines_zone():
    env = os.environ | {"TZ": "Asia/Tokyo", "PYTHONPATH": str(Path(__file__).resolve().parent.parent)}
    ran = subprocess.run([sys.executable, "-c", _ELSEWHERE], env=env, capture_output=True, text=True, timeout=300)
    assert "FOUND 02 00 03 23 48 2024-06-02 00:00:00" in ran.stdout, ran.stderr[-2000:]
