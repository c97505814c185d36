"""The stored activity report: reruns replace the days they cover and no others."""

import datetime as dt
import json

from millrace.plans.events import REPORT_SCHEMA, daily_activity
from millrace.sinks.versions import new_version, publish_version
from millrace.sources.topics import LOG_SCHEMA


def _log(spark, path, events):
    """A made-up events topic: (offset, day of May, user_id) each."""
    rows = [
        {"topic": "events", "partition": 0, "offset": offset, "timestamp": dt.datetime(2024, 5, day, 12, tzinfo=dt.timezone.utc),
         "value": bytearray(json.dumps({"user_id": user}).encode())}
        for offset, day, user in events
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{path}/topic_messages.parquet")
    return str(path)


def _report(rows):
    return sorted((row["day"].day, *tuple(row)[1:]) for row in rows.collect())


def test_users_are_new_once_and_return_after_one_day(spark, tmp_path):
    events = [(0, 1, 7), (0, 1, 7), (1, 1, 7), (2, 2, 7), (3, 2, 8), (4, 4, 8), (5, 4, "8"), (6, 5, None)]
    found = _report(daily_activity(spark, _log(spark, tmp_path / "log", events), str(tmp_path / "report")))
    assert found == [(1, 2, 1, 1, 0), (2, 2, 2, 1, 1), (4, 1, 1, 0, 0)]


def test_a_rerun_replaces_only_the_days_it_covers(spark, tmp_path):
    report = str(tmp_path / "report")
    version = new_version(report, 1)
    old = [(dt.date(2024, 5, day), 99, 99, 99, 99) for day in (1, 2, 3)]
    spark.createDataFrame(old, REPORT_SCHEMA).write.parquet(version)
    publish_version(spark, version)
    log = _log(spark, tmp_path / "log", [(0, 1, 7), (1, 2, 7)])
    for _ in range(2):
        found = _report(daily_activity(spark, log, report, dt.date(2024, 5, 2), dt.date(2024, 5, 3)))
        assert found == [(1, 99, 99, 99, 99), (2, 1, 1, 0, 1)]
