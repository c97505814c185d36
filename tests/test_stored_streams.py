"""Streams that keep stored tables up to date: the result depends neither on how the log is cut into
batches and runs nor on the order of messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from millrace.plans import messages
from millrace.sources.topics import LOG_SCHEMA, MessageLog
from millrace.streaming.merge import keep_newest, read_stored
from tests.compare import normalized

JOBS = {"kv": messages.latest_by_key, "metrics": messages.metrics_by_hour, "events": messages.events_with_accounts}


def _log(spark, rows, path):
    """One file per list of rows; later files are newer, so the stream reads them in order."""
    for part in rows:
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("topic", JOBS)
def test_batches_and_restarts_change_nothing(spark, sf001, tmp_path, topic):
    log = spark.read.parquet(f"{sf001}/topic_messages.parquet").where(F.col("topic") == topic).orderBy(F.xxhash64("offset", "timestamp")).collect()
    whole = normalized(JOBS[topic](spark, sf001).collect())
    half = len(log) // 2
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    _log(spark, [log[: half // 2], log[half // 2 : half]], path)
    first = normalized(JOBS[topic](spark, sf001, MessageLog(path), out, 1).collect())
    assert first != whole
    # Messages that come again, and older ones that come late.
    _log(spark, [log[half:], log[:half]], path)
    assert normalized(JOBS[topic](spark, sf001, MessageLog(path), out, 1).collect()) == whole


def test_every_event_is_a_row_or_in_quarantine(spark, tmp_path):
    # Made-up messages, most of them deliberately broken.
    bodies = [b'{"event_id": 1, "user_id": 7, "event_type": "view"}', b"{}", b'{"event_id": "1", "user_id": 8.5, "event_type": 3}', b"[]", b"42", b"", None, b'{"event_id": 1', b'{"event_type": "\xff"}', b"null", b'{"user_id": 9}']
    when = dt.datetime(2024, 6, 1, 12)
    rows = [(None, bytearray(body) if body is not None else None, "events", 0, offset, when, 0) for offset, body in enumerate(bodies)]
    path, out = str(tmp_path / "log"), str(tmp_path / "out")
    _log(spark, [rows, rows[3:]], path)
    spark.createDataFrame([(7, "Ann", None)], "id long, name string, email string").write.parquet(f"{tmp_path}/app_users.parquet")
    events = {row["offset"]: row for row in messages.events_with_accounts(spark, str(tmp_path), MessageLog(path), out, 1).collect()}
    aside = messages.quarantined_events(spark, out).collect()
    assert sorted(events) == [0, 1, 2, 10] and sorted(row["offset"] for row in aside) == [3, 4, 5, 6, 7, 8, 9]
    assert {row["offset"]: row["value"] for row in aside} == {offset: bodies[offset] for offset in range(3, 10)}
    assert tuple(events[0])[3:] == (1, 7, "view", "Ann", None, True) and tuple(events[2])[3:] == (None, None, None, None, None, False)
    assert events[10]["user_id"] == 9 and events[10]["known"] is False


def test_hourly_figures_equal_counting_by_hand(spark, sf01):
    groups, seen = {}, set()
    for row in spark.read.parquet(f"{sf01}/topic_messages.parquet").where("topic = 'metrics' AND value IS NOT NULL").collect():
        place = (row["partition"], row["offset"])
        try:
            body = json.loads(bytes(row["value"]).decode("utf-8", "replace"))
        except ValueError:
            continue
        if place in seen or not isinstance(body, dict):
            continue
        seen.add(place)
        cpu, memory = ([own] if isinstance(own := body.get(f"{kind}_percent"), (int, float)) and not isinstance(own, bool) else [] for kind in ("cpu", "memory"))
        if cpu or memory:
            host = body.get("host") if isinstance(body.get("host"), str) else None
            group = groups.setdefault((row["timestamp"].replace(minute=0, second=0, microsecond=0), host), [0, [], []])
            group[0] += 1
            group[1] += cpu
            group[2] += memory
    expected = [(*key, count, *(figure for own in parts for figure in (sum(own) / len(own) if own else None, max(own, default=None)))) for key, (count, *parts) in groups.items()]
    found = messages.metrics_by_hour(spark, sf01).collect()
    assert normalized(found) == normalized(expected)


def test_a_batch_that_runs_again_starts_from_the_same_rows(spark, tmp_path):
    store = keep_newest(str(tmp_path / "table"), ["key"], ["place"])
    batches = [spark.createDataFrame(rows, "key string, place int, value string") for rows in ([("a", 5, "new"), (None, 1, "x")], [("a", 3, "old"), ("b", 1, None)], [("b", 2, "y")])]
    assert read_stored(spark, str(tmp_path / "table"), batches[0].schema).collect() == []
    for number in (0, 1, 1, 0, 1, 2, 2):
        store(batches[number], number)
    assert sorted(map(tuple, read_stored(spark, str(tmp_path / "table"), batches[0].schema).collect()), key=str) == [("a", 5, "new"), ("b", 2, "y"), (None, 1, "x")]
