"""Jobs whose results are checked against brute force, exact round trips or their rules."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.plans import corpus, messages, people, residents, survey, users
from millrace.session import run_dir
from millrace.sinks.files import read_csv, write_csv
from millrace.sinks.jdbc import load_text_table
from millrace.sources.jdbc import read_jdbc
from millrace.sources.tables import read_table, table_path
from millrace.sources.topics import LOG_SCHEMA, MessageLog, read_topic_stream
from millrace.streaming.runs import csv_console_sink, dedup_stream, run_until_caught_up


def pylist(tables_dir, name, columns=None):
    return pq.read_table(table_path(tables_dir, name), columns=columns).to_pylist()


def test_heavy_hitters_against_brute_force(spark, sf01):
    rows = pylist(sf01, "word_counts", ["word", "word_count"])
    totals = Counter()
    for r in rows:
        if r["word_count"] is not None:
            totals[r["word"]] += r["word_count"]
    grand = sum(totals.values())
    got = {r["word"]: r["est_total"] for r in corpus.word_heavy_hitters(spark, sf01).collect()}
    must = {w for w, t in totals.items() if t >= 0.001 * grand}
    assert must <= set(got)
    assert all(totals[w] >= 0.0005 * grand for w in got)
    assert all(abs(got[w] - totals[w]) <= 0.0005 * grand for w in got)


def test_quantiles_within_rank_bounds(spark, sf01):
    rows = pylist(sf01, "survey_values", ["Variable_name", "Value"])
    groups = {}
    for r in rows:
        text = (r["Value"] or "").strip(" \t\n\r\f\v")
        body = text[1:] if text[:1] in "+-" else text
        if body.isascii() and body.isdigit():
            v = int(text)
            if -(2**63) <= v < 2**63:
                groups.setdefault(r["Variable_name"], []).append(v)
    got = {r["Variable_name"]: r for r in survey.value_quantiles_approx(spark, sf01).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values = sorted(values)
        n = len(values)
        assert got[name]["n"] == n
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = got[name][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_keys_within_two_percent(spark, sf01):
    rows = pylist(sf01, "topic_messages", ["topic", "key"])
    exact, counts = {}, Counter()
    for r in rows:
        counts[r["topic"]] += 1
        if r["key"] is not None:
            exact.setdefault(r["topic"], set()).add(r["key"])
    got = {r["topic"]: (r["rows"], r["approx_keys"]) for r in messages.distinct_keys_approx(spark, sf01).collect()}
    for topic, n in counts.items():
        true = len(exact.get(topic, ()))
        assert got[topic][0] == n
        if true == 0:
            assert got[topic][1] == 0
        else:
            assert abs(got[topic][1] - true) <= 0.02 * true


def test_utf8_audit_against_a_strict_decoder(spark, sf01):
    expected = Counter()
    for r in pylist(sf01, "topic_messages", ["topic", "partition", "offset", "value"]):
        if r["value"] is None:
            continue
        try:
            r["value"].decode("utf-8")
        except UnicodeDecodeError:
            expected[(r["topic"], r["partition"], r["offset"])] += 1
    got = Counter(tuple(r) for r in messages.utf8_audit(spark, sf01).collect())
    assert got == expected and expected


def test_metrics_against_a_json_parser(spark, sf01):
    expected = Counter()
    for r in pylist(sf01, "topic_messages", ["topic", "partition", "offset", "value"]):
        if r["topic"] != "metrics":
            continue
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        cpu = mem = None
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            num = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            cpu, mem = num(obj.get("cpu_percent")), num(obj.get("memory_percent"))
        expected[(r["partition"], r["offset"], text, cpu, mem)] += 1
    got = Counter(tuple(r) for r in messages.metrics_consume(spark, sf01).collect())
    assert got == expected


def test_kv_passthrough_against_a_json_parser(spark, sf01):
    expected = Counter()
    for r in pylist(sf01, "topic_messages", ["topic", "value"]):
        if r["topic"] != "kv" or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
            expected[(text(obj.get("key")), text(obj.get("value")))] += 1
    got = Counter(tuple(r) for r in messages.kv_stream_passthrough(spark, sf01).collect())
    assert got == expected


def test_people_stream_against_a_json_parser(spark, sf01):
    import datetime as dt

    def parse_date(v):
        try:
            return dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 and v[4] == "-" and v[7] == "-" else None
        except ValueError:
            return None

    fields = ["Index", "User Id", "First Name", "Last Name", "Sex", "Email", "Phone", "Date of birth", "Job Title"]
    expected = Counter()
    for r in pylist(sf01, "topic_messages", ["topic", "value"]):
        if r["topic"] != "people":
            continue
        obj = None
        if r["value"] is not None:
            try:
                obj = json.loads(r["value"].decode("utf-8", "replace"))
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            expected[(None,) * 9] += 1
            continue
        index = obj.get("Index")
        index = index if isinstance(index, int) and not isinstance(index, bool) else None
        texts = [obj.get(f) if isinstance(obj.get(f), str) else None for f in fields[1:7]]
        expected[(index, *texts, parse_date(obj.get("Date of birth")), obj.get("Job Title") if isinstance(obj.get("Job Title"), str) else None)] += 1
    got = Counter(tuple(r) for r in people.stream_to_csv(spark, sf01).collect())
    assert got == expected


def test_topic_first_ten_are_the_lowest_indexes(spark, sf01):
    got = people.topic_first_ten(spark, sf01).collect()
    men = people.men_over_30(spark, sf01).collect()
    assert sorted(r["index"] for r in got) == [r["index"] for r in men[:10]]
    assert {tuple(r) for r in got} <= {tuple(r) for r in men}


def test_publish_ordered_keys_values_and_sequence(spark, sf01):
    got = people.topic_publish_ordered(spark, sf01).collect()
    persons = pylist(sf01, "persons")
    assert len(got) == len(persons)
    by_key = {}
    for r in got:
        body = json.loads(bytes(r["value"]).decode())
        assert bytes(r["key"]).decode() == body["User Id"]
        by_key.setdefault(body["User Id"], []).append((r["seq"], body["Index"]))
    for pairs in by_key.values():
        pairs.sort()
        assert [s for s, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [i for _, i in pairs] == sorted(i for _, i in pairs)
    sample = json.loads(bytes(got[0]["value"]).decode())
    assert list(sample) == ["Index", "User Id", "First Name", "Last Name", "Sex", "Email", "Phone", "Date of birth", "Job Title"]


def test_typed_csv_keeps_text_and_fails_on_a_swapped_header(spark):
    out = run_dir(spark, "test_csv")
    # Rows made up for the test, with commas, doubled quotes, line breaks, padding and zeros.
    rows = [(1, "0A1", "Jo, Jr", 'say "hi"', "Male ", "a@x", "007", "2000-02-29", "line1\r\nline2"), (2, "", None, " pad ", "F", "b@x", "0", "1990-02-30", "x" * 1500)]
    df = spark.createDataFrame(rows, "index long, user_id string, first_name string, last_name string, sex string, email string, phone string, date_of_birth string, job_title string")
    write_csv(df, f"{out}/ok.csv")
    back = sorted(people.read_typed_people_csv(spark, f"{out}/ok.csv").collect(), key=lambda r: r["index"])
    assert tuple(back[0])[:7] == rows[0][:7] and back[0]["job_title"] == rows[0][8]
    assert back[1]["user_id"] is None and back[1]["last_name"] == " pad " and back[1]["date_of_birth"] is None
    assert len(back[1]["job_title"]) == 1500
    write_csv(df.select("user_id", "index", *df.columns[2:]), f"{out}/swapped.csv")
    with pytest.raises(Exception):
        people.read_typed_people_csv(spark, f"{out}/swapped.csv").collect()


def test_lossless_csv_keeps_empty_text_apart_from_null(spark):
    out = run_dir(spark, "test_csv_lossless")
    df = spark.createDataFrame([("", None, 'q"', "a\nb")], "a string, b string, c string, d string")
    write_csv(df, f"{out}/x.csv")
    assert tuple(read_csv(spark, f"{out}/x.csv", df.schema).first()) == ("", None, 'q"', "a\nb")


def test_residents_job_fails_on_invalid_ages(spark, sf01):
    with pytest.raises(residents.InvalidAgeError):
        residents.min_age_export(spark, sf01, strict=True)


def test_residents_export_on_clean_rows(spark, tmp_path):
    folder = tmp_path / "clean"
    folder.mkdir()
    rows = [("Ann", "20", "Oslo"), ("Bob", " 19 ", "Rome"), ("Cy", "٣٤", "Lima"), ("Di", "+21", None)]
    spark.createDataFrame(rows, "name string, age string, city string").write.parquet(str(folder / "residents.parquet"))
    target = str(tmp_path / "out.csv")
    kept = residents.min_age_export(spark, str(folder), min_age=20, out_path=target)
    assert sorted(tuple(r) for r in kept.collect()) == sorted([rows[0], rows[2], rows[3]])
    assert spark.read.option("header", True).csv(target).count() == 3
    none_target = str(tmp_path / "none.csv")
    residents.min_age_export(spark, str(folder), min_age=200, out_path=none_target)
    import os

    assert not os.path.exists(none_target)


def test_stream_restart_neither_repeats_nor_loses(spark, sf01):
    out = run_dir(spark, "test_restart")
    source = MessageLog(f"{out}/log")
    log = read_table(spark, sf01, "topic_messages").where(F.col("topic") == "kv")
    log.where("offset % 2 = 0").coalesce(1).write.parquet(f"{out}/log")
    sink = csv_console_sink(f"{out}/csv", counts_dir=f"{out}/counts", show_rows=0)
    payload = messages.kv_payload(read_topic_stream(spark, source, "kv"))
    run_until_caught_up(payload, f"{out}/cp", sink)
    run_until_caught_up(messages.kv_payload(read_topic_stream(spark, source, "kv")), f"{out}/cp", sink)
    log.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(f"{out}/log")
    run_until_caught_up(messages.kv_payload(read_topic_stream(spark, source, "kv")), f"{out}/cp", sink)
    streamed = Counter(tuple(r) for r in read_csv(spark, f"{out}/csv/batch-*", messages.KV_SCHEMA, header=False, check_header=False).collect())
    batch = Counter(tuple(r) for r in messages.kv_payload(log).collect())
    assert streamed == batch
    counts = spark.read.parquet(f"{out}/counts/batch-*").collect()
    assert sum(r["rows"] for r in counts) == sum(batch.values()) and len(counts) == 2


def test_stream_dedup_across_files_and_restarts(spark, sf01):
    out = run_dir(spark, "test_dedup")
    log = read_table(spark, sf01, "topic_messages")
    log.coalesce(1).write.parquet(f"{out}/log")
    def run():
        unique = dedup_stream(read_topic_stream(spark, MessageLog(f"{out}/log"), None), ["topic", "partition", "offset"])
        unique.writeStream.format("parquet").option("path", f"{out}/dedup").option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).start().awaitTermination()
    run()
    log.where("offset % 3 = 0").coalesce(1).write.mode("append").parquet(f"{out}/log")
    run()
    got = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/dedup")
    assert got.count() == got.dropDuplicates(["topic", "partition", "offset"]).count() == log.dropDuplicates(["topic", "partition", "offset"]).count()


def test_jdbc_text_load_round_trip(spark, sf001):
    url = "jdbc:derby:memory:millrace_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    persons = read_table(spark, sf001, "persons").select("index", "user_id", "first_name")
    load_text_table(persons, url, "PEOPLE", props)
    back = read_jdbc(spark, url, "PEOPLE", props)
    assert Counter(tuple(r) for r in back.collect()) == Counter((str(r[0]), r[1], r[2]) for r in persons.collect())
    load_text_table(persons, url, "PEOPLE", props)
    assert read_jdbc(spark, url, "PEOPLE", props).count() == 2 * persons.count()


def test_api_bodies_made_up_for_the_test(spark, tmp_path):
    import datetime as dt

    bodies = [
        (1, 200, '[{"id": 3, "name": "c", "email": "c@x"}, {"id": "2", "name": "b"}, 5, {"id": 1.0, "name": null, "email": "a@x"}]'),
        (2, 200, "[]"),
        (3, 500, '{"error": "down"}'),
        (4, 502, "<html>bad gateway</html>"),
        (5, 200, '[{"id": 9, "name": "trunc'),
        (6, 200, None),
        (7, 200, '{"id": 1}'),
    ]
    folder = tmp_path / "api"
    folder.mkdir()
    spark.createDataFrame(
        [(i, dt.datetime(2024, 6, 1), "u", s, b) for i, s, b in bodies], "response_id long, fetched_at timestamp, url string, http_status int, body string"
    ).write.parquet(str(folder / "api_responses.parquet"))
    got = sorted(tuple(r) for r in users.api_users_to_csv(spark, str(folder)).collect())
    assert got == [(1, 1, 3, "c", "c@x"), (1, 2, None, "b", None), (1, 4, None, None, "a@x")]


def test_export_json_matches_a_json_encoder(spark, sf01):
    got = {r["id"]: r["json"] for r in users.list_export(spark, sf01).collect()}
    for r in read_table(spark, sf01, "app_users").collect():
        assert json.loads(got[r["id"]]) == {"id": r["id"], "name": r["name"], "email": r["email"]}
        assert list(json.loads(got[r["id"]])) == ["id", "name", "email"]
        assert ": " not in got[r["id"]] or '": "' not in got[r["id"]].replace(r["name"] or "", "").replace(r["email"] or "", "")


def test_text_load_appends_and_rejects_colliding_names(spark, sf001):
    from millrace.operators.columns import normalize_column_names
    from millrace.plans import people_models
    from millrace.session import run_database

    out = run_dir(spark, "test_text_load")
    db = run_database(spark, "test_text_load", f"{out}/db")
    people_models.load_text_table(spark, sf001, f"{db}.people", f"{out}/db/people")
    once = spark.table(f"{db}.people").count()
    people_models.load_text_table(spark, sf001, f"{db}.people", f"{out}/db/people")
    assert spark.table(f"{db}.people").count() == 2 * once
    assert all(t == "string" for _, t in spark.table(f"{db}.people").dtypes)
    clash = spark.createDataFrame([(1, 2)], "`First Name` int, ` first_name ` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)
    assert normalize_column_names(spark.createDataFrame([(1,)], "` Job  Title ` int")).columns == ["job__title"]


def test_rewrite_refuses_its_own_source(spark, sf001):
    with pytest.raises(ValueError):
        survey.top_totals_rewrite(spark, sf001, target="some_db.survey_values")


def test_rewrite_ages_are_repeatable_and_in_range(spark, sf01):
    first = {tuple(r[:4]): r["Age"] for r in survey.top_totals_rewrite(spark, sf01).collect()}
    again = {tuple(r[:4]): r["Age"] for r in survey.top_totals_rewrite(spark, sf01).collect()}
    assert first == again and all(1 <= a <= 100 for a in first.values())


def test_enriched_day_copy_holds_every_row_once(spark, sf001):
    import datetime as dt

    from millrace.plans import series

    got = series.enrich_day_partition(spark, sf001, seed=5).collect()
    source = pylist(sf001, "series_obs")
    assert sorted(r["id"] for r in got) == list(range(1, len(source) + 1))
    by_id = {r["id"]: r for r in got}
    for i, row in enumerate(source, start=1):
        r = by_id[i]
        assert (r["Series_reference"], r["Period"], r["Data_value"], r["Magnitude"]) == (row["Series_reference"], row["Period"], row["Data_value"], row["Magnitude"])
        created = dt.datetime.strptime(r["Created_Date"], "%Y-%m-%d %H:%M:%S")
        assert dt.datetime(2023, 1, 1) <= created <= dt.datetime(2025, 1, 1)
        assert r["created_day"] == created.date()
    again = {r["id"]: r["Created_Date"] for r in series.enrich_day_partition(spark, sf001, seed=5).collect()}
    assert again == {i: r["Created_Date"] for i, r in by_id.items()}


def test_avro_files_resolve_old_records_with_a_newer_schema(spark, sf001):
    from millrace.sinks.avro_files import read_avro, write_avro

    schemas = {(r["subject"], r["version"]): r["schema_json"] for r in read_table(spark, sf001, "schema_versions").collect()}
    out = run_dir(spark, "test_avro_files")
    accounts = read_table(spark, sf001, "app_users").where("name IS NOT NULL AND email IS NOT NULL")
    v1 = accounts.select(F.col("id").cast("string").alias("id"), "name", "email")
    write_avro(v1, f"{out}/v1", schemas[("users-value", 1)])
    back = read_avro(spark, f"{out}/v1", schemas[("users-value", 3)])
    assert back.columns == ["id", "name", "age", "email", "address"]
    rows = back.collect()
    assert len(rows) == v1.count() and all(r["age"] == 0 and r["address"] == "" for r in rows)
    with pytest.raises(Exception):
        read_avro(spark, f"{out}/v1", schemas[("case-string-to-int", 2)]).collect()


def test_models_and_tests_over_jdbc_match_the_catalog_run(spark, sf001):
    from millrace.plans import people_models

    url = "jdbc:derby:memory:millrace_models;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    over_jdbc = {tuple(r[:3]): tuple(r[3:]) for r in people_models.models_and_tests(spark, sf001, jdbc_url=url, jdbc_properties=props).collect()}
    in_catalog = {tuple(r[:3]): tuple(r[3:]) for r in people_models.models_and_tests(spark, sf001).collect()}
    assert over_jdbc == in_catalog and len(over_jdbc) == 6


def test_file_sink_stream_restart(spark, sf01):
    from millrace.streaming.runs import run_file_sink

    out = run_dir(spark, "test_file_sink")
    log = read_table(spark, sf01, "topic_messages").where(F.col("topic") == "kv")
    log.where("offset % 2 = 0").coalesce(1).write.parquet(f"{out}/log")
    def run():
        return run_file_sink(messages.kv_payload(read_topic_stream(spark, MessageLog(f"{out}/log"), "kv")), f"{out}/csv", f"{out}/cp")
    run()
    run()
    log.where("offset % 2 = 1").coalesce(1).write.mode("append").parquet(f"{out}/log")
    run()
    got = Counter(tuple(r) for r in read_csv(spark, f"{out}/csv", messages.KV_SCHEMA, header=False, check_header=False).collect())
    assert got == Counter(tuple(r) for r in messages.kv_payload(log).collect())


def test_events_field_presence_against_a_json_parser(spark, sf01):
    expected = Counter()
    for r in pylist(sf01, "topic_messages", ["topic", "partition", "offset", "value"]):
        if r["topic"] != "events":
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace")) if r["value"] is not None else None
        except ValueError:
            obj = None
        has = isinstance(obj, dict) and "address" in obj
        v = obj.get("address") if has else None
        text = None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
        expected[(r["partition"], r["offset"], has, text)] += 1
    got = Counter(tuple(r) for r in messages.events_field_presence(spark, sf01).collect())
    assert got == expected
    assert any(k[2] and k[3] is None for k in expected)
