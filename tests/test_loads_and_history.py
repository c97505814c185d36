"""Detected column types, replaced outputs, account history and syncs, stored test failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators import changes, checks
from millrace.plans import people, users
from millrace.sinks.files import exact_text, write_csv
from millrace.sinks.tables import replace_table
from millrace.sinks.versions import current_version
from millrace.sources.csv import read_csv_inferred
from tests.compare import normalized


def test_types_follow_all_values(spark, tmp_path):
    columns = {
        "small": (["1", "-2", None, "0"], "bigint"), "large": (["9007199254740993", None, "1", "2"], "bigint"),
        "beyond": (["99999999999999999999", "1", "2", "3"], "string"), "zeros": (["0012", "1", "2", "3"], "string"),
        "late": (["1", "2", "3", "odd"], "string"), "mixed": (["1", "2.5", "1e3", None], "double"), "digits": (["9007199254740993", "2.5", "1", "2"], "string"),
        "times": (["2024-01-02 03:04:05.123456", None, "2024-01-02 03:04:05", "1999-12-31T23:59:59.1"], "timestamp"),
        "days": (["2024-01-02", None, None, None], "string"), "none": ([None] * 4, "string"), "no such day": (["2024-02-30 00:00:00", None, None, None], "string"),
        "text": (['a,"b"\n c', " padded ", None, "\r"], "string"),
    }
    rows = spark.createDataFrame(list(zip(*(values for values, _ in columns.values()))), ", ".join(f"`{name}` string" for name in columns))
    write_csv(rows.repartition(3), str(tmp_path / "rows.csv"))
    found = read_csv_inferred(spark, str(tmp_path / "rows.csv"))
    assert dict(found.dtypes) == {name: kind for name, (_, kind) in columns.items()}
    assert normalized(found.select("text", "large").collect()) == normalized([(text, None if large is None else int(large)) for text, large in zip(columns["text"][0], columns["large"][0])])
    assert dt.datetime(2024, 1, 2, 3, 4, 5, 123456) in {row[0] for row in found.select(F.col("times").cast("timestamp_ntz")).collect()}


def test_instants_survive_another_time_zone(spark, tmp_path):
    micros = [1_700_000_000_123_456, 1_730_000_000_000_001]  # the second within a night when clocks go back in Berlin
    times = spark.createDataFrame([(own,) for own in micros], "m long").select(F.timestamp_micros("m").alias("at"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        write_csv(exact_text(times), str(tmp_path / "times.csv"))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert sorted(row[0] for row in read_csv_inferred(spark, str(tmp_path / "times.csv")).select(F.unix_micros("at")).collect()) == micros
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_second_run_replaces_the_people_output(spark, sf001, tmp_path, monkeypatch):
    output, table = str(tmp_path / "people"), "people_again.people"
    first = people.batch_etl(spark, sf001, output=output, table=table).count()
    old = current_version(spark, output)
    half = str(tmp_path / "half")
    spark.read.parquet(f"{sf001}/persons.parquet").where("index % 2 = 0").write.parquet(f"{half}/persons.parquet")
    with monkeypatch.context() as broken:
        broken.setattr(people, "read_csv", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            people.batch_etl(spark, half, output=output, table=table)
    assert current_version(spark, output) == old and spark.table(table).count() == first
    second = people.batch_etl(spark, half, output=output, table=table).count()
    new = current_version(spark, output)
    assert new != old and 0 < second < first == spark.read.parquet(f"{old}/people.parquet").count()
    assert spark.table(table).count() == spark.read.parquet(f"{new}/people.parquet").count() == second


def test_a_table_can_change_its_columns(spark, tmp_path):
    # Views that other tests registered stay in their own session.
    spark = spark.newSession()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS changing LOCATION '{tmp_path}/db'")
    replace_table(spark, "changing.rows", spark.range(3), f"{tmp_path}/one")
    replace_table(spark, "changing.rows", spark.table("changing.rows").selectExpr("id", "id * 2 AS twice"), f"{tmp_path}/two")
    assert spark.table("changing.rows").columns == ["id", "twice"] and spark.table("changing.rows").count() == 3
    assert [row.tableName for row in spark.sql("SHOW TABLES IN changing").collect()] == ["rows"]


def test_open_versions_are_the_accounts_that_edits_leave(spark, data_root):
    for name in ("sf0.01", "odd"):
        snapshot, edits = (spark.read.parquet(f"{data_root}/{name}/{table}.parquet") for table in ("app_users", "user_edits"))
        history = users.history_build(spark, f"{data_root}/{name}")
        still = history.where("valid_to IS NULL").select("id", "name", "email")
        assert normalized(still.collect()) == normalized(changes.apply_edit_log(snapshot, edits).select("id", "name", "email").collect())


def test_syncing_again_changes_nothing(spark, sf01):
    snapshot, responses = (spark.read.parquet(f"{sf01}/{table}.parquet") for table in ("app_users", "api_responses"))
    fetched = users.last_fetched(responses)
    once = changes.merge_fetched(snapshot, fetched)
    assert normalized(changes.merge_fetched(once, fetched).collect()) == normalized(once.collect())
    # Made-up responses, most of them broken.
    bodies = [(1, 200, "[]"), (2, 500, "[]"), (3, 200, None), (4, 200, '[{"id": 1'), (5, 200, "{}"), (6, 502, "<html>"), (7, 200, '[{"id": "1"}, 3, {"id": 2}]'), (8, None, "[]")]
    rows = spark.createDataFrame(bodies, "response_id long, http_status int, body string").withColumns({"fetched_at": F.current_timestamp(), "url": F.lit("u")})
    assert {row["response_id"]: row["reason"] for row in users.failed_fetches(rows).collect()} == {2: "status", 3: "unreadable body", 4: "unreadable body", 5: "unreadable body", 6: "status", 8: "status"}
    assert [tuple(row)[:3] for row in users.last_fetched(rows).collect()] == [(2, None, None)]


def test_failing_rows_are_stored(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (1, 200), (2, 7), (None, 8), (3, None)], "id int, age int")
    tests = [checks.Check("m", "not_null", "id"), checks.Check("m", "unique", "id"), checks.Check("m", "age", "age", checks.outside_range(F.col("age"), 0, 120))]
    summary = {row["test"]: row["failures"] for row in checks.summarize(spark, {"m": rows}, tests, str(tmp_path)).collect()}
    assert summary == {"not_null": 1, "unique": 1, "age": 2}
    stored = {(row["id"], row["age"]): row["failed_tests"] for row in spark.read.parquet(f"{tmp_path}/m.parquet").collect()}
    assert stored == {(1, 5): ["unique(id)"], (1, 200): ["unique(id)", "age(age)"], (None, 8): ["not_null(id)"], (3, None): ["age(age)"]}
