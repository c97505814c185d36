"""Operators on small rows built here and on the given tables."""

import datetime as dt
import itertools
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.operators import changes, checks
from millrace.operators.ids import with_file_order_id, with_positions
from millrace.operators.partitioning import range_bucket, read_time_range
from millrace.operators.schema_compat import adjacent_compatibility, transitive_compatibility
from millrace.operators.topic_stats import partition_stats
from millrace.session import run_dir
from millrace.sinks.tables import partitioned_copy, replace_table
from millrace.sources.tables import read_table, table_path


def test_file_order_ids_follow_the_file(spark, sf01):
    got = with_file_order_id(read_table(spark, sf01, "series_obs")).select("id", "Series_reference", "Period").collect()
    file_rows = pq.read_table(table_path(sf01, "series_obs"), columns=["Series_reference", "Period"]).to_pylist()
    by_id = sorted(got, key=lambda r: r["id"])
    assert [r["id"] for r in by_id] == list(range(1, len(file_rows) + 1))
    assert [(r["Series_reference"], r["Period"]) for r in by_id] == [(r["Series_reference"], r["Period"]) for r in file_rows]


def test_file_order_ids_over_several_files(spark, tmp_path):
    for i, n in enumerate([5, 0, 3]):
        spark.range(n).selectExpr(f"{i} AS f", "id AS pos").coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
    scan = spark.read.parquet(str(tmp_path / "part-*"))
    rows = with_file_order_id(scan).orderBy("id").collect()
    assert [(r["f"], r["pos"]) for r in rows] == [(0, p) for p in range(5)] + [(2, p) for p in range(3)]
    assert [r["id"] for r in rows] == list(range(1, 9))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_positions_are_gapless_at_any_partition_count(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("pad"))
    got = with_positions(df, ["k"], col="pos", partitions=parts).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 1001))
    assert all(r["pos"] == r["k"] + 1 for r in got)


def test_positions_restart_per_group_and_split_hot_groups(spark):
    # One group holds most rows, so it spans several tasks.
    rows = [("hot", i) for i in range(700)] + [("a", i) for i in range(5)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, o int")
    got = with_positions(df, ["o"], group_cols=["g"], col="pos", partitions=6).collect()
    for g, members in itertools.groupby(sorted(got, key=lambda r: (str(r["g"]), r["o"])), key=lambda r: r["g"]):
        members = list(members)
        assert [r["pos"] for r in members] == [r["o"] + 1 for r in members]


@pytest.mark.parametrize("batch", [1, 2, 3, 7])
def test_positions_across_small_arrow_batches(spark, batch):
    import random

    rng = random.Random(batch)
    rows = [(rng.choice(["a", "b", "c", None, "hot", "hot", "hot"]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = with_positions(df, ["o"], group_cols=["g"], col="pos", partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {}
    for g, o in sorted(rows, key=lambda r: r[1]):
        expected[(g, o)] = sum(1 for gg, oo in rows if gg == g and oo <= o)
    assert {(r["g"], r["o"]): r["pos"] for r in got} == expected


def test_positions_of_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert with_positions(df, ["k"]).count() == 0


def accounts(spark):
    t = dt.datetime(2024, 6, 1)
    return spark.createDataFrame(
        [(1, "a", "a@x", t), (2, "b", "b@x", t), (3, "c", "c@x", t)], "id long, name string, email string, created_at timestamp"
    )


def edits(spark, rows):
    return spark.createDataFrame(rows, "edit_id long, edited_at timestamp, action string, user_id long, name string, email string")


def test_updates_latest_wins_null_is_stored_unknown_changes_nothing(spark):
    t = dt.datetime(2024, 6, 2)
    e = edits(spark, [
        (1, t, "update", 1, "a1", "a1@x"),
        (2, t, "update", 1, "a2", None),
        (3, t - dt.timedelta(seconds=1), "update", 1, "old", "old"),
        (4, t, "update", 99, "ghost", "ghost"),
    ])
    got = {r["id"]: (r["name"], r["email"]) for r in changes.update_accounts(accounts(spark), e).collect()}
    assert got == {1: ("a2", None), 2: ("b", "b@x"), 3: ("c", "c@x")}


def test_edit_log_order_inserts_and_deletes(spark):
    t = dt.datetime(2024, 6, 2)
    e = edits(spark, [
        (10, t, "insert", None, "n1", "n1@x"),
        (11, t, "insert", None, "n1", "n1@x"),
        (12, t, "delete", 2, None, None),
        (13, t + dt.timedelta(seconds=1), "update", 2, "late", "late"),
        (14, t, "delete", 2, None, None),
        (15, t, "delete", 77, None, None),
        (16, t + dt.timedelta(seconds=5), "update", 5, "updated-new", None),
    ])
    got = {r["id"]: (r["name"], r["email"]) for r in changes.apply_edit_log(accounts(spark), e).collect()}
    assert got == {1: ("a", "a@x"), 3: ("c", "c@x"), 4: ("n1", "n1@x"), 5: ("updated-new", None)}


def test_checks_find_planted_failures(spark):
    df = spark.createDataFrame([(1, -1), (None, 0), (None, 120), (4, 121), (5, None)], "id int, age int")
    assert checks.not_null_failures(df, ["id"]).count() == 2
    assert checks.unique_failures(df, "id").count() == 0
    assert checks.expect_failures(df, checks.outside_range(F.col("age"), 0, 120)).count() == 3
    summary = checks.summarize(
        spark,
        {"m": df},
        [checks.Check("m", "not_null", "id"), checks.Check("m", "unique", "id"), checks.Check("m", "age", "age", checks.outside_range(F.col("age"), 0, 120))],
    )
    assert {(r["test"], r["failures"], r["passed"]) for r in summary.collect()} == {("not_null", 2, False), ("unique", 0, True), ("age", 3, False)}


def _jvm_compatible(spark, reader_json, writer_json):
    jvm = spark.sparkContext._jvm
    parse = lambda s: jvm.org.apache.avro.Schema.Parser().parse(s)
    result = jvm.org.apache.avro.SchemaCompatibility.checkReaderWriterCompatibility(parse(reader_json), parse(writer_json))
    return result.getType().toString() == "COMPATIBLE"


def test_schema_audits_agree_with_avro_itself(spark, sf01):
    versions = read_table(spark, sf01, "schema_versions")
    table = sorted((r["subject"], r["version"], r["schema_json"]) for r in versions.collect())
    adjacent = {(r["subject"], r["version"]): r["compatible"] for r in adjacent_compatibility(versions).collect()}
    transitive = {(r["subject"], r["version"]): (r["compatible_all"], r["first_conflict"]) for r in transitive_compatibility(versions).collect()}
    expected_adjacent, expected_transitive = {}, {}
    for subject, group in itertools.groupby(table, key=lambda t: t[0]):
        group = list(group)
        for i in range(1, len(group)):
            _, version, reader = group[i]
            expected_adjacent[(subject, version)] = _jvm_compatible(spark, reader, group[i - 1][2])
            conflicts = [w[1] for w in group[:i] if not _jvm_compatible(spark, reader, w[2])]
            expected_transitive[(subject, version)] = (not conflicts, min(conflicts) if conflicts else None)
    assert adjacent == expected_adjacent
    assert transitive == expected_transitive
    assert adjacent[("case-string-to-int", 2)] is False


def test_transitive_audit_of_a_field_that_comes_and_goes(spark):
    def schema(*fields):
        return json.dumps({"type": "record", "name": "R", "fields": [dict(name=n, type=t, **({"default": d} if d is not None else {})) for n, t, d in fields]})

    rows = [
        ("s", 1, schema(("a", "int", None), ("b", "string", None))),
        ("s", 2, schema(("a", "int", None))),
        ("s", 3, schema(("a", "long", None), ("b", "string", None))),
        ("s", 4, schema(("a", "int", None), ("b", "string", "x"))),
    ]
    df = spark.createDataFrame(rows, "subject string, version int, schema_json string")
    got = {r["version"]: (r["compatible_all"], r["first_conflict"]) for r in transitive_compatibility(df).collect()}
    assert got == {2: (True, None), 3: (False, 2), 4: (False, 3)}


def test_topic_stats_in_small_chunks_match_brute_force(spark, sf01):
    log = read_table(spark, sf01, "topic_messages")
    small = {tuple(r[:2]): tuple(r[2:]) for r in partition_stats(log, chunk=7).collect()}
    large = {tuple(r[:2]): tuple(r[2:]) for r in partition_stats(log).collect()}
    assert small == large
    rows = log.select("topic", "partition", "offset", "timestamp").collect()
    late = {}
    for key, group in itertools.groupby(sorted(set(tuple(r) for r in rows)), key=lambda r: r[:2]):
        best, n = None, 0
        for r in group:
            if best is not None and r[3] < best:
                n += 1
            best = r[3] if best is None else max(best, r[3])
        late[key] = n
    assert {k: v[-1] for k, v in large.items()} == late


def test_range_bucket(spark):
    df = spark.createDataFrame([(v,) for v in [0, 3, 20, 21, 25, -1, None]], "m int")
    assert [r[0] for r in df.select(range_bucket(F.col("m"), 0, 21, 1)).collect()] == [0, 3, 20, -1, -1, -1, -1]
    assert [r[0] for r in df.select(range_bucket(F.col("m"), 0, 21, 5)).collect()] == [0, 0, 4, -1, -1, -1, -1]


def test_day_copy_prunes_partitions_and_refuses_to_overwrite(spark, sf01):
    out = run_dir(spark, "test_day_copy")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_day_copy LOCATION '{out}/db'")
    log = read_table(spark, sf01, "topic_messages").withColumn("day", F.to_date("timestamp"))
    partitioned_copy(log, "test_day_copy.m", f"{out}/m", ["day"], spread_cols=[F.col("timestamp")])
    table = spark.table("test_day_copy.m")
    start, end = dt.datetime(2024, 6, 10), dt.datetime(2024, 6, 12)
    picked = read_time_range(table, "timestamp", "day", start, end)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    expected = log.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).count()
    assert picked.count() == expected
    with pytest.raises(ValueError):
        partitioned_copy(log, "test_day_copy.m", f"{out}/m2", ["day"])


def test_failed_replacement_keeps_the_old_table(spark):
    out = run_dir(spark, "test_replace")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_replace LOCATION '{out}/db'")
    first = spark.range(10).withColumn("v", F.col("id") * 2)
    assert replace_table(spark, "test_replace.t", first, f"{out}/v1") == 10
    broken = spark.table("test_replace.t").select("id", F.when(F.col("id") == 7, F.raise_error("boom")).otherwise(F.col("v")).alias("v"))
    with pytest.raises(Exception):
        replace_table(spark, "test_replace.t", broken, f"{out}/v2")
    assert sorted(r["v"] for r in spark.table("test_replace.t").collect()) == [i * 2 for i in range(10)]
    smaller = spark.table("test_replace.t").where("id < 3").select("id")
    assert replace_table(spark, "test_replace.t", smaller, f"{out}/v3") == 3
    assert spark.table("test_replace.t").columns == ["id"]


def test_strict_filter_raises_on_bad_text(spark):
    from millrace.operators.filters import at_least

    good = spark.createDataFrame([("20",), ("19",), ("21",)], "age string")
    assert sorted(r[0] for r in at_least(good, "age", 20).collect()) == ["20", "21"]
    bad = spark.createDataFrame([("20",), ("abc",)], "age string")
    with pytest.raises(Exception):
        at_least(bad, "age", 20).collect()


def test_union_all_keeps_duplicates_and_types_nulls(spark):
    from millrace.operators.filters import union_all

    a = spark.sql("SELECT 1 AS id")
    b = spark.sql("SELECT NULL AS id")
    c = spark.sql("SELECT 1 AS id, 'x' AS extra")
    out = union_all(a, b, c)
    assert dict(out.dtypes)["id"] == "int"
    assert sorted((repr(r["id"]), repr(r["extra"])) for r in out.collect()) == [("1", "'x'"), ("1", "None"), ("None", "None")]


def test_prefix_filter_reaches_the_scan(spark, sf01):
    from millrace.operators.filters import starts_with

    df = starts_with(read_table(spark, sf01, "persons"), "first_name", "J")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(first_name,J)" in plan


def test_csv_readers(spark):
    from millrace.sinks.files import append_csv
    from millrace.sources.csv import read_csv_inferred, read_csv_text

    out = run_dir(spark, "test_csv_readers")
    first = spark.createDataFrame([("0012", "2016.10", 1)], "code string, period string, n int")
    append_csv(first, f"{out}/t.csv")
    append_csv(first, f"{out}/t.csv")
    text = read_csv_text(spark, f"{out}/t.csv").collect()
    assert [tuple(r) for r in text] == [("0012", "2016.10", "1")] * 2
    inferred = read_csv_inferred(spark, f"{out}/t.csv")
    assert dict(inferred.dtypes) == {"code": "string", "period": "double", "n": "bigint"}


def test_table_model_and_a_model_built_on_it(spark, sf01):
    from millrace.operators.models import publish_table, publish_view

    out = run_dir(spark, "test_models")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_models LOCATION '{out}/db'")
    read_table(spark, sf01, "app_users").createOrReplaceTempView("test_models_users")
    first = publish_table(spark, "test_models.named_accounts", "SELECT id, name FROM test_models_users WHERE name IS NOT NULL", f"{out}/named")
    second = publish_view(spark, "test_models.first_account", "SELECT * FROM test_models.named_accounts WHERE id = 1")
    assert first.count() == read_table(spark, sf01, "app_users").where("name IS NOT NULL").count()
    assert [r["id"] for r in second.collect()] == [1]


def test_partitioned_copy_splits_a_hot_partition_over_tasks(spark):
    import glob

    out = run_dir(spark, "test_hot_copy")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_hot_copy LOCATION '{out}/db'")
    # Nine rows in ten fall on one day.
    rows = spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, F.date_add(F.lit(dt.date(2024, 6, 1)), (F.col("id") % 7).cast("int"))).otherwise(F.lit(dt.date(2024, 6, 9))).alias("day"),
        F.col("id"),
    )
    # Small inputs are merged into one task by adaptive execution; keep the ranges apart here.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partitioned_copy(rows, "test_hot_copy.t", f"{out}/t", ["day"], spread_cols=[F.col("id")])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    local = out.removeprefix("file:")
    hot_files = glob.glob(f"{local}/t/day=2024-06-09/*.parquet")
    assert len(hot_files) > 1
    assert spark.table("test_hot_copy.t").count() == 20000


def test_publishing_twice_continues_the_offsets(spark):
    from millrace.sinks.topics import publish
    from millrace.sources.topics import MessageLog, read_topic

    out = run_dir(spark, "test_log_offsets")
    log = MessageLog(f"{out}/log", partitions=3)
    rows = spark.range(30).select(F.col("id"), (F.col("id") % 5).cast("string").alias("k"))
    publish(rows, log, "t", value=F.col("id").cast("string"), key=F.col("k"), order_by=["id"])
    publish(rows, log, "t", value=F.col("id").cast("string"), key=F.col("k"), order_by=["id"])
    got = read_topic(spark, log, "t").collect()
    by_partition = {}
    for r in got:
        by_partition.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert len(got) == 60


def test_file_sinks_refuse_an_existing_target(spark):
    from millrace.sinks.files import write_csv, write_parquet
    from millrace.sinks.tables import load_overwrite

    out = run_dir(spark, "test_no_delete")
    df = spark.range(3)
    write_parquet(df, f"{out}/p")
    with pytest.raises(Exception):
        write_parquet(df, f"{out}/p")
    write_csv(df, f"{out}/c")
    with pytest.raises(Exception):
        write_csv(df, f"{out}/c")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS test_no_delete LOCATION '{out}/db'")
    assert load_overwrite(df, "test_no_delete.t", f"{out}/t1") == 3
    assert load_overwrite(spark.range(5), "test_no_delete.t", f"{out}/t2") == 5
    assert spark.table("test_no_delete.t").count() == 5 and spark.read.parquet(f"{out}/t1").count() == 3
