"""Account jobs: applying the edit log to the snapshot, lookups, JSON export, and flattening
landed API responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import json_integer, json_value
from millrace.operators import changes
from millrace.session import run_database, run_dir
from millrace.sinks.files import write_csv, write_json_lines, write_parquet
from millrace.sinks.tables import register_table, replace_table
from millrace.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

ACCOUNT_COLUMNS = ["id", "name", "email", "created_at"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "app_users").select(*ACCOUNT_COLUMNS), read_table(spark, tables_dir, "user_edits")


def changes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole edit log to the stored snapshot and replace it with the result.

    The snapshot file is declared as a table; the new snapshot is staged and swapped in, so a
    failure keeps the previous one.  Returns the stored snapshot afterwards.
    """
    out = run_dir(spark, "user_changes_apply")
    db = run_database(spark, "user_changes_apply", f"{out}/db")
    table = f"{db}.app_users"
    read_table(spark, tables_dir, "app_users")
    register_table(spark, table, table_path(tables_dir, "app_users"))
    edits = read_table(spark, tables_dir, "user_edits")
    snapshot = spark.table(table).select(*ACCOUNT_COLUMNS)
    count = replace_table(spark, table, changes.apply_edit_log(snapshot, edits), f"{out}/db/app_users-next")
    log.info("user_changes_apply stored %d accounts", count)
    return spark.table(table)


def insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot plus the accounts created by insert edits."""
    return changes.insert_accounts(*_inputs(spark, tables_dir))


def update_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with the latest update per account applied."""
    return changes.update_accounts(*_inputs(spark, tables_dir))


def delete_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot without the accounts named by delete edits."""
    return changes.delete_accounts(*_inputs(spark, tables_dir))


def lookup_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose id is requested by any edit (one row each; unknown ids give nothing)."""
    snapshot, edits = _inputs(spark, tables_dir)
    return changes.lookup_accounts(snapshot, edits, "user_id")


def account_json(df: DataFrame) -> DataFrame:
    """``id`` and a compact JSON object with id, name, email (NULL written as null)."""
    body = F.to_json(F.struct("id", "name", "email"), {"ignoreNullFields": "false"})
    return df.select("id", body.alias("json"))


def list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every account as a JSON line, highest id first; returns what the files hold."""
    out = run_dir(spark, "user_list_export")
    accounts = read_table(spark, tables_dir, "app_users")
    write_json_lines(account_json(accounts).orderBy(F.col("id").desc()).select("json"), f"{out}/accounts.jsonl")
    lines = spark.read.text(f"{out}/accounts.jsonl")
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def api_user_rows(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per object in the JSON array bodies of successful responses, with the response's columns in ``keep``.

    Bodies that are NULL, truncated, not JSON, not arrays or empty give no rows; ``id`` is
    kept only when it is a JSON integer.
    """
    ok = responses.where(F.col("http_status") == 200)
    items = F.try_variant_get(json_value(F.col("body")), "$", "array<variant>")
    elements = ok.select("response_id", *keep, F.posexplode(items).alias("pos", "e"))
    objects = elements.where(F.try_variant_get("e", "$", "map<string,variant>").isNotNull())
    return objects.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        json_integer(F.col("e"), "$.id").alias("id"),
        F.try_variant_get("e", "$.name", "string").alias("name"),
        F.try_variant_get("e", "$.email", "string").alias("email"),
        *keep,
    )


def api_users_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the landed API responses and write the users as header CSV."""
    out = run_dir(spark, "api_users_to_csv")
    rows = api_user_rows(read_table(spark, tables_dir, "api_responses"))
    write_csv(rows, f"{out}/users.csv", header=True)
    return rows


def history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every account, with the time span in which it was valid."""
    return changes.account_history(*_inputs(spark, tables_dir))


def last_fetched(responses: DataFrame) -> DataFrame:
    """Per account id what the last response holding it says: ``id, name, email, fetched_at``.

    Later responses win, then later places in the list.  Entries without a whole number as id are left out.
    """
    users = api_user_rows(responses, "fetched_at").where(F.col("id").isNotNull())
    order = F.struct("fetched_at", "response_id", "position")
    return users.groupBy("id").agg(F.max_by(F.struct("name", "email", "fetched_at"), order).alias("_last")).select("id", "_last.*")


def failed_fetches(responses: DataFrame) -> DataFrame:
    """Responses without a readable list of accounts, and why: another status, or a body that isn't a JSON array."""
    readable = F.coalesce(F.schema_of_variant(json_value(F.col("body"))).startswith("ARRAY"), F.lit(False))
    reason = F.when(F.col("http_status").eqNullSafe(200), F.when(~readable, "unreadable body")).otherwise("status")
    return responses.select("response_id", "fetched_at", "url", "http_status", reason.alias("reason")).where("reason IS NOT NULL")


def sync_accounts(spark: SparkSession, table: str, responses: DataFrame, out: str) -> None:
    """Bring the stored accounts of ``table`` up to date, and write the failed fetches to ``out``.

    The new snapshot is staged and swapped in, so a failure keeps the previous one.
    """
    write_parquet(failed_fetches(responses), f"{out}/failed_fetches.parquet")
    snapshot = spark.table(table).select(*ACCOUNT_COLUMNS)
    count = replace_table(spark, table, changes.merge_fetched(snapshot, last_fetched(responses)), f"{out}/accounts.parquet")
    log.info("the accounts table has %d rows after the sync", count)


def api_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored account snapshot up to date from the landed API responses; returns the stored rows."""
    out = run_dir(spark, "user_api_sync")
    table = f"{run_database(spark, 'user_api_sync', f'{out}/db')}.app_users"
    register_table(spark, table, table_path(tables_dir, "app_users"))
    sync_accounts(spark, table, read_table(spark, tables_dir, "api_responses"), out)
    return spark.table(table)
