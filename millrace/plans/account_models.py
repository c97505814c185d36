"""Account models: a table of all known account versions, a view built on it, and their data tests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import checks
from millrace.operators.models import publish_table, publish_view
from millrace.session import run_database, run_dir
from millrace.sinks.tables import quote_name
from millrace.sources.tables import table_path

log = logging.getLogger(__name__)

MATERIALIZED = {"accounts": "table", "identified_accounts": "view"}


def accounts_sql(tables_dir: str) -> str:
    """Every account as first stored and as each insert or update edit left it."""
    accounts, edits = (f"parquet.`{table_path(tables_dir, name)}`" for name in ("app_users", "user_edits"))
    return (
        f"SELECT id, name, email FROM {accounts} "
        f"UNION ALL SELECT user_id, name, email FROM {edits} WHERE action IN ('insert', 'update')"
    )


def model_chain(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Publish both models in ``database`` (by default a new one) and run their data tests.

    Models that the database already holds are replaced.  One row per model and test; a failed
    test is reported and does not stop the job.  The rows that fail are stored in the run folder, one
    table per model, which the log names.
    """
    out = run_dir(spark, "user_model_chain")
    database = database or run_database(spark, "user_model_chain", f"{out}/db")
    table = f"{database}.accounts"
    models = {
        "accounts": publish_table(spark, table, accounts_sql(tables_dir), f"{out}/accounts"),
        "identified_accounts": publish_view(
            spark, f"{database}.identified_accounts", f"SELECT id, name, email FROM {quote_name(table)} WHERE id IS NOT NULL"
        ),
    }
    tests = checks.summarize(spark, models, [checks.Check(model, kind, "id") for model in models for kind in ("not_null", "unique")], f"{out}/failures")
    log.info("rows that fail the tests of the account models are in %s", f"{out}/failures")
    accounts, identified = (models[model].agg(F.count("*").alias("rows")).withColumns({"model": F.lit(model), "materialized": F.lit(kind)}) for model, kind in MATERIALIZED.items())
    return tests.join(accounts.unionByName(identified), "model").select("model", "materialized", "test", "column", "rows", "failures", "passed")
