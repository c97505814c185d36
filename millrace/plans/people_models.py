"""People models and data tests.

The people rows are loaded into a table whose columns are all text, two models are published
as views over it -- ages in completed calendar years, and people whose first name starts with
a capital J -- and six data tests run against the models.  Each test returns its failing rows;
the summary has one row per test.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ages import DEFAULT_AS_OF
from millrace.operators import checks
from millrace.operators.columns import all_text, normalize_column_names
from millrace.operators.models import publish_view
from millrace.session import run_database, run_dir
from millrace.sinks.jdbc import load_text_table as load_text_table_jdbc
from millrace.sinks.tables import create_text_table, quote_name
from millrace.sources.jdbc import read_jdbc
from millrace.sources.tables import read_table

log = logging.getLogger(__name__)

TEXT_TABLE_COLUMNS = ["index", "user_id", "first_name", "last_name", "email", "phone", "date_of_birth", "job_title", "sex"]
MODEL_COLUMNS = TEXT_TABLE_COLUMNS[:-1]


def load_text_table(spark: SparkSession, tables_dir: str, table: str, path: str) -> str:
    """Append the people rows to ``table`` (created at ``path`` if absent) with text columns.

    Names are normalized first and must not collide.  Each run appends, so a second run over
    the same input doubles every row.
    """
    rows = all_text(normalize_column_names(read_table(spark, tables_dir, "persons")))
    create_text_table(spark, table, TEXT_TABLE_COLUMNS, path)
    rows.select(*[F.col(f"`{c}`") for c in TEXT_TABLE_COLUMNS]).write.insertInto(table)
    return table


def _setup(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    out = run_dir(spark, job)
    db = run_database(spark, job, f"{out}/db")
    table = f"{db}.people"
    load_text_table(spark, tables_dir, table, f"{out}/db/people")
    return db, table


def calculate_age_sql(table: str, as_of=DEFAULT_AS_OF) -> str:
    """The age model: loaded text rows plus age in completed calendar years as of ``as_of``."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    cols = ", ".join(f"`{c}`" for c in MODEL_COLUMNS)
    return (
        f"SELECT {cols}, CAST(timestampdiff(YEAR, "
        "CASE WHEN date_of_birth RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(date_of_birth, 'yyyy-MM-dd') END, "
        f"DATE'{as_of.isoformat()}') AS INT) AS age FROM {quote_name(table)}"
    )


def first_name_j_sql(table: str) -> str:
    """The name model: loaded text rows whose first name starts with a capital J."""
    cols = ", ".join(f"`{c}`" for c in MODEL_COLUMNS)
    return f"SELECT {cols} FROM {quote_name(table)} WHERE first_name IS NOT NULL AND first_name LIKE 'J%'"


def publish_models(spark: SparkSession, db: str, table: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Publish both models as views in ``db``; they re-read the loaded table when queried."""
    return {
        "calculate_age": publish_view(spark, f"{db}.calculate_age", calculate_age_sql(table, as_of)),
        "filter_user_with_first_name": publish_view(spark, f"{db}.filter_user_with_first_name", first_name_j_sql(table)),
    }


def publish_models_over_jdbc(
    spark: SparkSession, tables_dir: str, url: str, table: str, properties: dict | None = None, as_of=DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """Load the people rows into a relational table over JDBC (all text, appended), read the
    table back over JDBC and publish both models as session views over it."""
    rows = all_text(normalize_column_names(read_table(spark, tables_dir, "persons")))
    load_text_table_jdbc(rows.select(*[F.col(f"`{c}`") for c in TEXT_TABLE_COLUMNS]), url, table, properties)
    source = f"{table.lower()}_source"
    read_jdbc(spark, url, table, properties).createOrReplaceTempView(source)
    return {
        "calculate_age": publish_view(spark, f"{source}_calculate_age", calculate_age_sql(source, as_of), temporary=True),
        "filter_user_with_first_name": publish_view(spark, f"{source}_first_name_j", first_name_j_sql(source), temporary=True),
    }


def text_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-text people table after one load into an empty target."""
    _, table = _setup(spark, tables_dir, "people_text_table_load")
    return spark.table(table)


def calculate_age_model(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of the age model view."""
    db, table = _setup(spark, tables_dir, "people_calculate_age_model")
    return publish_models(spark, db, table, as_of)["calculate_age"]


def first_name_j_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the name model view."""
    db, table = _setup(spark, tables_dir, "people_first_name_j")
    return publish_models(spark, db, table)["filter_user_with_first_name"]


def check_not_null(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failing rows of the not-null tests on the age model's ``user_id`` and ``age``."""
    return checks.not_null_failures(calculate_age_model(spark, tables_dir, as_of), ["user_id", "age"])


def check_unique_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing values of the uniqueness test on the name model's ``user_id``."""
    return checks.unique_failures(first_name_j_model(spark, tables_dir), "user_id")


def check_age_range(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, low: int = 0, high: int = 120) -> DataFrame:
    """Failing rows of the custom age test: age missing, below ``low`` or above ``high``."""
    model = calculate_age_model(spark, tables_dir, as_of)
    return checks.expect_failures(model, checks.outside_range(F.col("age"), low, high))


def models_and_tests(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, jdbc_url: str | None = None, jdbc_properties: dict | None = None
) -> DataFrame:
    """Load, publish both models, and summarise the six data tests.

    The rows that fail a test are stored in the run folder, one table per model, which the log names.
    By default the text table is a catalog table; with ``jdbc_url`` it is a relational table
    loaded and read over JDBC.
    """
    if jdbc_url:
        models = publish_models_over_jdbc(spark, tables_dir, jdbc_url, "PEOPLE", jdbc_properties, as_of)
    else:
        db, table = _setup(spark, tables_dir, "people_models_and_tests")
        models = publish_models(spark, db, table, as_of)
    tests = [
        checks.Check("filter_user_with_first_name", "not_null", "user_id"),
        checks.Check("filter_user_with_first_name", "unique", "user_id"),
        checks.Check("filter_user_with_first_name", "not_null", "first_name"),
        checks.Check("calculate_age", "not_null", "user_id"),
        checks.Check("calculate_age", "not_null", "age"),
        checks.Check("calculate_age", "age_check", "age", checks.outside_range(F.col("age"), 0, 120)),
    ]
    failures = f"{run_dir(spark, 'people_models_and_tests')}/failures"
    log.info("rows that fail the tests of the people models are in %s", failures)
    return checks.summarize(spark, models, tests, failures)
