"""Business survey jobs: totals of the safely cast value, top totals, a bound parameter, a
rewrite to a named table, an in-place replacement, approximate quantiles, and yearly changes.

The summed value is also a group key: groups are (Variable_name, Year, Value text,
Variable_code), so each total is the integer value times the number of rows reporting it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.casts import strict_long
from millrace.functions.randomness import uniform_int
from millrace.operators.aggregates import approx_quantiles, top_k
from millrace.session import run_database, run_dir
from millrace.sinks.tables import register_table, replace_table
from millrace.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

# Lower bound for the bounded reports unless the caller passes one.
DEFAULT_MIN_VALUE = 100

GROUP_KEYS = ["Variable_name", "Variable_code", "Year", "Value"]
TIE_BREAK = ["Variable_name", "Year", "Value", "Variable_code"]

# Totals at or above a bound; the bound is a named parameter marker, never spliced into text.
TOTALS_MIN_VALUE_SQL = """
SELECT Variable_name, Variable_code, Year, Value,
       concat(Variable_name, Variable_code) AS NameCode,
       sum(v) AS total_count
FROM {typed}
WHERE v >= :min_value
GROUP BY Variable_name, Variable_code, Year, Value
"""


def typed(survey: DataFrame) -> DataFrame:
    """Group keys plus ``v``: the value as a 64-bit integer, rows without one dropped."""
    return survey.select(*GROUP_KEYS, strict_long(F.col("Value")).alias("v")).where(F.col("v").isNotNull())


def totals(rows: DataFrame) -> DataFrame:
    """Total of ``v`` per group, with the name-and-code label."""
    agg = rows.groupBy(*GROUP_KEYS).agg(F.sum("v").alias("total_count"))
    return agg.select(*GROUP_KEYS, F.concat("Variable_name", "Variable_code").alias("NameCode"), "total_count")


def ranked(total_rows: DataFrame, k: int) -> DataFrame:
    """The first ``k`` totals by size, ties broken by name, year, value and code."""
    order = [F.col("total_count").desc()] + [F.col(c).asc() for c in TIE_BREAK]
    return top_k(total_rows, k, order)


def totals_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals for every group over the whole table."""
    return totals(typed(read_table(spark, tables_dir, "survey_values")))


def top_totals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest totals, numbered by rank."""
    return ranked(totals_by_value(spark, tables_dir), k)


def totals_min_value(spark: SparkSession, tables_dir: str, min_value: int = DEFAULT_MIN_VALUE) -> DataFrame:
    """Totals over rows whose integer value is at least ``min_value`` (a bound parameter)."""
    rows = typed(read_table(spark, tables_dir, "survey_values"))
    return spark.sql(TOTALS_MIN_VALUE_SQL, args={"min_value": int(min_value)}, typed=rows)


def top_totals_rewrite(
    spark: SparkSession,
    tables_dir: str,
    min_value: int = DEFAULT_MIN_VALUE,
    k: int = 10,
    seed: int = 42,
    target: str | None = None,
    source: str = "survey_values",
) -> DataFrame:
    """The ``k`` largest totals at or above ``min_value`` with a random ``Age`` in 1..100,
    replacing the rows and schema of ``target`` (which must differ from the source).

    The age is fixed by the seed and the row's group, so a rerun writes the same ages.
    """
    if target is not None and target.split(".")[-1] == source:
        raise ValueError("the target table must differ from the source table")
    out = run_dir(spark, "survey_top_totals_rewrite")
    table = target or f"{run_database(spark, 'survey_top_totals_rewrite', f'{out}/db')}.survey_top_totals"
    top = ranked(totals_min_value(spark, tables_dir, min_value), k)
    group = F.to_json(F.struct(*[F.col(c) for c in GROUP_KEYS]))
    with_age = top.withColumn("Age", uniform_int(seed, group, 1, 100))
    count = replace_table(spark, table, with_age, f"{out}/tables/{table.split('.')[-1]}")
    log.info("survey_top_totals_rewrite loaded %d rows into %s", count, table)
    return spark.table(table)


def replace_valid_rows(spark: SparkSession, table: str, staging_path: str) -> int:
    """Replace ``table`` by its own rows whose Value is a valid integer; return the count."""
    rows = spark.table(table).where(strict_long(F.col("Value")).isNotNull())
    return replace_table(spark, table, rows, staging_path)


def table_replace_self(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the survey file as a table, replace it in place by its valid-integer rows and
    return its contents afterwards.  The original file is only read, never changed."""
    out = run_dir(spark, "survey_table_replace_self")
    db = run_database(spark, "survey_table_replace_self", f"{out}/db")
    table = f"{db}.survey_values"
    read_table(spark, tables_dir, "survey_values")
    register_table(spark, table, table_path(tables_dir, "survey_values"))
    count = replace_valid_rows(spark, table, f"{out}/db/survey_values-v2")
    log.info("survey_table_replace_self kept %d rows", count)
    return spark.table(table)


def value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per variable: exact count of integer values and approximate p50, p90, p99."""
    survey = read_table(spark, tables_dir, "survey_values")
    rows = survey.select("Variable_name", strict_long(F.col("Value")).alias("v"))
    return approx_quantiles(rows, "Variable_name", F.col("v"), {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def year_on_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per industry, variable and year: the total, the rows without a usable value, and the change
    in percent from the year before.  A missing year has no stand-in: the change is then NULL."""
    survey = read_table(spark, tables_dir, "survey_values")
    keys = ["Industry_code", "Variable_code", "Year"]
    rows = survey.select(*keys, strict_long(F.col("Value")).alias("v"))
    yearly = rows.groupBy(*keys).agg(F.sum("v").alias("total"), F.count_if(F.col("v").isNull()).alias("withheld"))
    before = Window.partitionBy("Industry_code", "Variable_code").orderBy("Year")
    previous = F.when(F.lag("Year").over(before) == F.col("Year") - 1, F.lag("total").over(before))
    change = 100 * (F.col("total").cast("double") - F.col("previous_total")) / F.nullif(F.abs("previous_total"), F.lit(0))
    return yearly.withColumn("previous_total", previous).withColumn("change_pct", change)
