"""Residents jobs: a minimum-age export and one sentence per resident."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.casts import is_unicode_integer, unicode_integer_at_least
from millrace.session import run_dir
from millrace.sinks.files import write_csv_unless_empty
from millrace.sources.tables import read_table

log = logging.getLogger(__name__)


class InvalidAgeError(ValueError):
    """Some resident ages are missing or not integers; nothing was written."""


def min_age_export(
    spark: SparkSession,
    tables_dir: str,
    min_age: int = 20,
    out_path: str | None = None,
    replace: bool = False,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Residents aged at least ``min_age``, written as header CSV (to ``out_path``, replacing an
    existing file there only when ``replace``; by default to a new run folder).

    Ages are text; a valid age is an optional sign and decimal digits (any script) with
    optional surrounding white space.  Rows with a missing or invalid age are written as CSV to
    ``quarantine_path`` (by default beside the export in the run folder).  With ``strict`` one
    such row fails the job before anything is written.  No file is written for no rows.
    """
    residents = read_table(spark, tables_dir, "residents").select("name", "age", "city")
    valid = is_unicode_integer(F.col("age"))
    if strict:
        invalid = residents.agg(F.count_if(~valid).alias("bad")).first()["bad"]
        if invalid:
            raise InvalidAgeError(f"{invalid} resident rows have a missing or invalid age")
    kept = residents.where(unicode_integer_at_least(F.col("age"), min_age))
    out = run_dir(spark, "residents_min_age_export")
    if not write_csv_unless_empty(kept, out_path or f"{out}/residents.csv", header=True, replace=replace):
        log.info("no resident is %d or older; nothing written", min_age)
    write_csv_unless_empty(residents.where(~valid), quarantine_path or f"{out}/quarantine.csv", header=True, replace=replace)
    return kept


def formatted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per resident, values inserted exactly as stored (NULL as empty text)."""
    residents = read_table(spark, tables_dir, "residents")
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("name", "age", "city")]
    return residents.select(F.format_string("%s is %s years old and lives in %s.", *parts).alias("line"))
