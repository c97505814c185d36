"""A profile of all landed tables, to write models and data tests from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.profile import profile_columns
from millrace.sources.tables import read_table

LANDED_TABLES = (
    "persons", "residents", "survey_values", "series_obs", "word_counts", "app_users", "user_edits", "api_responses",
    "topic_messages", "avro_messages", "schema_versions",
)


def tables_profile(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = LANDED_TABLES) -> DataFrame:
    """Missing, blank and different values of every column of the named tables."""
    return profile_columns({name: read_table(spark, tables_dir, name) for name in names})
