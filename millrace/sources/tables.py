"""Reading the input tables a job is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import prepare


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``tables_dir`` after pinning the session's UTC/ANSI settings."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read a catalog table by its (optionally database-qualified) name."""
    return spark.table(qualified_name)
