"""Catalog tables on Parquet: namespaces, loads, replacement from a query, partitioned copies.

Parquet tables are not transactional, so replacing one is done by staging: the new rows are
written to a fresh folder first and the table is re-pointed at that folder only after the write
succeeds.  A failed job leaves the table with its previous rows and schema.  One writer per
table at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Back-quote each part of a possibly database-qualified name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database ``name`` when absent (optionally stored at ``location``)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog knows a table or view called ``name``."""
    return spark.catalog.tableExists(name)


def load_append(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to ``table``, creating it (stored at ``path`` when given) if absent."""
    writer = df.write.mode("append").format("parquet")
    if path and not table_exists(df.sparkSession, table):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def load_overwrite(df: DataFrame, table: str, path: str) -> int:
    """Replace the rows of ``table`` with ``df``, written to the new folder ``path`` first.

    Same as ``replace_table``: the table is re-pointed only after the write succeeds and its
    earlier files are left in place.  Returns the number of rows loaded.
    """
    return replace_table(df.sparkSession, table, df, path)


def create_text_table(spark: SparkSession, table: str, columns: list[str], path: str) -> None:
    """Create ``table`` with every column typed as text, when it does not exist yet."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({cols}) USING parquet LOCATION '{path}'")


def replace_table(spark: SparkSession, table: str, df: DataFrame, staging_path: str, before_switch: Callable[[], None] | None = None) -> int:
    """Replace the rows and schema of ``table`` with ``df``; return the number of rows loaded.

    ``df`` may read ``table`` itself.  Its rows are written to ``staging_path`` (which must not
    exist), then ``before_switch`` is called; only then is the table re-pointed there, so a failure
    at any point before keeps the old table whole.
    """
    seen = Observation(f"replace_{abs(hash((table, staging_path)))}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(staging_path)
    if before_switch:
        before_switch()
    _point_table(spark, table, staging_path)
    return int(seen.get["rows"])


def _point_table(spark: SparkSession, table: str, path: str) -> None:
    """Let ``table`` hold the files at ``path``, whether or not it exists and has the same columns."""
    if not table_exists(spark, table):
        register_table(spark, table, path)
    elif spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{path}'")
    else:
        # The catalog can't change columns and files at once, so the new table takes over the old one's name.
        database, dot, name = table.rpartition(".")
        own = uuid.uuid4().hex[:8]
        fresh, old = (f"{database}{dot}{name}_{role}_{own}" for role in ("new", "old"))
        register_table(spark, fresh, path)
        spark.sql(f"ALTER TABLE {quote_name(table)} RENAME TO {quote_name(old)}")
        try:
            spark.sql(f"ALTER TABLE {quote_name(fresh)} RENAME TO {quote_name(table)}")
        except Exception:
            spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(table)}")
            raise
        spark.sql(f"DROP TABLE {quote_name(old)}")
    spark.sql(f"REFRESH TABLE {quote_name(table)}")


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Declare an external Parquet table over existing files (the files are never modified)."""
    spark.sql(f"CREATE TABLE {quote_name(table)} USING parquet LOCATION '{path}'")


def partitioned_copy(
    df: DataFrame,
    table: str,
    path: str,
    partition_cols: list[str],
    spread_cols: list | None = None,
) -> None:
    """Create ``table`` at ``path`` partitioned by ``partition_cols``; fail if it exists.

    Rows are range-partitioned on the partition columns followed by ``spread_cols`` (default:
    a hash of the whole row), so one very large partition value is split over several tasks
    and files while small values share a task.  The number of ranges is the session's shuffle
    partition count; adaptive execution merges ranges when the input is small.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        raise ValueError(f"table {table} already exists")
    spread = spread_cols or [F.xxhash64(*[F.col(c) for c in df.columns])]
    arranged = df.repartitionByRange(*[F.col(c) for c in partition_cols], *spread)
    (arranged.write.mode("errorifexists").format("parquet").partitionBy(*partition_cols)
     .option("path", path).saveAsTable(table))
