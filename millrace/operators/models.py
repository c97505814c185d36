"""Models: named queries published as views or tables, possibly built on one another.

A view re-reads its source every time it is queried; a table is computed once.  Names are
back-quoted, so column names with spaces or reserved words such as ``index`` need no care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sinks.tables import quote_name, replace_table


def publish_view(spark: SparkSession, name: str, sql: str, temporary: bool = False) -> DataFrame:
    """Create or replace the view ``name`` as ``sql`` and return it.

    A temporary view lives in the session only; it is needed when ``sql`` reads another
    temporary view, such as a table read over JDBC.
    """
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    target = f"`{name}`" if temporary else quote_name(name)
    spark.sql(f"CREATE OR REPLACE {kind} {target} AS {sql}")
    return spark.table(name)


def publish_table(spark: SparkSession, name: str, sql: str, path: str) -> DataFrame:
    """Compute ``sql`` once and store it as table ``name`` in the new folder ``path``.

    An existing table of that name is re-pointed to the new rows only after they are written,
    so readers never see a partial model; its earlier files are left in place.
    """
    replace_table(spark, name, spark.sql(sql), path)
    return spark.table(name)
