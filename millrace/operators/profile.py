"""What the columns of tables hold: missing, blank and different values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_COLUMNS = ["table", "column", "rows", "nulls", "blanks", "distinct_values", "not_null", "unique"]


def _identity(column: Column, kind: T.DataType) -> Column:
    """A short text that is the same for equal values only.  Long texts shouldn't cross the network whole."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.sha2(column.cast("binary"), 256)
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        # Adding zero turns -0.0 into 0.0.
        return (column + F.lit(0.0)).cast("string")
    return column.cast("string")


def _cells(name: str, rows: DataFrame) -> DataFrame:
    """One row per cell: table, column, identity of the value, and whether it is a blank text."""
    cells = []
    for field in rows.schema.fields:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        blank = F.coalesce(F.trim(column) == "", F.lit(False)) if isinstance(field.dataType, T.StringType) else F.lit(False)
        cells.append(F.struct(F.lit(field.name).alias("column"), _identity(column, field.dataType).alias("value"), blank.alias("blank")))
    return rows.select(F.lit(name).alias("table"), F.inline(F.array(*cells)))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, also for tables without rows.

    ``blanks`` counts texts of nothing but spaces, ``distinct_values`` the different non-NULL values;
    ``unique`` says that none of them repeats.  All tables are read once, and equal values are counted
    together before they are shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = reduce(DataFrame.unionByName, [_cells(name, rows) for name, rows in tables.items()])
    values = cells.groupBy("table", "column", "value", "blank").agg(F.count("*").alias("uses"))
    known = F.col("value").isNotNull()
    counted = values.groupBy("table", "column").agg(
        F.sum("uses").alias("rows"),
        F.sum(F.when(~known, F.col("uses"))).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("uses"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    names = spark.createDataFrame([(name, column) for name, rows in tables.items() for column in rows.columns], "table string, column string")
    counts = names.join(counted, ["table", "column"], "left").na.fill(0)
    whole = counts.withColumn("not_null", F.col("nulls") == 0).withColumn("unique", F.col("distinct_values") == F.col("rows") - F.col("nulls"))
    return whole.select(PROFILE_COLUMNS)
