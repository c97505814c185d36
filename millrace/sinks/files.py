"""File sinks and their matching readers.

The CSV dialect: comma separated, double quotes around values that need them, a quote inside
a value doubled, and no trimming of leading or trailing spaces.  NULL is written as an empty
unquoted field and the empty string as ``""``, so ``read_csv(..., keep_empty_strings=True)``
gives back exactly what was written.  Every sink writes a folder of part files, one per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Left to guess, the reader takes a carriage return in the first value for the line end.
    "lineSep": "\n",
}

# A null marker that never occurs in text, so an unquoted empty field is the only NULL.
_UNUSED_NULL_MARKER = "\u0000\u0001null"


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files under ``path`` (a header in each part when asked).

    By default an existing ``path`` fails the write; pass ``mode="overwrite"`` to replace it.
    """
    (df.write.mode(mode).options(**CSV_DIALECT).option("header", str(header).lower()).csv(path))


def exact_text(df: DataFrame) -> DataFrame:
    """All columns as text that keeps every digit; times keep their microseconds, and instants their offset from UTC."""

    def written(column: StructField) -> Column:
        value = F.col(f"`{column.name}`")
        if column.dataType.typeName() == "timestamp":
            value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        return value.cast("string").alias(column.name)

    return df.select(*[written(column) for column in df.schema.fields])


def append_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Add ``df`` as new part files to the CSV folder at ``path``.

    Each load writes its own parts with a header; readers with ``header=True`` drop the header
    of every part, so the folder reads as one table with a single header row.
    """
    write_csv(df, path, header=header, mode="append")


def write_csv_unless_empty(df: DataFrame, path: str, header: bool = True, replace: bool = False) -> bool:
    """Write ``df`` as CSV at ``path`` (replacing an existing one only when ``replace``); write
    nothing and return False when it has no rows."""
    if df.isEmpty():
        return False
    write_csv(df, path, header=header, mode="overwrite" if replace else "errorifexists")
    return True


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    keep_empty_strings: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV written in the dialect above with a declared schema.

    With ``check_header`` the header names are validated against the schema and a mismatch
    fails the read instead of binding columns by position.  With ``keep_empty_strings`` a
    quoted ``""`` reads back as the empty string; otherwise it reads as NULL.
    """
    reader = (
        spark.read.schema(schema)
        .options(**CSV_DIALECT)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
    )
    if header and check_header:
        reader = reader.option("enforceSchema", "false")
    if keep_empty_strings:
        reader = reader.option("nullValue", _UNUSED_NULL_MARKER).option("emptyValue", "")
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet under ``path``; ``mode="overwrite"`` replaces an existing one."""
    df.write.mode(mode).parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON text per row from a single string column, as JSON lines files."""
    df.write.mode(mode).text(path)
