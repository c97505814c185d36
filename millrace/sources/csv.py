"""Reading CSV: every value as text, with inferred types, or with a declared schema.

All readers use the dialect of ``sinks.files`` (comma, double quotes, doubled quote inside a
value, no trimming) and read a folder of part files as one dataset, dropping each part's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sinks.files import CSV_DIALECT, read_csv


def read_csv_text(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every column as text, named by the header; an empty field reads as NULL."""
    return (
        spark.read.options(**CSV_DIALECT)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .csv(path)
    )


_WHOLE = r"^(0|-?[1-9][0-9]*)$"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[-+][0-9]{2}:[0-9]{2})?$"


def detect_types(texts: DataFrame) -> dict[str, str]:
    """The type of each text column that holds all its values exactly, found in one pass over all rows.

    Whole numbers give ``bigint``, other numbers ``double``, dates with times ``timestamp``, anything
    else ``string``.  So do numbers that would not come back as written (``0012``, or beyond 64 bits), a
    column with a single odd value, and one without values.
    """
    kinds = {"bigint": _WHOLE, "double": _NUMBER, "timestamp": _TIME}
    fits = []
    for place, name in enumerate(texts.columns):
        value = F.col(f"`{name}`")
        for kind, pattern in kinds.items():
            fit = value.isNull() | (value.rlike(pattern) & value.try_cast(kind).isNotNull())
            if kind == "double":
                # A whole number beyond 2**53 among fractions would lose digits.
                fit &= value.isNull() | ~value.rlike(_WHOLE) | (F.length(value) <= 15)
            fits.append(F.min(fit).alias(f"{place} {kind}"))
        fits.append(F.count(value).alias(f"{place} values"))
    found = texts.agg(*fits).first()
    return {
        name: next((kind for kind in kinds if found[f"{place} values"] and found[f"{place} {kind}"]), "string")
        for place, name in enumerate(texts.columns)
    }


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Columns named by the header and typed by their values (see ``detect_types``); an empty field is NULL."""
    texts = read_csv_text(spark, path, header)
    return texts.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in detect_types(texts).items()])


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, keep_empty_strings: bool = False) -> DataFrame:
    """The declared schema, with header names checked against it (a mismatch fails the read)."""
    return read_csv(spark, path, schema, header=True, keep_empty_strings=keep_empty_strings, check_header=True)
