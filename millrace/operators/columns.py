"""Column naming and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str, spaces_to_underscores: bool = True) -> str:
    """Trimmed, lower-cased name; each inner space becomes ``_`` when asked."""
    out = name.strip().lower()
    return out.replace(" ", "_") if spaces_to_underscores else out


def normalize_column_names(df: DataFrame, spaces_to_underscores: bool = True) -> DataFrame:
    """Rename every column to its normalized name; names that collide fail the job."""
    names = [normalized_name(c, spaces_to_underscores) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalize to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def all_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (numbers as their decimal digits); NULL stays NULL."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
