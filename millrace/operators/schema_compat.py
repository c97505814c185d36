"""Can a newer Avro schema read data written with older ones?

Works on a table of registered schemas ``(subject, version, schema_json)`` of flat records of
primitive fields.  A reader schema accepts a writer schema when every reader field either
exists in the writer with the same type or an allowed promotion, or is absent there and has a
default.  Fields only the writer has are ignored.

The adjacent-version audit is an equi-join of each version with the one before it.  The
all-earlier-versions audit never pairs versions: for each field it derives, with windows over
that field's own occurrences, the earliest version holding each type and the earliest version
lacking the field, and compares those with the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Writer type -> reader types it may be read as (besides itself), per Avro schema resolution.
PROMOTIONS = {
    "int": ["long", "float", "double"],
    "long": ["float", "double"],
    "float": ["double"],
    "string": ["bytes"],
    "bytes": ["string"],
}


def readable_as(writer_type: Column, reader_type: Column) -> Column:
    """True when a value of ``writer_type`` can be read as ``reader_type``."""
    ok = writer_type == reader_type
    for src, targets in PROMOTIONS.items():
        ok = ok | ((writer_type == src) & reader_type.isin(*targets))
    return ok


def schema_fields(versions: DataFrame) -> DataFrame:
    """One row per (subject, version, field); a version without fields keeps one NULL row.

    Columns: ``subject, version, rank`` (1.. within the subject), ``field, type, has_default``.
    """
    latest = versions.dropDuplicates(["subject", "version"])
    ranked = latest.withColumn("rank", F.dense_rank().over(Window.partitionBy("subject").orderBy("version")))
    parsed = ranked.select(
        "subject", "version", "rank", F.from_json("schema_json", "fields array<string>").alias("s")
    )
    fields = parsed.select("subject", "version", "rank", F.explode_outer("s.fields").alias("f"))
    raw_type = F.get_json_object("f", "$.type")
    nested = F.get_json_object(raw_type, "$.type")
    return fields.select(
        "subject",
        "version",
        "rank",
        F.get_json_object("f", "$.name").alias("field"),
        F.when(raw_type.startswith("{"), nested).otherwise(raw_type).alias("type"),
        F.coalesce(F.array_contains(F.json_object_keys("f"), "default"), F.lit(False)).alias("has_default"),
    )


def adjacent_compatibility(versions: DataFrame) -> DataFrame:
    """Per (subject, version) with an earlier version: can it read the version just before?"""
    fields = schema_fields(versions)
    reader = fields.alias("r")
    writer = fields.where(F.col("field").isNotNull()).select(
        "subject", (F.col("rank") + 1).alias("rank"), "field", F.col("type").alias("wtype")
    ).alias("w")
    joined = reader.where(F.col("rank") > 1).join(writer, ["subject", "rank", "field"], "left")
    ok = F.when(F.col("field").isNull(), F.lit(True)).when(
        F.col("wtype").isNull(), F.col("has_default")
    ).otherwise(readable_as(F.col("wtype"), F.col("type")))
    return joined.groupBy("subject", "version").agg(F.bool_and(ok).alias("compatible"))


def transitive_compatibility(versions: DataFrame) -> DataFrame:
    """Per (subject, version) with earlier versions: can it read every earlier version, and
    which is the lowest earlier version it cannot read."""
    fields = schema_fields(versions)
    present = fields.where(F.col("field").isNotNull())

    # Earliest version (by rank) in which each field appears with each type.
    first_typed = present.groupBy("subject", "field", F.col("type").alias("wtype")).agg(F.min("rank").alias("wrank"))

    # Earliest version lacking each field: the first gap in the ranks holding it, else one past
    # the last of them.
    by_rank = Window.partitionBy("subject", "field").orderBy("rank")
    gaps = present.select(
        "subject",
        "field",
        "rank",
        F.lag("rank").over(by_rank).alias("prev"),
    )
    gap_start = F.when(F.col("prev").isNull() & (F.col("rank") > 1), F.lit(1)).when(
        F.col("rank") - F.col("prev") > 1, F.col("prev") + 1
    )
    first_absent = gaps.groupBy("subject", "field").agg(
        F.least(F.min(gap_start), F.max("rank") + 1).alias("arank")
    )

    reader = fields.where(F.col("rank") > 1)
    typed = reader.join(first_typed, ["subject", "field"], "left").where(
        F.col("wrank").isNotNull() & (F.col("wrank") < F.col("rank")) & ~readable_as(F.col("wtype"), F.col("type"))
    )
    type_conflicts = typed.groupBy("subject", "version", "field").agg(F.min("wrank").alias("crank"))
    missing = reader.join(first_absent, ["subject", "field"], "left").select(
        "subject",
        "version",
        "field",
        F.when(
            ~F.col("has_default") & F.col("field").isNotNull() & (F.coalesce(F.col("arank"), F.lit(1)) < F.col("rank")),
            F.coalesce(F.col("arank"), F.lit(1)),
        ).alias("crank"),
    )
    conflicts = type_conflicts.unionByName(missing).groupBy("subject", "version").agg(F.min("crank").alias("crank"))
    rank_to_version = fields.select("subject", F.col("rank").alias("crank"), F.col("version").alias("first_conflict")).distinct()
    readers = reader.select("subject", "version").distinct()
    result = readers.join(conflicts, ["subject", "version"], "left").join(rank_to_version, ["subject", "crank"], "left")
    return result.select(
        "subject",
        "version",
        F.col("first_conflict").isNull().alias("compatible_all"),
        F.col("first_conflict").cast("int").alias("first_conflict"),
    )
