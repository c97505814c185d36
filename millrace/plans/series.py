"""Statistical series jobs: cleaning and loading, gapless ids, random creation times and
partitioned copies."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.casts import decimal_number
from millrace.functions.randomness import uniform_second
from millrace.operators.filters import preview
from millrace.operators.ids import with_file_order_id
from millrace.operators.partitioning import range_bucket
from millrace.session import run_database, run_dir
from millrace.sinks.files import append_csv, read_csv, write_csv
from millrace.sinks.tables import create_namespace, load_append, partitioned_copy
from millrace.sources.tables import read_table

log = logging.getLogger(__name__)

CREATED_FROM = _dt.datetime(2023, 1, 1, 0, 0, 0)
CREATED_TO = _dt.datetime(2025, 1, 1, 0, 0, 0)


def clean(series: DataFrame) -> DataFrame:
    """Parse ``Data_value``, drop rows missing it, ``Series_reference`` or ``Period``, and
    divide the value by 100.  Other columns are unchanged."""
    value = decimal_number(F.col("Data_value"))
    kept = series.withColumn("Data_value", value).where(
        F.col("Data_value").isNotNull() & F.col("Series_reference").isNotNull() & F.col("Period").isNotNull()
    )
    return kept.withColumn("Data_value", F.col("Data_value") / F.lit(100))


def clean_load(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Clean the series, write them as header CSV, and append them to a table.

    The namespace is created when absent; the table load reads the CSV back (headers
    skipped) so the table holds exactly what the file holds.  Returns the table's rows.
    """
    out = run_dir(spark, "series_clean_load")
    cleaned = clean(read_table(spark, tables_dir, "series_obs"))
    db = namespace or run_database(spark, "series_clean_load", f"{out}/db")
    create_namespace(spark, db)
    write_csv(cleaned, f"{out}/series.csv", header=True)
    loaded = read_csv(spark, f"{out}/series.csv", cleaned.schema, header=True, keep_empty_strings=True)
    load_append(loaded, f"{db}.series", f"{out}/db/series")
    return spark.table(f"{db}.series")


def csv_append_chunks(spark: SparkSession, tables_dir: str, chunks: int = 4) -> DataFrame:
    """Clean the series and write them to one CSV folder in ``chunks`` loads: the first load
    replaces the folder, later ones append.  Each part carries a header, which the reader
    drops, so the folder reads as one table.  Returns what the folder holds."""
    out = run_dir(spark, "series_csv_append_chunks")
    cleaned = clean(read_table(spark, tables_dir, "series_obs"))
    chunk = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cleaned.columns]), F.lit(chunks))
    # Cached for the loads so the source is scanned and cleaned once, then released.
    keyed = cleaned.withColumn("_chunk", chunk).persist()
    try:
        for i in range(chunks):
            part = keyed.where(F.col("_chunk") == i).drop("_chunk")
            if i == 0:
                write_csv(part, f"{out}/series.csv", header=True)
            else:
                append_csv(part, f"{out}/series.csv", header=True)
    finally:
        keyed.unpersist()
    return read_csv(spark, f"{out}/series.csv", cleaned.schema, header=True, keep_empty_strings=True)


def gapless_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series rows with an id 1..N in input order (files by name, rows by position)."""
    return with_file_order_id(read_table(spark, tables_dir, "series_obs"))


def enrich(series_scan: DataFrame, seed) -> DataFrame:
    """Add a gapless id, a random creation second (text) and its day."""
    numbered = with_file_order_id(series_scan)
    created = uniform_second(seed, F.col("id"), CREATED_FROM, CREATED_TO)
    return numbered.withColumn("Created_Date", F.date_format(created, "yyyy-MM-dd HH:mm:ss")).withColumn(
        "created_day", F.to_date(created)
    )


def enrich_day_partition(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Enrich the series rows, load them into a table, preview ten rows, then copy the table
    into one partitioned by creation day (rows without a time are dropped; an existing copy
    fails the job).  Returns the partitioned copy."""
    out = run_dir(spark, "series_enrich_day_partition")
    db = run_database(spark, "series_enrich_day_partition", f"{out}/db")
    enriched = enrich(read_table(spark, tables_dir, "series_obs"), seed)
    load_append(enriched, f"{db}.series_enriched", f"{out}/db/series_enriched")
    loaded = spark.table(f"{db}.series_enriched")
    log.info("series_enriched preview:\n%s", "\n".join(str(r) for r in preview(loaded, 10)))
    partitioned_copy(
        loaded.where(F.col("Created_Date").isNotNull()),
        f"{db}.series_by_day",
        f"{out}/db/series_by_day",
        ["created_day"],
        spread_cols=[F.col("id")],
    )
    return spark.table(f"{db}.series_by_day")


def magnitude_range_partition(spark: SparkSession, tables_dir: str, start: int = 0, end: int = 21, step: int = 1) -> DataFrame:
    """Copy the series rows into a table partitioned by integer ranges of ``Magnitude``."""
    out = run_dir(spark, "series_magnitude_range_partition")
    db = run_database(spark, "series_magnitude_range_partition", f"{out}/db")
    series = read_table(spark, tables_dir, "series_obs")
    bucketed = series.withColumn("bucket", range_bucket(F.col("Magnitude"), start, end, step))
    partitioned_copy(bucketed, f"{db}.series_by_magnitude", f"{out}/db/series_by_magnitude", ["bucket"])
    return spark.table(f"{db}.series_by_magnitude")


def seasonal_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, seasonal effect and adjusted value of every quarter of the actual (unadjusted) series.

    The trend is the centred average over a year; a month's effect is its mean distance from the trend,
    less the mean of all four effects.  Values that lack a neighbour or an effect are NULL.  All
    windows share one shuffle by series.
    """
    cleaned = clean(read_table(spark, tables_dir, "series_obs").select("Series_reference", "UNITS", "Period", "Data_value", "Series_title_1"))
    quarterly = F.col("Period").rlike(r"\A[0-9]{4}\.(03|06|09|12)\z") & (F.col("Series_title_1") == "Actual")
    finite = F.abs("Data_value") < F.lit(float("inf"))
    values = cleaned.where(quarterly & finite).groupBy("Series_reference", "UNITS", "Period").agg(F.avg("Data_value").alias("value"))
    month = F.substring("Period", 6, 2).cast("int")
    dated = values.withColumn("_month", month).withColumn("_quarter", F.substring("Period", 1, 4).cast("int") * 4 + (month / 3).cast("int"))
    series = Window.partitionBy("Series_reference", "UNITS")

    def at(quarters: int):
        return F.max("value").over(series.orderBy("_quarter").rangeBetween(quarters, quarters))

    trend = (at(-2) / 2 + at(-1) + F.col("value") + at(1) + at(2) / 2) / 4
    trended = dated.withColumn("trend", trend).withColumn("_off", F.col("value") - F.col("trend"))
    effects = {number: F.avg(F.when(F.col("_month") == number, F.col("_off"))).over(series) for number in (3, 6, 9, 12)}
    known = trended.withColumns({f"_effect{number}": effect for number, effect in effects.items()})
    own = F.coalesce(*[F.when(F.col("_month") == number, F.col(f"_effect{number}")) for number in effects])
    seasonal = own - sum((F.col(f"_effect{number}") for number in effects), F.lit(0.0)) / 4
    return known.withColumn("seasonal", seasonal).select(
        "Series_reference", "UNITS", "Period", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted")
    )
