"""Avro container files, written and read with Spark's built-in Avro file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The built-in format's class; the short name needs the separate Avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files, under ``schema_json`` when given (columns must match it)."""
    writer = df.write.mode(mode).format(AVRO_FORMAT)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, reader_schema_json: str | None = None) -> DataFrame:
    """Read Avro files; with a reader schema, fields the writer lacked take their defaults and
    incompatible type changes fail the read."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema_json:
        reader = reader.option("avroSchema", reader_schema_json)
    return reader.load(path)
