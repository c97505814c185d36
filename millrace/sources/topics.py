"""Reading message topics, in batch or as a stream.

A topic source is either a Kafka cluster or a message log: Parquet files with Kafka's columns
(``key, value, topic, partition, offset, timestamp, timestampType``), which is also how landed
topic data usually arrives.  Both yield the same columns, so every transform downstream is
shared.  Reads start from the earliest offset unless told otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import is_file

# What a micro-batch reads at most.
BATCH_OFFSETS = 50_000_000
BATCH_BYTES = 16 << 30

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class MessageLog:
    """A topic kept as Parquet files with Kafka's columns under ``path``."""

    path: str
    partitions: int = 1


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka cluster; ``options`` are passed through with the ``kafka.`` prefix added."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def reader_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update({f"kafka.{k}": v for k, v in self.options.items()})
        return opts


def read_topic(spark: SparkSession, source, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """All messages of ``topic`` currently in ``source`` (a bounded batch read)."""
    if isinstance(source, KafkaCluster):
        return (
            spark.read.format("kafka")
            .options(**source.reader_options())
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(LOG_SCHEMA).parquet(source.path).where(F.col("topic") == topic)


def read_topic_stream(
    spark: SparkSession,
    source,
    topic: str | None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """``topic`` of ``source`` as a streaming DataFrame (all topics when ``topic`` is None).

    ``max_per_trigger`` bounds each micro-batch: offsets for Kafka, files for a message log.  Without
    it a batch takes ``BATCH_OFFSETS`` offsets, or files of ``BATCH_BYTES`` together (at least one).
    """
    if isinstance(source, KafkaCluster):
        reader = spark.readStream.format("kafka").options(**source.reader_options())
        reader = reader.option("subscribe" if topic else "subscribePattern", topic or ".*")
        reader = reader.option("startingOffsets", starting_offsets)
        return reader.option("maxOffsetsPerTrigger", max_per_trigger or BATCH_OFFSETS).load()
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    folder, name_glob = _stream_folder(spark, source.path)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    stream = reader.parquet(folder)
    return stream.where(F.col("topic") == topic) if topic else stream


def _stream_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder; a single log file is watched as its folder plus a name filter."""
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder, name
    return path, None
