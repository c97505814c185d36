"""Running streaming queries with checkpoints and replay-safe sinks.

A micro-batch that is replayed after a failure carries the same ``batch_id``; every sink here
writes into a folder named after that id and replaces it, so a replay overwrites its own
earlier attempt instead of adding rows twice.  The checkpoint records which batches are
committed, so a restart continues after the last one and loses nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from millrace.sinks.files import CSV_DIALECT, write_csv

log = logging.getLogger(__name__)

_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COUNT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rows", T.LongType())])


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the session's stateful streams keep their state in RocksDB instead of the executors' memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _DISK_STATE)


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None], name: str | None = None, output_mode: str = "append"
) -> list[dict]:
    """Process everything available now in micro-batches through ``batch_fn``, then stop.

    Returns the progress reports of the batches run (row counts and durations per batch).
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return [dict(p) for p in query.recentProgress]


def csv_console_sink(out_dir: str, counts_dir: str | None = None, header: bool = False, show_rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that writes CSV, records the batch's row count and shows rows.

    Each batch is cached once and reused by all three outputs.  A batch writes to its own
    ``batch-<id>`` folder, which only a replay of that same batch overwrites.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_csv(batch, f"{out_dir}/batch-{batch_id:09d}", header=header, mode="overwrite")
            if counts_dir is not None:
                spark = batch.sparkSession
                rows = batch.count()
                log.info("micro-batch %d wrote %d rows to %s", batch_id, rows, out_dir)
                spark.createDataFrame([(int(batch_id), int(rows))], BATCH_COUNT_SCHEMA).write.mode("overwrite").parquet(
                    f"{counts_dir}/batch-{batch_id:09d}"
                )
            batch.show(show_rows, truncate=False)
        finally:
            batch.unpersist()

    return handle


def read_batch_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The recorded (batch_id, rows) pairs of a ``csv_console_sink``."""
    return spark.read.schema(BATCH_COUNT_SCHEMA).parquet(f"{counts_dir}/batch-*")


def run_file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "csv", options: dict | None = None) -> list[dict]:
    """Append a stream to files with Spark's file sink until caught up.

    The sink's commit log (``_spark_metadata``) records each committed batch, so a restart
    neither repeats nor loses one; read the folder with the same format to see only committed
    files.  Never add files to that folder from batch jobs.
    """
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if fmt == "csv":
        writer = writer.options(**CSV_DIALECT)
    if options:
        writer = writer.options(**options)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return [dict(p) for p in query.recentProgress]


def dedup_stream(stream: DataFrame, keys: list[str], watermark: tuple[str, str] | None = None) -> DataFrame:
    """Drop repeated deliveries of the same key.

    Without ``watermark`` every key seen is kept in the state store (exact, state grows with
    the number of distinct keys; see ``keep_state_on_disk``).  With ``(column, delay)`` only
    copies within ``delay`` of each other are matched and old keys are evicted.
    """
    if watermark is None:
        return stream.dropDuplicates(keys)
    column, delay = watermark
    return stream.withWatermark(column, delay).dropDuplicatesWithinWatermark(keys)
