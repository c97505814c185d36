"""A stored table that a stream keeps up to date, one row per key.

Each micro-batch is merged with the table as it stood before that batch, and the result becomes the next
version.  A batch that runs again after a failure therefore starts from the same rows as before and
changes nothing.  Every batch rewrites the table, so batches should be large in proportion to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sinks.versions import current_version, new_version, publish_version


def newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key the row that comes last by ``order``.  NULL is a key like any other."""
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row"))
    return newest.select("_row.*")


def keep_newest(path: str, keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that keeps the newest row per key in the stored table at ``path``.

    ``path`` belongs to one stream and its checkpoint, because versions are numbered by batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = current_version(spark, path, before=batch_id)
        stored = spark.read.schema(batch.schema).parquet(before) if before else None
        version = new_version(path, batch_id)
        newest_rows(batch if stored is None else stored.unionByName(batch), keys, order).write.parquet(version)
        publish_version(spark, version)

    return merge


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored table as the last finished batch left it; no rows before the first batch."""
    version = current_version(spark, path)
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)
