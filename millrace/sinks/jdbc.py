"""Loading a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_text_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append every row to ``table`` with all columns as text, creating the table if absent.

    Rows are sent in batches from the executors, each partition in its own transaction, so a
    rerun over the same input adds the rows again.  ``num_partitions`` bounds the number of
    concurrent connections.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if num_partitions:
        text = text.coalesce(num_partitions)
    writer = text.write.mode("append").option("batchsize", batch_size)
    writer.jdbc(url, table, properties=properties or {})
