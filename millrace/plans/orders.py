"""Order jobs: loading a CSV file whose columns have no declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import run_database, run_dir
from millrace.sinks.files import exact_text, write_csv
from millrace.sinks.tables import load_append
from millrace.sources.csv import read_csv_inferred
from millrace.sources.tables import read_table


def csv_autodetect_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orders as CSV with a header, and load the file into a table with types detected from its values.

    Every value comes back as it was, but for empty texts, which come back as NULL.  Returns the table.
    """
    out = run_dir(spark, "orders_csv_autodetect_load")
    write_csv(exact_text(read_table(spark, tables_dir, "orders")), f"{out}/orders.csv", header=True)
    table = f"{run_database(spark, 'orders_csv_autodetect_load', f'{out}/db')}.orders"
    load_append(read_csv_inferred(spark, f"{out}/orders.csv"), table, f"{out}/db/orders")
    return spark.table(table)
