"""millrace: batch and streaming ETL jobs expressed as Spark DataFrame plans.

The package is organised by what a piece of code does:

* ``sources``   -- readers for files, tables, JDBC, landed API bodies, topics and framed Avro.
* ``sinks``     -- writers for CSV/Parquet/JSON files, catalog tables, JDBC and topics.
* ``functions`` -- column expressions (ages, strict casts, seeded randomness, UTF-8, Avro bytes).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, aggregates, ids, row changes,
  partitioned copies, data checks, models, schema audits, topic statistics).
* ``streaming`` -- Structured Streaming readers and replay-safe micro-batch sinks.
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["sources", "sinks", "functions", "operators", "streaming", "plans"]
