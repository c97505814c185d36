"""Readers: Parquet tables, CSV, JDBC, landed API bodies, message topics and framed Avro."""
