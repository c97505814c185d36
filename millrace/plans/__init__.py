"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` plus keyword parameters,
reads the tables it needs from ``tables_dir``, performs its writes under a fresh run folder and
returns the DataFrame of its result."""
