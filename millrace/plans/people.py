"""People jobs: the batch ETL over the people file and the reports derived from it.

Input is the ``persons`` table: ``index`` plus eight text columns exactly as in the file.  The
jobs parse ``date_of_birth`` strictly, upper-case job titles, compute ages as of a reporting
date, filter men over 30, count ages, and publish the rows to files, tables and topics.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.ages import DEFAULT_AS_OF, age_by_calendar, age_by_months, parse_iso_date
from millrace.functions.text import json_integer, json_text, json_value, utf8_text
from millrace.operators.aggregates import count_by
from millrace.operators.ids import with_positions
from millrace.session import checkpoint_root, run_dir
from millrace.sinks.files import read_csv, write_csv, write_parquet
from millrace.sinks.tables import create_namespace, replace_table
from millrace.sinks.topics import publish
from millrace.sinks.versions import next_version, publish_version
from millrace.sources.csv import read_csv_text
from millrace.sources.tables import read_table
from millrace.sources.topics import MessageLog, read_topic, read_topic_stream
from millrace.streaming.runs import csv_console_sink, read_batch_counts, run_until_caught_up

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["user_id", "first_name", "last_name", "sex", "email", "phone"]

# The declared nine-column schema of the people file.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("job_title", T.StringType()),
    ]
)

# Message field names: the people file's original header, in column order.
MESSAGE_FIELDS = ["Index", "User Id", "First Name", "Last Name", "Sex", "Email", "Phone", "Date of birth", "Job Title"]


def enrich(persons: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed people rows: birth date parsed, job title upper-cased, age by elapsed months."""
    dob = parse_iso_date(F.col("date_of_birth"))
    return persons.select(
        F.col("index").cast("bigint").alias("index"),
        *[F.col(c) for c in TEXT_COLUMNS],
        dob.alias("date_of_birth"),
        F.upper("job_title").alias("job_title"),
        age_by_months(dob, as_of).alias("age"),
    )


def is_man_over(age: Column, sex: Column, years: int = 30) -> Column:
    """Exactly ``Male`` (case and spaces count) and older than ``years``."""
    return (sex == F.lit("Male")) & (age > years)


def people(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All people rows with job title upper-cased and age added."""
    return enrich(read_table(spark, tables_dir, "persons"), as_of)


def men_over_30(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People rows of men older than 30, in ascending index."""
    rows = people(spark, tables_dir, as_of)
    return rows.where(is_man_over(F.col("age"), F.col("sex"))).orderBy("index")


def men_over_30_by_age(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many men older than 30 there are at each age."""
    persons = read_table(spark, tables_dir, "persons").select("sex", "date_of_birth")
    age = age_by_months(parse_iso_date(F.col("date_of_birth")), as_of)
    kept = persons.where(is_man_over(age, F.col("sex")))
    return count_by(kept, age, "age").orderBy("age")


def age_histogram(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per computed age over all people (NULL age is one group), in ascending age."""
    persons = read_table(spark, tables_dir, "persons").select("date_of_birth")
    age = age_by_months(parse_iso_date(F.col("date_of_birth")), as_of)
    return count_by(persons, age, "age").orderBy(F.col("age").asc_nulls_first())


def age_formula_mismatch(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows whose age by elapsed months differs from their age in completed calendar years."""
    persons = read_table(spark, tables_dir, "persons").select("index", "user_id", "date_of_birth")
    dob = parse_iso_date(F.col("date_of_birth"))
    rows = persons.select(
        "index",
        "user_id",
        dob.alias("date_of_birth"),
        age_by_months(dob, as_of).alias("age_months"),
        age_by_calendar(dob, as_of).alias("age_years"),
    )
    return rows.where(F.col("date_of_birth").isNotNull() & (F.col("age_months") != F.col("age_years")))


def batch_etl(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, output: str | None = None, table: str = "millrace_people.people") -> DataFrame:
    """Publish every enriched people row as Parquet, as CSV, and as a table, replacing the previous output.

    ``output`` is a folder of versions (see ``sinks.versions``), by default one of this job's own in the
    shared folder.  The Parquet and CSV files of a run form one version.  It is published, and ``table``
    pointed at it, only once all of it is written, so a failed run leaves the previous output as it was.
    The rows are computed once and all outputs made from them.  Returns the table's rows; their number is logged.
    """
    output = output or f"{checkpoint_root(spark)}/millrace/people_batch_etl"
    version = next_version(spark, output)
    write_parquet(people(spark, tables_dir, as_of).orderBy("index"), f"{version}/people.parquet")
    stored = spark.read.parquet(f"{version}/people.parquet")
    write_csv(stored, f"{version}/people.csv", header=True)
    loaded = read_csv(spark, f"{version}/people.csv", stored.schema, header=True, keep_empty_strings=True)
    create_namespace(spark, table.rpartition(".")[0], f"{output}/db")
    count = replace_table(spark, table, loaded, f"{version}/table", lambda: publish_version(spark, version))
    log.info("people_batch_etl loaded %d rows into %s", count, version)
    return spark.table(table).orderBy("index")


def typed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the people rows as header CSV and read them back with the declared schema.

    The header is validated against the declared names, so a file with swapped or renamed
    columns fails instead of binding by position.  Empty text reads back as NULL and
    ``date_of_birth`` is NULL unless it is a valid ``yyyy-MM-dd`` date.
    """
    out = run_dir(spark, "people_typed_csv_read")
    write_csv(read_table(spark, tables_dir, "persons"), f"{out}/people.csv", header=True)
    return read_typed_people_csv(spark, f"{out}/people.csv")


def csv_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the people rows as header CSV and read them back with every value as text."""
    out = run_dir(spark, "people_csv_text_scan")
    write_csv(read_table(spark, tables_dir, "persons"), f"{out}/people.csv", header=True)
    return read_csv_text(spark, f"{out}/people.csv")


def read_typed_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a people CSV with the declared nine-column schema, validating its header."""
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "date_of_birth" else f.dataType) for f in PEOPLE_SCHEMA.fields])
    raw = read_csv(spark, path, as_text, header=True, keep_empty_strings=False, check_header=True)
    return raw.withColumn("date_of_birth", parse_iso_date(F.col("date_of_birth")))


def to_message_json() -> Column:
    """One JSON object per people row under the original header names; NULL fields as null."""
    cols = ["index", "user_id", "first_name", "last_name", "sex", "email", "phone", "date_of_birth", "job_title"]
    fields = [F.col(c).alias(name) for c, name in zip(cols, MESSAGE_FIELDS)]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def people_from_messages(messages: DataFrame) -> DataFrame:
    """Typed people rows from people messages (bytes), one per message.

    A field of the wrong JSON type is NULL, as is every field of a message that is not one JSON
    object.  The message is parsed once and the fields are taken from it in a second projection.
    """
    parsed = messages.select(json_value(utf8_text(F.col("value"))).alias("_m"))
    texts = {name: json_text(F.col("_m"), f"$['{name}']") for name in MESSAGE_FIELDS[1:]}
    columns = [c.name for c in PEOPLE_SCHEMA.fields]
    values = [json_integer(F.col("_m"), "$.Index"), *texts.values()]
    typed = [parse_iso_date(value) if column == "date_of_birth" else value for column, value in zip(columns, values)]
    return parsed.select(*[value.alias(column) for column, value in zip(columns, typed)])


def topic_first_ten(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Publish men over 30 as JSON messages in index order, consume the first ``n`` from the
    earliest offset and save them as CSV; returns the consumed rows."""
    out = run_dir(spark, "people_topic_first_ten")
    write_parquet(men_over_30(spark, tables_dir, as_of), f"{out}/men_over_30.parquet")
    selected = spark.read.parquet(f"{out}/men_over_30.parquet")
    topic = MessageLog(f"{out}/topic", partitions=1)
    body = F.to_json(
        F.struct(*[F.col(c) for c in selected.columns]), {"ignoreNullFields": "false"}
    )
    publish(selected, topic, "people-over-30", value=body, order_by=["index"])
    first = read_topic(spark, topic, "people-over-30").orderBy("partition", "offset").limit(n)
    schema = T.StructType(list(PEOPLE_SCHEMA.fields) + [T.StructField("age", T.IntegerType())])
    consumed = first.select(F.from_json(utf8_text(F.col("value")), schema).alias("m")).select("m.*")
    write_csv(consumed, f"{out}/first_ten.csv", header=True)
    return consumed


def topic_publish_ordered(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Publish every people row as a JSON message keyed by user id, in index order per key.

    Returns ``key, value, seq`` where ``seq`` numbers each key's messages from 1.  With a
    Kafka ``target`` the producer is idempotent with all replicas acknowledging; by default the
    messages go to a message log under the run folder.
    """
    out = run_dir(spark, "people_topic_publish_ordered")
    persons = read_table(spark, tables_dir, "persons")
    topic = target or MessageLog(f"{out}/topic", partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    body = to_message_json()
    written = publish(persons, topic, "people", value=body, key=F.encode("user_id", "UTF-8"), order_by=["index"])
    if written is None:
        written = read_topic(spark, topic, "people")
    seq = with_positions(written.select("key", "value", "partition", "offset"), ["partition", "offset"], group_cols=["key"], col="seq")
    return seq.select("key", "value", "seq")


def topic_consume_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every people row as a JSON message, read the whole topic back and compare.

    One row per index with the parsed values, how many source rows and messages have it, and
    whether both agree in number and in every value (the birth date as ``yyyy-MM-dd`` text).
    """
    persons = read_table(spark, tables_dir, "persons")
    columns = [field.name for field in PEOPLE_SCHEMA.fields]
    topic = MessageLog(f"{run_dir(spark, 'people_topic_consume_json')}/topic")
    publish(persons, topic, "people", value=to_message_json())
    parsed = people_from_messages(read_topic(spark, topic, "people"))

    def by_index(rows: DataFrame, name: str) -> DataFrame:
        values = F.min(F.struct(*columns)).alias(name)
        return rows.groupBy(F.col("index").cast("bigint").alias("_index")).agg(values, F.count("*").alias(f"{name}_rows"))

    both = by_index(persons, "source").join(by_index(parsed, "message"), "_index", "full")
    counts = [F.coalesce(F.col(f"{name}_rows"), F.lit(0)).alias(f"{name}_rows") for name in ("source", "message")]
    same = F.coalesce(F.col("source_rows") == F.col("message_rows"), F.lit(False))
    for column in columns:
        same &= F.col(f"source.{column}").cast("string").eqNullSafe(F.col(f"message.{column}").cast("string"))
    return both.select(F.col("_index").alias("index"), *[F.col(f"message.{column}") for column in columns[1:]], *counts, same.alias("matches"))


def stream_people(spark: SparkSession, tables_dir: str, source=None) -> tuple[DataFrame, str, str]:
    """Stream the people topic into headerless CSV per micro-batch, with console output and
    per-batch row counts; returns (rows written, output folder, counts folder)."""
    out = run_dir(spark, "people_stream_to_csv")
    src = source or MessageLog(f"{tables_dir.rstrip('/')}/topic_messages.parquet")
    typed = people_from_messages(read_topic_stream(spark, src, "people"))
    sink = csv_console_sink(f"{out}/csv", counts_dir=f"{out}/counts", header=False)
    run_until_caught_up(typed, f"{out}/checkpoint", sink)
    rows = read_csv(spark, f"{out}/csv/batch-*", PEOPLE_SCHEMA, header=False, keep_empty_strings=True, check_header=False)
    return rows, f"{out}/csv", f"{out}/counts"


def stream_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the people stream as appended to CSV (one per message, copies included)."""
    return stream_people(spark, tables_dir)[0]


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each micro-batch of the people stream, as recorded by the sink."""
    _, _, counts = stream_people(spark, tables_dir)
    return read_batch_counts(spark, counts)

