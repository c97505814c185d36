"""From raw documents to token counts: five stages, each written as Parquet and read by the next.

``run`` applies them to the documents table.  All stages but the last return the documents' own columns,
also those named like a column that an operator adds.  Documents with a null text go in the first
stage; those with a null doc_id stay, as nothing names them as a copy of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_texts
from millrace.llm.contamination import find_passages
from millrace.llm.jaccard_join import join_similar
from millrace.llm.jobs import token_digests, tokenizer_file
from millrace.llm.language import UNDETERMINED, fit_languages, identify_languages
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.session import run_dir
from millrace.sources.tables import read_table


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text renamed, so that no operator replaces them."""
    return docs.select("doc_id", "text", *[F.col(f"`{name}`").alias(f"__own_{name}") for name in docs.columns if name not in ("doc_id", "text")])


def _put_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[name if name in ("doc_id", "text") else F.col(f"`__own_{name}`").alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null, empty or without letters); name the language where it is missing."""
    found = identify_languages(_set_apart(docs), fit_languages(docs, "doc_id")).where(F.col("predicted_language") != UNDETERMINED)
    return _put_back(found.withColumn("__own_lang", F.coalesce("__own_lang", "predicted_language")), docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat others, and documents of which nothing is left; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(_set_apart(docs)).where((F.col("dropped_lines") == 0) | (F.trim("text") != ""))
    return _put_back(cleaned.withColumn("__own_n_chars", F.length("text").cast("long")), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id."""
    copies = join_similar(docs).where("component <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return _put_back(find_passages(_set_apart(docs), read_table(spark, sf_dir, "benchmark")).where("hit_count = 0"), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, decode it again, and give the number of tokens with digests of both."""
    return token_digests(encode_texts(docs, tokenizer_file())).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_lines_seen_before),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir`` and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
