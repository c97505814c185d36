"""The operators applied to whole tables with their usual parameters.

Each job takes the session and a folder of Parquet tables and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import encode_texts
from millrace.llm.contamination import find_passages
from millrace.llm.groups import kept
from millrace.llm.jaccard_join import join_similar
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.language_model import score_texts
from millrace.llm.line_dedup import drop_repeated_lines
from millrace.llm.personal_data import KINDS, find_personal_data
from millrace.llm.ranked_search import search_documents
from millrace.llm.source_mix import plan_mix
from millrace.llm.url_filter import Rule, fit_splitter, fit_url_model, judge_urls, visible_text
from millrace.llm.warc import read_pages, write_archives
from millrace.session import run_dir
from millrace.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer definition in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(parts: int) -> Column:
    """Whether a document is kept for testing: one part of so many, told by its id alone."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 2, F.lit(False))


def _hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model of three quarters of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~_held_out(4)), "doc_id")
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4).alias("held_out"), F.col("predicted_language").alias("lang_pred"), F.col("confidence").alias("score"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and what it repeats."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    named = F.split("record_id", ":")
    pages = read_pages(spark, folder).select(
        F.when(named[2] != "none", named[2]).cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"), F.regexp_extract("refers_to", r"(-?\d+)>", 1).alias("refers"),
    ).withColumn("refers_to", F.when(F.col("refers") != "", F.col("refers").cast("long"))).drop("refers")
    # Sizes and digests are small, and storing them saves reading the archives again for each use.
    pages = kept(pages)
    revisits = pages.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    # A revisit has the payload of the page that it refers to.
    held = pages.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").where("refers_to IS NOT NULL")
    held = held.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi").where(F.col("payload_bytes") >= 100)
    return pages.where("record_type = 'response'").unionByName(revisits.join(held.dropDuplicates(["refers_to"]), "refers_to", "left"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = find_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("word_count").alias("n_words"), F.col("hit_count").alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        _hex(F.array_join("hit_items", ",")).alias("items_sha256"), (F.col("hit_count") > 0).alias("contaminated"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learnt from six sevenths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, "doc_id", ~_held_out(7))
    return scored.select(
        "doc_id", _held_out(7).alias("held_out"), F.col("token_count").alias("n_tokens"), F.col("known_count").alias("n_known"),
        F.col("learnt_tokens").alias("train_tokens"), F.col("word_score").alias("base_score"), "score",
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left once lines that repeat earlier ones are dropped."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, named after the smallest doc_id in it."""
    return join_similar(read_table(spark, tables_dir, "documents")).select("doc_id", F.col("shingle_count").alias("n_shingles"), F.col("component").alias("component_id"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by a rule or else by its words."""
    pages = read_table(spark, tables_dir, "pages")
    splitter = fit_splitter(pages.select(visible_text(F.col("html")).alias("text")))
    urls = pages.select("page_id", "url")
    return judge_urls(urls, URL_RULES, fit_url_model(urls, URL_RULES, splitter)).drop("url")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file())
    return token_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replace token ids and decoded text by their number and digests."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "ids_sha256": _hex(ids), "decoded_sha256": _hex(F.col("decoded"))}).drop("token_ids", "decoded")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: plain occurrences by kind, and all spans with disguised ones."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda span: ~span["disguised"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), _hex(written(plain)).alias("base_sha256"), written(F.col("personal_data")).alias("spans"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document, where each source has a target."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = kept(read_table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size")))
    return plan_mix(sizes, "size").select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


#: The same ranking as ``best_documents``, by scoring every document.
BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL),
totals AS (SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, totals GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), repeats AS (SELECT item_id, term, count(*) AS uses FROM asked GROUP BY ALL),
scores AS (
    SELECT item_id, doc_id, sum(uses * weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // words))))::BIGINT AS score
    FROM repeats JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
