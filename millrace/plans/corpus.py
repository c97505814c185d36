"""Word count jobs over the per-corpus word counts.

Words are compared exactly: case, white space and Unicode normal form all distinguish words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.aggregates import heavy_hitters, sum_by_keys, top_k
from millrace.sources.tables import read_table


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count per (corpus, word); NULL counts ignored, all-NULL groups give NULL."""
    words = read_table(spark, tables_dir, "word_counts")
    return sum_by_keys(words, ["corpus", "word"], F.col("word_count"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest (corpus, word) totals, NULL totals last, ties by corpus then word."""
    order = [F.col("total_count").desc_nulls_last(), F.col("corpus").asc(), F.col("word").asc()]
    return top_k(word_totals(spark, tables_dir), k, order)


def word_heavy_hitters(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Words, pooled over corpora, whose total is at least ``phi`` of all counted words."""
    words = read_table(spark, tables_dir, "word_counts").select("word", "word_count")
    return heavy_hitters(words, "word", F.col("word_count"), phi)


def keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words that set each corpus most apart from all others, by log-likelihood ratio.

    Only words more frequent in the corpus than elsewhere count.  NULL and negative counts are
    ignored.  ``rank`` runs from 1, ties by word.
    """
    counted = read_table(spark, tables_dir, "word_counts").where("word_count >= 0")
    pairs = counted.groupBy("corpus", "word").agg(F.sum("word_count").alias("count"))
    corpora = pairs.groupBy("corpus").agg(F.sum("count").alias("_own"))
    sizes = corpora.withColumn("_all", corpora.agg(F.sum("_own")).scalar())
    both = F.sum("count").over(Window.partitionBy("word"))
    rows = pairs.withColumn("_both", both).withColumn("other_count", F.col("_both") - F.col("count")).join(sizes, "corpus")
    # Whole numbers decide whether a word is more frequent here, so that rounding can't.
    here, elsewhere = (F.col(name).cast("decimal(19,0)") for name in ("count", "other_count"))
    frequent = rows.where(here * (F.col("_all") - F.col("_own")).cast("decimal(19,0)") > elsewhere * F.col("_own").cast("decimal(19,0)"))
    share = F.col("_own").cast("double") / F.col("_all")
    gain = F.col("count") * F.log(F.col("count") / (F.col("_both") * share))
    loss = F.when(F.col("other_count") > 0, F.col("other_count") * F.log(F.col("other_count") / (F.col("_both") * (1 - share)))).otherwise(0.0)
    scored = frequent.withColumn("score", 2 * (gain + loss))
    rank = F.row_number().over(Window.partitionBy("corpus").orderBy(F.col("score").desc(), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("corpus", "word", "rank", "count", "other_count", "score")
