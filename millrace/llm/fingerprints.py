"""I-Match fingerprints: hashes over the moderately rare terms of a text, as column expressions only.

Very common terms say little about a text and very rare ones change with every edit, so only terms
whose inverse document frequency lies in a band count.  Several random subsets of that lexicon are
hashed one by one.  An edit changes only the hashes whose subset holds a term that it adds or removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of all texts in which a term of the lexicon appears, at least and at most.
RAREST, COMMONEST = 0.001, 0.05
SUBSETS = 32
_BITS = 1 << 22


def terms(text: Column) -> Column:
    """The distinct terms of a text as sorted hashes: runs of letters, marks or digits in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def band_lexicon(texts: DataFrame, *, text: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """One row with the lexicon of all texts as a bitmap of ``_BITS`` bits (``lexicon``, array of long).

    A term belongs to it if the share of texts that hold it is within the band.  At least two texts
    must hold it.  Terms outside that share a bit with one inside count as inside, always alike.
    """
    listed = texts.select(F.explode(terms(F.col(text))).alias("term"))
    size = texts.agg(F.count("*")).scalar()
    band = listed.groupBy("term").agg(F.count("*").alias("texts")).where((F.col("texts") >= F.greatest(F.lit(2), rarest * size)) & (F.col("texts") <= F.greatest(F.lit(2), commonest * size)))
    bit = F.pmod("term", F.lit(_BITS))
    filled = band.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {_BITS}) & 63 as int))")).alias("bits"))
    every = texts.sparkSession.range(_BITS // 64).withColumnRenamed("id", "place")
    return every.join(filled, "place", "left").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("rows")).select(F.col("rows.bits").alias("lexicon"))


def add_fingerprint(texts: DataFrame, lexicon: DataFrame, *, text: str = "text", name: str = "fingerprint", subsets: int = SUBSETS) -> DataFrame:
    """Add the fingerprint of a text column: an array of hashes, one per subset of the lexicon.

    Each later group of four subsets holds half as many terms as the one before, so that both long
    and short texts have subsets of a few terms.  A subset without a term of the text gives null.  A
    text without any term in the lexicon is judged by all its terms, and one without terms (null,
    empty, only punctuation) has only nulls.  A column of that name is replaced.
    """
    rows = texts.withColumn("__terms", terms(F.col(text))).withColumn("__lexicon", lexicon.scalar())

    def inside(term: Column) -> Column:
        bit = F.pmod(term, F.lit(_BITS))
        bits = F.get("__lexicon", F.shiftright(bit, 6).cast("int"))
        return F.call_function("shiftrightunsigned", bits, bit.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1

    def hashed(subset: Column) -> Column:
        share = F.call_function("shiftleft", F.lit(4), (subset / 4).cast("int")).cast("long")
        own = F.filter("__kept", lambda term: F.pmod(F.xxhash64(subset, term), share) == 0)
        return F.when(F.size(own) > 0, F.xxhash64(own))

    rows = rows.withColumn("__band", F.filter("__terms", inside)).withColumn("__kept", F.when(F.size("__band") > 0, F.col("__band")).otherwise(F.col("__terms")))
    return rows.withColumn(name, F.transform(F.sequence(F.lit(0), F.lit(subsets - 1)), hashed)).drop("__terms", "__lexicon", "__band", "__kept")


def likeness(left: Column, right: Column) -> Column:
    """The share of equal hashes in two fingerprints, of those that either has; 1 if neither has any."""
    pairs = F.filter(F.arrays_zip(left.alias("l"), right.alias("r")), lambda pair: pair["l"].isNotNull() | pair["r"].isNotNull())
    equal = F.filter(pairs, lambda pair: pair["l"] == pair["r"])
    return F.when(F.size(pairs) == 0, 1.0).otherwise(F.size(equal) / F.size(pairs))
