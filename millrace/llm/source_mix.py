"""Mixing sources to target weights: how often each document is repeated or left out.

A source's target is its share of the whole mix by weight, but no more than a few times what it has;
what it can't use goes to the other sources.  Target by size gives the source's repetition rate.  A
document is taken as often as the rate's whole part says, and once more with a probability equal to the
rest, drawn from a hash of its key.  Only totals per source are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.groups import kept
from millrace.operators.ids import with_positions

#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: The mix's size in sizes of all documents, and how often a document may be taken at most.
SHARE, MOST = 1.5, 2
#: Draws tried for each source; the one whose total comes nearest to the target counts.
DRAWS = 16
_STEPS = 1 << 40


def source_targets(sources: DataFrame, *, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Add ``target`` to rows with ``source_size`` and ``weight``, one per source.

    All targets together are ``share`` times all sizes.  A target above ``most`` times its source's size
    is cut to that, and the excess is shared out again by weight until no target is above.
    """
    room = F.col("source_size") * float(most)
    whole, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (whole or 0)
    level, before = budget / (weights or 1), None
    while level != before:
        before = level
        full = room <= F.col("weight") * level
        used, weights = sources.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("weight")))).first()
        level = (budget - (used or 0)) / weights if weights else level
    return sources.withColumn("target", F.least(room, F.col("weight") * level))


def plan_mix(documents: DataFrame, size: str, *, key: str = "doc_id", source: str = "source", weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST, draws: int = DRAWS) -> DataFrame:
    """All documents with ``source_size``, ``target`` (both of their source) and ``copies``, how often each is taken.

    Sources take the weights in order of their names by code point; documents without a source form one
    that comes last.  A null size counts as 0.  Equal documents and keys give equal copies in every run;
    rows that repeat a key are taken equally often.  No document is taken more than ``most`` times, a
    whole number.  Columns of the added names are replaced.
    """
    documents = documents.drop("source_size", "target", "copies")
    own_size = F.coalesce(F.col(size).cast("long"), F.lit(0))
    totals = documents.groupBy(F.col(source).alias("__source")).agg(F.sum(own_size).alias("source_size"))
    placed = with_positions(totals, [F.col("__source").asc_nulls_last()], col="__place", start=0)
    weight = F.element_at(F.array(*[F.lit(float(own)) for own in weights]), (F.col("__place") % len(weights) + 1).cast("int"))
    weighted = kept(placed.select("__source", "source_size", weight.alias("weight")))
    targets = source_targets(weighted, share=share, most=most).drop("weight")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rated = documents.join(targets, F.col(source).eqNullSafe(F.col("__source"))).withColumn("__rate", rate)

    def copies(draw: int | Column) -> Column:
        chance = F.pmod(F.xxhash64(draw if isinstance(draw, Column) else F.lit(draw), F.col(key)), F.lit(_STEPS)) / _STEPS
        return F.floor("__rate") + (chance < F.col("__rate") - F.floor("__rate")).cast("long")

    away = [F.struct(F.abs(F.sum(own_size * copies(draw)) - F.first("target")).alias("away"), F.lit(draw).alias("draw")) for draw in range(draws)]
    best = kept(rated.groupBy("__source").agg(F.array_min(F.array(*away))["draw"].alias("__draw")).withColumnRenamed("__source", "__drawn"))
    drawn = rated.join(best, F.col("__source").eqNullSafe(F.col("__drawn")))
    return drawn.withColumn("copies", copies(F.col("__draw"))).drop("__source", "__drawn", "__draw", "__rate")


def emit_copies(planned: DataFrame) -> DataFrame:
    """Each row as many times as its ``copies`` say; rows with 0 or null copies go, and so does that column."""
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return planned.where("copies > 0").withColumn("copies", F.explode(times)).drop("copies")
