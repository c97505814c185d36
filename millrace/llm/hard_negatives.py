"""Hard negatives for training embeddings: rows of another label that are nearly as close as a positive.

Vectors are rounded to whole numbers and compared by inner product.  The search is Fagin's threshold
algorithm.  A task holds a stripe of the rows, listed by each component.  An anchor reads the lists side
by side, from the top where its own component is positive and from the bottom where it is negative, and
scores every row that it meets.  What it last read in each list bounds the score of all rows not yet met,
so it stops once that bound is strictly below the last place of every list of results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.groups import kept
from millrace.llm.tasks import ship_code

POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's, at least and at most.
LOWEST, HIGHEST = 30, 90
#: Whole steps per unit of a component.
STEPS = 256
#: Rows that a task searches, and anchors that it searches them for, at a time.
_STRIPE_ROWS, _BLOCK_ANCHORS = 8192, 8192
_DEPTHS = 64


class SortedComponents:
    """Rows of whole numbers, listed by each component."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.keys, self.labels, self.rows = keys, labels, rows
        self._order = np.argsort(rows, axis=0, kind="stable").T.copy()
        self._values = np.take_along_axis(rows.T, self._order, 1)
        self._depths = np.unique(np.linspace(0, len(rows), _DEPTHS + 1).astype(int))[1:]

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor, what rows not met in the first so many places of the lists score at most, by depth."""
        rising = np.maximum(anchors, 0) @ self._values[:, len(self.rows) - self._depths]
        return rising + np.minimum(anchors, 0) @ self._values[:, self._depths - 1]

    def best(self, anchor: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the best allowed rows within it, as places and scores; equal scores by key."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(len(self.rows), bool), np.full(len(self.rows), -np.inf)
        # No window can be closed while unseen rows may score more than it takes.
        step = self._next(bounds, 0, min(high for _, high in windows))
        while True:
            depth = self._depths[step]
            found = met.copy() if depth < len(self.rows) else np.ones(len(self.rows), bool)
            found[self._order[up, len(self.rows) - depth :]] = True
            found[self._order[down, :depth]] = True
            fresh = np.flatnonzero(found & ~met & allowed)
            scores[fresh] = self.rows[fresh] @ anchor
            met = found
            places = np.flatnonzero(met & allowed & (scores >= min(low for low, _ in windows)))
            places = places[np.lexsort((self.keys[places], -scores[places]))]
            falling = -scores[places]
            results, lasts = [], []
            for low, high in windows:
                first, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, "right")
                own = places[first : max(first, min(end, first + size))]
                results.append((own, scores[own]))
                lasts.append(scores[own[-1]] if len(own) == size else low)
            if depth == len(self.rows) or bounds[step] < min(lasts):
                return results
            step = self._next(bounds, step + 1, min(lasts))

    def _next(self, bounds: np.ndarray, start: int, score: float) -> int:
        """The first depth from ``start`` on whose bound is below a score, else the last."""
        below = np.flatnonzero(bounds[start:] < score)
        return start + int(below[0]) if len(below) else len(bounds) - 1


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length; doubles hold whole numbers and their inner products exactly up to 2**53."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _positives(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A search for each anchor's best other rows of its own label in a stripe."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found, columns = [], ["anchor", "positive", "positive_score"]
        if not len(rows) or not len(anchors):
            return _table(found, columns)
        labels, wanted = rows["label"].to_numpy(), anchors["label"].to_numpy()
        keys, names, parts, vectors = rows["key"].to_numpy(), anchors["key"].to_numpy(), _matrix(rows["parts"]), _matrix(anchors["parts"])
        for label in np.intersect1d(labels, wanted):
            own, asking = labels == label, np.flatnonzero(wanted == label)
            lists = SortedComponents(keys[own], labels[own], parts[own])
            for place, bounds in zip(asking, lists.bounds(vectors[asking])):
                ((best, scores),) = lists.best(vectors[place], bounds, lists.keys != names[place], [(-np.inf, np.inf)], size)
                found.append((np.full(len(best), names[place]), lists.keys[best], scores))
        return _table(found, columns)

    return search


def _negatives(size: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A search for each anchor's and positive's best rows of other labels in a stripe."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found, names = [], ["anchor", "positive", "negative", "positive_score", "negative_score"]
        if not len(rows) or not len(anchors):
            return _table(found, names)
        lists, vectors = SortedComponents(rows["key"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["parts"])), _matrix(anchors["parts"])
        for name, label, vector, bounds, positives in zip(anchors["key"].to_numpy(), anchors["label"].to_numpy(), vectors, lists.bounds(vectors), anchors["positives"].to_pylist()):
            windows = [(-(-lowest * own["score"] // 100), highest * own["score"] // 100) for own in positives]
            able = [place for place, (low, high) in enumerate(windows) if low <= high]
            if not able:
                continue
            for place, (best, scores) in zip(able, lists.best(vector, bounds, lists.labels != label, [windows[place] for place in able], size)):
                own = positives[place]
                found.append((np.full(len(best), name), np.full(len(best), own["key"]), lists.keys[best], np.full(len(best), own["score"]), scores))
        return _table(found, names)

    return search


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """Pieces of columns put together; doubles hold their whole numbers exactly."""
    columns = zip(*found) if found else [()] * len(names)
    return pa.table([pa.array(np.concatenate([np.zeros(0), *own]).astype(np.int64)) for own in columns], names)


def _search(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Every stripe of rows searched for every block of anchors, each pair of them by one task."""
    stripes, blocks = (max(1, -(-count // most)) for count, most in zip(counts, (_STRIPE_ROWS, _BLOCK_ANCHORS)))

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        placed = side.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return placed.repartition(stripes * blocks, "stripe", "block")

    left, right = dealt(rows, "stripe", stripes, "block", blocks), dealt(anchors, "block", blocks, "stripe", stripes)
    return left.groupBy("stripe", "block").cogroup(right.groupBy("stripe", "block")).applyInArrow(search, schema)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST, steps: int = STEPS,
) -> DataFrame:
    """For each anchor and positive its hardest negatives: ``anchor, positive, rank, negative, positive_score, negative_score``.

    ``anchors`` tells which rows are anchors.  A row's score is the inner product of its vector with the
    anchor's, each component rounded down to ``steps``-ths.  An anchor's positives are its best other rows
    of the same label.  Its negatives for a positive are the best rows of other labels that score
    ``lowest`` to ``highest`` percent of the positive.  Equal scores rank by rising key.

    Rows without a key or label, or whose vector is null or has a null or infinite component or a NaN, take
    no part.  Of rows that repeat a key, the one with the smallest label and vector counts.  Shorter vectors
    count as if they ended in zeros.  An anchor without positives, or a positive without negatives, has no rows.
    """
    ship_code(vectors.sparkSession)
    part = F.col("vector")
    sound = ~F.exists(part, lambda own: own.isNull() | F.isnan(own) | (F.abs(own) == float("inf")))
    named = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rounded = named.where("key IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(sound).withColumn("parts", F.transform(part, lambda own: F.floor(own * steps)))
    single = kept(rounded.groupBy("key").agg(F.min(F.struct("label", "parts", "asks")).alias("own")).select("key", "own.*"))
    longest, rows, asking = single.agg(F.max(F.size("parts")), F.count("*"), F.count_if("asks")).first()
    filled = single.withColumn("parts", F.concat("parts", F.array_repeat(F.lit(0).cast("long"), F.lit(longest or 0) - F.size("parts"))))
    asked, rest = filled.where("asks").drop("asks"), filled.drop("asks")

    near = _search(rest, asked, (rows, asking), _positives(positives), "anchor long, positive long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive"))
    near = near.withColumn("rank", place).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(F.struct(F.col("positive").alias("key"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = kept(asked.join(near, "key"))

    hard = _search(rest, asked, (rows, asking), _negatives(negatives, lowest, highest), "anchor long, positive long, negative long, positive_score long, negative_score long")
    place = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative"))
    return hard.withColumn("rank", place).where(F.col("rank") <= negatives).select("anchor", "positive", "rank", "negative", "positive_score", "negative_score")
