"""The documents that match each of many queries best, by the Best Position Algorithm.

Each task lists, for every query term, its documents by falling impact.  A query reads its terms' lists
side by side.  Whatever document turns up is scored in full, and all its places in the lists are marked.
A list's best position is the end of its unbroken run of marked places; reading goes on directly behind
it.  No unseen document can score more than the impacts at the best positions add up to, so a query is
done once that sum is strictly below its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from millrace.llm.groups import kept
from millrace.llm.tasks import ship_code
from millrace.llm.words import MARKS, slices, word_hashes

BEST = 10
#: How much a document's length counts against it, in percent.
LENGTH_PERCENT = 75
#: Characters of queries that are searched in one pass over the documents.
BLOCK_CHARACTERS = 200_000
#: Pairs of a term and a document that a task looks up in memory at a time.
_CELLS = 8_000_000
_FIRST_READ = 64


def term_weight(documents: int, holders: int) -> int:
    """The weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _term_counts(texts: list[str | None], vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of terms, the places in the sorted vocabulary of those it holds, and how often."""
    for part in slices(texts):
        hashes, lengths = word_hashes(texts[part], MARKS)
        places = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
        known = vocabulary[places] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        owners = np.repeat(np.arange(len(lengths)), lengths)[known]
        pairs, counts = np.unique(owners * len(vocabulary) + places[known], return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(1, len(lengths)) * len(vocabulary))
        yield from zip(lengths.tolist(), np.split(pairs % max(1, len(vocabulary)), cuts), np.split(counts, cuts))


class ImpactLists:
    """The documents of a block under each term, by falling impact, and each one's impact and place there."""

    def __init__(self, terms: np.ndarray, owners: np.ndarray, impacts: np.ndarray, vocabulary: int, documents: int):
        order = np.lexsort((owners, -impacts, terms))
        terms, self.owners, self.impacts = terms[order], owners[order], impacts[order].astype(np.float64)
        self.sizes = np.bincount(terms, minlength=vocabulary)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.documents = documents
        # Impacts stay below a million, so single precision holds them exactly.
        self._impact = np.zeros((vocabulary, documents), np.float32)
        self._impact[terms, self.owners] = self.impacts
        self._place = np.full((vocabulary, documents), -1, np.int32)
        self._place[terms, self.owners] = np.arange(len(terms)) - self.starts[terms]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add to ``best`` all documents of this block that belong there."""
        terms, weights = terms[self.sizes[terms] > 0], weights[self.sizes[terms] > 0]
        if not len(terms):
            return
        starts, sizes, lists = self.starts[terms], self.sizes[terms], np.arange(len(terms))[:, None]
        # Documents that a list lacks are marked in the last column, which no list reaches.
        marked = np.zeros((len(terms), sizes.max() + 2), bool)
        scored = np.zeros(self.documents, bool)
        reached, read = np.zeros(len(terms), np.int64), _FIRST_READ
        while True:
            places = np.minimum(reached[:, None] + np.arange(read), sizes[:, None])
            unread = (places < sizes[:, None]) & ~marked[lists, places]
            found = np.zeros(self.documents, bool)
            found[self.owners[(starts[:, None] + places)[unread]]] = True
            fresh = np.flatnonzero(found & ~scored)
            scored[fresh] = True
            cells = np.ix_(terms, fresh)
            best.add(fresh, (weights @ self._impact[cells].astype(np.float64)).astype(np.int64))
            marked[lists, self._place[cells]] = True
            reached = marked.argmin(1)
            last = self.impacts[starts + np.maximum(reached, 1) - 1]
            if weights @ np.where(reached < sizes, last, 0) < max(1, best.least()):
                return
            read *= 2


class Best:
    """The k best documents so far: higher scores first, equal ones by rising key.  Scores of 0 don't count."""

    def __init__(self, size: int):
        self.size, self.keys, self.scores, self.names = size, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The k-th best score, 0 as long as there are fewer."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 0

    def add(self, places: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents, given by their places among ``names``."""
        able = scores >= max(1, self.least())
        if able.any():
            keys, scores = np.concatenate([self.keys, self.names[places[able]]]), np.concatenate([self.scores, scores[able]])
            order = np.lexsort((keys, -scores))[: self.size]
            self.keys, self.scores = keys[order], scores[order]


def _search_block(documents: DataFrame, queries: list[tuple], size: int, length_percent: int) -> DataFrame:
    """The best documents for each query of a block, by the query's place in it: query, rank, key, score."""
    hashes, lengths = word_hashes([text for _, text in queries], MARKS)
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    wanted = [np.unique(own, return_counts=True) for own in np.split(terms, np.cumsum(lengths)[:-1])]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_term_counts(batch["text"].to_pylist(), vocabulary))
            offsets = np.cumsum([0, *(len(own) for _, own, _ in found)], dtype=np.int32)
            arrays = [pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *(own[part] for own in found)]).astype(np.int32)) for part in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([own[0] for own in found], pa.int64()), *arrays], ["key", "length", "terms", "counts"])

    listed = kept(documents.mapInArrow(index, "key long, length long, terms array<int>, counts array<int>").where("length > 0"))
    total, words = listed.agg(F.count("*"), F.sum("length")).first()
    # At most one row for each term of this block of queries.
    holders = listed.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holders["term"].to_numpy()] = [term_weight(total, own) for own in holders["count"].to_pylist()]
    shared = documents.sparkSession.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        found = [Best(size) for _ in wanted]
        step = max(64, _CELLS // max(1, len(weights)))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                own, counts = part["terms"], part["counts"].flatten().to_numpy().astype(np.int64)
                owners = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
                burden = 100 - length_percent + length_percent * part["length"].to_numpy() * total // words
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * burden[owners])
                lists = ImpactLists(own.flatten().to_numpy(), owners, impacts, len(weights), len(part))
                for best, (terms, repeats) in zip(found, wanted):
                    best.names = part["key"].to_numpy()
                    lists.search(terms, weights[terms] * repeats, best)
        rows = [np.concatenate([np.zeros(0, np.int64), *own]) for own in zip(*((np.full(len(best.keys), place), best.keys, best.scores) for place, best in enumerate(found)))]
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()) for own in rows], ["query", "key", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return listed.where("key IS NOT NULL").mapInArrow(search, "query long, key long, score long").withColumn("rank", rank).where(F.col("rank") <= size)


def search_documents(documents: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", size: int = BEST, length_percent: int = LENGTH_PERCENT) -> DataFrame:
    """The ``size`` best documents for each query: its key, ``rank`` (from 1), the document's key, ``score``.

    Terms are runs of letters and digits, in which A-Z count as a-z; a query's repeated terms count as often.
    Equal scores rank by rising key, and only scores above 0 count, so a query may have fewer rows or none.
    Queries that are equal in key and text count once.  Documents are all rows, also those that repeat a
    key; rows without a key count in the statistics but aren't returned.  Null and empty texts have no terms.
    """
    ship_code(documents.sparkSession)
    documents = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_key).alias("name"), F.col(query_text).alias("text")).where(F.length("text") > 0).distinct()
    named = kept(queries)
    blocks = max(1, -(-(named.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS))
    found = []
    for block in range(blocks):
        own = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).sort("name", "text").collect()
        if own or not found:
            names = documents.sparkSession.createDataFrame([(place, row["name"]) for place, row in enumerate(own)], StructType([StructField("query", LongType()), named.schema["name"]]))
            best = _search_block(documents, [tuple(row) for row in own], size, length_percent)
            found.append(kept(best.join(F.broadcast(names), "query").select(F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score")))
    return reduce(DataFrame.unionByName, found)
