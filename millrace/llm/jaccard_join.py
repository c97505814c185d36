"""Documents whose sets of word shingles overlap by at least a given Jaccard similarity.

Two sets that similar share some of the first shingles of each, whatever common order is used, and the
more, the longer these beginnings are.  Each set is therefore listed in a tile per early shingle and size
band, and only sets that meet in several tiles, by their size, are compared.  Within a tile, bitmaps bound
the overlap from above: every bit in which two bitmaps differ stands for at least one shingle that only
one set has.  What remains is decided by intersecting the sorted sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.groups import NodeFilter, kept, nodes_of, shared_tiles, similarity_groups
from millrace.llm.tasks import ship_code
from millrace.llm.words import mix, slices, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: Documents from which the order of shingles is learnt.  It affects only how much is compared.
ORDER_SAMPLE = 20_000
_COMMON_SHINGLES = 1_000_000
_BITMAP_BITS = 2048
#: One more shared tile is asked for each so many shingles of a set, so a common sentence doesn't make two texts candidates.
_SHINGLES_PER_TILE = 50


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of words; a shorter text is one run as a whole."""
    for part in slices(texts):
        hashes, lengths = word_hashes(texts[part])
        rolled = np.zeros(len(hashes), np.uint64)
        for step in range(min(words, len(hashes))):
            rolled[: len(hashes) - step] = mix(rolled[: len(hashes) - step] * np.uint64(31) + hashes[step:])
        for end, length in zip(np.cumsum(lengths), lengths):
            start = end - length
            if length >= words:
                own = np.sort(rolled[start : end - words + 1])
                yield own[np.diff(own, prepend=~own[:1]) != 0]
            elif length:
                whole = np.full(1, length, np.uint64)
                for place in range(start, end):
                    whole = mix(whole * np.uint64(31) + hashes[place : place + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _node(hashes: np.ndarray) -> int:
    """A name for a set of shingles, equal for equal sets."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0] >> np.uint64(1))


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit per hash bucket: whether the bucket holds an odd number of shingles."""
    odd = np.bincount((hashes % np.uint64(_BITMAP_BITS)).astype(np.int64), minlength=_BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _tiles(hashes: np.ndarray, percent: int, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The tiles of a set: one per early shingle and size band.  Shingles are ordered by how many of the sample hold them."""
    size, signed = len(hashes), hashes.view(np.int64)
    if not size:
        return signed
    # Where several tiles are asked for, one is to spare, as two may share a name.
    more = size // _SHINGLES_PER_TILE
    early = min(size, size - -(-size * percent // 100) + 1 + (more + 1 if more else 0))
    places = np.searchsorted(known, signed)
    held = places < len(known)
    held[held] = known[places[held]] == signed[held]
    first = hashes[~held][:early]
    if len(first) < early:
        order = np.argsort(counts[places[held]], kind="stable")
        first = np.concatenate([first, hashes[held][order[: early - len(first)]]])
    # Bands grow by a factor of four; a set near the end of one is listed in the next too.
    bands = {(size.bit_length() - 1) // 2, ((size * 100 // percent).bit_length() - 1) // 2}
    return np.concatenate([mix(first + np.uint64(band)) for band in bands]).view(np.int64)


def _common_shingles(texts: DataFrame, text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample hold, in order, and the number of those documents."""
    count = texts.count()
    draw = F.pmod(F.xxhash64(F.lit(3), text), F.lit(1_000_000)) < int(1e6 * min(1, ORDER_SAMPLE / max(1, count)))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes in shingle_sets(batch[text].tolist(), words):
                yield pd.DataFrame({"shingle": hashes.view(np.int64)})

    found = texts.where(draw).select(text).mapInPandas(spread, "shingle long").groupBy("shingle").count().where("count > 2")
    common = found.orderBy(F.desc("count"), "shingle").limit(_COMMON_SHINGLES).toArrow().sort_by("shingle")
    return common["shingle"].to_numpy(), common["count"].to_numpy()


def join_similar(texts: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: its key, ``shingle_count``, and ``component``, the smallest key of its group.

    Two documents are linked if their shingle sets, of ``words`` words each in which A-Z count as
    a-z, share at least ``percent`` percent of their union.  A group is all that links connect.  A
    document without words (null, empty or white space) is its own group.  Keys are whole numbers;
    rows that repeat a key with the same text come out as often.  A row without a key links others like any
    row, but its own null never names a group that has a key.  Every link counts, up to collisions of 64-bit hashes.
    """
    ship_code(texts.sparkSession)
    # Rows are told apart by their text's hash, since keys may be null or repeat.
    texts = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("source"))
    shared = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts, "text", words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(own), _node(own), _bitmap(own)) for own in shingle_sets(batch["text"].to_pylist(), words)]
            places = np.arange(len(sets) + 1, dtype=np.int32) * (_BITMAP_BITS // 64)
            bits = pa.ListArray.from_arrays(places, np.concatenate([np.zeros(0, np.int64), *(own for _, _, own in sets)]))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["source"], *(pa.array([own[part] for own in sets], pa.int64()) for part in (0, 1)), bits], ["key", "source", "size", "node", "bits"])

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        seen: set[int] = set()
        for batch in batches:
            for own in shingle_sets(batch["text"].tolist(), words):
                node = _node(own)
                if node not in seen:
                    seen.add(node)
                    tiles = _tiles(own, percent, *shared.value).view(np.uint64)
                    yield tiles, np.full(len(tiles), node), np.full(len(tiles), len(own))

    def in_common(sizes: np.ndarray) -> np.ndarray:
        """How many tiles sets of these sizes share with every similar set that is no smaller."""
        return np.minimum(1 + sizes // _SHINGLES_PER_TILE, np.maximum(1, sizes * percent // 100))

    documents = kept(texts.mapInArrow(describe, "key long, source long, size long, node long, bits array<long>"))
    tiles = shared_tiles(texts.select("text"), listing, percent, least=in_common)
    nodes = nodes_of(tiles)
    first = F.min(F.struct("source", "key", "size", "bits")).alias("first")
    features = kept(documents.join(nodes, "node", "left_semi").groupBy("node").agg(first).select("node", "first.*"))

    def overlapping(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = zip(shingle_sets(batch["l"].tolist(), words), shingle_sets(batch["r"].tolist(), words))
            shared = [(len(np.intersect1d(l, r, assume_unique=True)), len(l) + len(r)) for l, r in sets]
            yield batch.loc[np.array([100 * both >= percent * (every - both) for both, every in shared], bool), ["a", "b"]]

    def possible(left, right, differing):
        """Whether sets of these sizes, whose bitmaps differ in so many bits, may be similar enough."""
        return (100 * left >= percent * right) & (100 * right >= percent * left) & (100 * (left + right - differing) >= percent * (left + right + differing))

    def confirm(pairs: DataFrame) -> DataFrame:
        # Few pairs pass the bitmaps, so only the texts that they name are moved.  Texts take less room than their sets.
        named = kept(features.select("node", "source", F.col("key").alias("own")).join(nodes_of(pairs), "node").select("node", "source", "own"))
        sources = texts.sparkSession.sparkContext.broadcast(NodeFilter(named.select(F.col("source").alias("node"))))

        def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(sources.value.may_hold(batch["source"].to_numpy())))

        chosen = kept(texts.mapInArrow(held, texts.schema).join(named, "source").where(F.col("key").eqNullSafe(F.col("own"))).select("node", "text").dropDuplicates(["node"]))
        left, right = chosen.select(F.col("node").alias("a"), F.col("text").alias("l")), chosen.select(F.col("node").alias("b"), F.col("text").alias("r"))
        return pairs.join(left, "a").join(right, "b").mapInPandas(overlapping, "a long, b long")

    groups = similarity_groups(tiles, features.select("node", "size", "bits"), possible, confirm)
    labelled = documents.select("key", "size", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = labelled.where("size > 0").groupBy("group").agg(F.min("key").alias("component"))
    joined = labelled.join(smallest, "group", "left")
    return joined.select(F.col("key").alias(key), F.col("size").alias("shingle_count"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))
