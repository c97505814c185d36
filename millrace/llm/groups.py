"""Connected groups of a similarity graph too large to list all its links.

Two nodes that may be linked share a tile.  Most tiles hold a few nodes, so their pairs are listed outright.
The members of a crowded tile are first compared with two of them only; where copies abound, this joins
nearly all.  Members that still belong to different groups are then compared in blocks of bounded size,
which tasks share out: first each with a few that look alike, which joins most large groups, then with
all others that look alike.  No link between groups is lost, because two nodes are passed over only once a
path joins them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import mix
from millrace.session import run_dir


def kept(rows: DataFrame) -> DataFrame:
    """The rows as a table in the shared checkpoint folder, which outlives the executors that made it."""
    path = run_dir(rows.sparkSession, "groups")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def differing_bits(left: Column, right: Column, words: range) -> Column:
    """In how many bits these longs of two arrays differ."""
    return reduce(add, [F.bit_count(F.get(left, F.lit(word)).bitwiseXOR(F.get(right, F.lit(word)))) for word in words])


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked node, named after its smallest node: columns node and group.

    ``links`` has columns a and b.  In each round every node hands all its neighbours on to the
    smallest one it knows, until each node is tied to the smallest of its group and nothing else.
    """
    ties = kept(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct())
    before = None
    while (state := ties.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "group"))).first()) != before:
        before = state
        both = ties.unionByName(ties.select(F.col("group").alias("node"), F.col("node").alias("group")))
        least = both.groupBy("node").agg(F.least("node", F.min("group")).alias("least"))
        outward = both.join(least, "node").where("group > node").select(F.col("group").alias("node"), F.col("least").alias("group"))
        least = outward.groupBy("node").agg(F.min("group").alias("least"))
        inward = outward.join(least, "node").where("group <> least").select(F.col("group").alias("node"), F.col("least").alias("group"))
        ties = kept(inward.unionByName(least.withColumnRenamed("least", "group")).distinct())
    return ties.unionByName(ties.select(F.col("group").alias("node"), "group").distinct())


#: Members of a tile whose pairs are all listed, members of a larger tile compared at a time, and rows a task gets at a time.
_FEW, _BLOCK, _SHARE = 16, 1024, 16_384
#: Pairs that each member of a block is first tried with.
_TRIES = 4
#: Pairs per member up to which a larger tile's pairs are listed as well.
_PAIRS_EACH = 4
#: Entries of tiles that are packed at a time, and bytes of text for which there is one bucket of tiles.
_PACKED, _BUCKET_CHARACTERS = 1_000_000, 8_000_000
#: Larger sizes, and places that aren't known, take part in no comparison of places.
_LARGEST_PLACED, _NO_PLACE = 250, 255

Listing = Callable[[Iterator[pd.DataFrame]], Iterator[tuple[np.ndarray, ...]]]


def shared_tiles(texts: DataFrame, listing: Listing, percent: int, text: str = "text", least: int | Callable[[np.ndarray], np.ndarray] = 1) -> DataFrame:
    """What tiles with several nodes hold: pairs ``a < b``, or rows of ``tile`` and ``a`` where a tile has too many.

    ``listing`` gives the tiles (unsigned), nodes and sizes of a task's rows, and if nodes are sequences,
    the place of each tile in its node (-1: not known).  Pairs whose smaller size is below ``percent`` of
    the larger are left out, as are those whose parts before and after the shared place differ in length
    by more than that.  ``least`` says how many tiles similar nodes have in common, or gives that number for
    the smaller one's size; it never falls as sizes grow.  Pairs that share fewer are left out, unless a
    tile with too many nodes holds both.  Entries cross the network packed into one array for each
    bucket of tiles, 14 bytes each.
    """
    buckets = max(1, (texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // _BUCKET_CHARACTERS)
    # A little wider than the limit, so that rounding never puts compatible sizes two steps apart.
    base = math.log(100 / min(percent, 99)) * 1.001

    def steps(sizes: np.ndarray) -> np.ndarray:
        return np.minimum(255, np.log(np.maximum(1, sizes)) / base).astype(np.uint8)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        tiles, nodes, sizes = (np.concatenate(part) for part in list(zip(*held))[:3])
        places = np.concatenate([entry[3] if len(entry) > 3 else np.full(len(entry[0]), -1) for entry in held])
        placed = (places >= 0) & (sizes <= _LARGEST_PLACED)
        before = np.where(placed, places, _NO_PLACE).astype(np.uint8)
        after = np.where(placed, sizes - places, steps(sizes)).astype(np.uint8)
        names = tiles // np.uint64(buckets)
        own = (tiles - names * np.uint64(buckets)).astype(np.int32)
        # Numbers of two bytes are sorted much faster.
        order = np.argsort(own.astype(np.uint16) if buckets <= 1 << 16 else own, kind="stable")
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        parts = [names.astype(np.uint32), nodes, before, after]
        cut = [[part.tobytes() for part in np.split(column[order], starts[1:])] for column in parts]
        return pd.DataFrame({"bucket": own[order][starts], "tiles": cut[0], "nodes": cut[1], "before": cut[2], "after": cut[3]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for entry in listing(batches):
            held.append(entry)
            count += len(entry[0])
            if count >= _PACKED:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    def pair(rows: pa.Table) -> pa.Table:
        kinds = {"tiles": np.uint32, "nodes": np.int64, "before": np.uint8, "after": np.uint8}
        tiles, nodes, before, after = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in kinds.items())
        bucket = rows["bucket"][0].as_py()
        order = np.argsort(tiles)
        equal = np.diff(tiles[order]) == 0
        # Most tiles have one entry only.
        order = order[np.append(equal, False) | np.insert(equal, 0, False)] if len(order) > 1 else order[:0]
        order = order[np.lexsort((nodes[order], tiles[order]))]
        tiles, nodes, before, after = tiles[order].astype(np.int64), nodes[order], before[order].astype(np.int16), after[order].astype(np.int16)
        fresh = (np.diff(tiles, prepend=-1) != 0) | (np.diff(nodes, prepend=0) != 0)
        tiles, nodes, before, after = tiles[fresh], nodes[fresh], before[fresh], after[fresh]
        placed = before != _NO_PLACE
        step = np.where(placed, steps(before + after), after).astype(np.int16)
        most = np.where(placed, (before + after) * (100 - percent) // 100, 0).astype(np.int16)
        # Of nodes without places, the smallest size that their step stands for is known.
        smallest = np.where(placed, before + after, np.maximum(1, np.exp(step * base) - 1e-6)).astype(np.int64)
        wanted = least(smallest) if callable(least) else np.full(len(tiles), least)

        def alike(left, right) -> np.ndarray:
            # Sizes are rounded down on a scale with steps of about the limit, so compatible ones are next to each other at most.
            apart = np.abs(before[left] - before[right]) + np.abs(after[left] - after[right])
            return (np.abs(step[left] - step[right]) <= 1) & ((apart <= np.maximum(most[left], most[right])) | ~(placed[left] & placed[right]))

        starts = np.flatnonzero(np.diff(tiles, prepend=-1))
        counts = np.diff(starts, append=len(tiles))
        few = np.repeat(counts, counts) <= _FEW
        left, right, crowd = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for gap in range(1, min(_FEW, len(tiles))):
            found = np.flatnonzero(few[gap:] & (tiles[gap:] == tiles[:-gap]) & alike(slice(gap, None), slice(None, -gap)))
            left.append(found)
            right.append(found + gap)
        for start, count in zip(starts[counts > _FEW].tolist(), counts[counts > _FEW].tolist()):
            own = np.arange(start, start + count)
            if count <= _BLOCK:
                able = alike(own[:, None], own)
                partners = able.sum(1) - 1
                if partners.sum() <= 2 * _PAIRS_EACH * count:
                    first, second = np.nonzero(np.triu(able, 1))
                    left.append(own[first])
                    right.append(own[second])
                    continue
                own = own[partners > 0]
            crowd.append(own)
        left, right, crowd = np.concatenate(left), np.concatenate(right), np.concatenate(crowd)
        wanted = np.minimum(wanted[left], wanted[right])
        left, right = nodes[left], nodes[right]
        named, listed = tiles[crowd] * buckets + bucket, np.arange(len(left) + len(crowd)) < len(left)
        return pa.table({
            "tile": pa.array(np.concatenate([np.zeros(len(left), np.int64), named]), mask=listed),
            "a": pa.array(np.concatenate([left, nodes[crowd]])),
            "b": pa.array(np.concatenate([right, np.zeros(len(crowd), np.int64)]), mask=~listed),
            "wanted": pa.array(np.concatenate([wanted, np.zeros(len(crowd), np.int64)]).astype(np.int32)),
        })

    entries = texts.mapInPandas(pack, "bucket int, tiles binary, nodes binary, before binary, after binary")
    found = kept(entries.repartition(int(buckets), "bucket").groupBy("bucket").applyInArrow(pair, "tile long, a long, b long, wanted int"))
    pairs = found.where("tile IS NULL").groupBy("tile", "a", "b").agg(F.count("*").alias("shared"), F.min("wanted").alias("wanted")).where("shared >= wanted")
    return kept(pairs.select("tile", "a", "b").unionByName(found.where("tile IS NOT NULL").drop("wanted")))


def nodes_of(tiles: DataFrame) -> DataFrame:
    """All nodes that ``shared_tiles`` found in any tile with others, each once."""
    return tiles.select(F.col("a").alias("node")).unionByName(tiles.where("b IS NOT NULL").select(F.col("b").alias("node"))).distinct()


#: Bits of a ``NodeFilter`` for each node, and at most.
_BITS_EACH, _MOST_BITS = 8, 1 << 28


class NodeFilter:
    """Tells for most nodes that they are not among the given ones.  Its size is bounded, whatever their number."""

    def __init__(self, nodes: DataFrame):
        size = min(_MOST_BITS, max(64, 1 << (nodes.count() * _BITS_EACH).bit_length()))
        place = F.col("node").bitwiseAND(F.lit(size - 1))
        found = nodes.groupBy(F.shiftright(place, 6).alias("row")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(node & 63 AS INT))")).alias("bits")).toArrow()
        self._rows = np.zeros(size // 64, np.int64)
        self._rows[found["row"].to_numpy()] = found["bits"].to_numpy()

    def may_hold(self, nodes: np.ndarray) -> np.ndarray:
        places = nodes & (64 * len(self._rows) - 1)
        return (self._rows[places >> 6] >> (places & 63)) & 1 == 1


def _few_each(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Which pairs are among the first ``most`` of either node, in an order of pairs that is random but the same everywhere."""
    order = mix(a.view(np.uint64) * np.uint64(31) + b.view(np.uint64))
    chosen = np.zeros(len(a), bool)
    for nodes in (a, b):
        ranks = np.lexsort((order, nodes))
        places = np.arange(len(ranks))
        fresh = np.diff(nodes[ranks], prepend=-1) != 0
        chosen[ranks[places - np.maximum.accumulate(np.where(fresh, places, 0)) < most]] = True
    return chosen


def _block_pairs(members: DataFrame, possible: Callable, sketches: int, tries: int | None = None) -> DataFrame:
    """Pairs of members of one tile that are in different groups and may be linked, or up to ``tries`` pairs from each side of a member.

    A large tile is cut into parts, and each two parts are compared by one task.  Similar nodes meet in many
    tiles, which have the same smallest group as a rule; one task gets these, so that it lists each pair once.
    """
    parts = members.groupBy("tile").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("parts"), F.min("group").alias("least"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    rows = members.join(parts, "tile").withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("tile", "node", "group", "size", "bits", "part", "least", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    rows = kept(rows)
    shares = max(1, rows.count() // _SHARE)

    def compare(table: pa.Table) -> pa.Table:
        tile, node, group, size, part, low, high = (table[name].to_numpy() for name in ("tile", "node", "group", "size", "part", "low", "high"))
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
        order = np.lexsort((high, low, tile))
        ends = np.flatnonzero((np.diff(tile[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)) + 1
        pairs = [(np.zeros(0, np.int64),) * 2]
        for own in np.split(order, ends):
            found = [(np.zeros(0, np.int64),) * 2]
            across = low[own[0]] != high[own[0]]
            for start in range(0, len(own), 256):
                some = own[start : start + 256]
                apart = (node[some][:, None] < node[own]) & (group[some][:, None] != group[own])
                if across:
                    apart &= part[some][:, None] != part[own]
                apart &= possible(size[some][:, None], size[own], *[0] * sketches)
                left, right = np.nonzero(apart)
                for first in range(0, len(left), 50_000):
                    l, r = some[left[first : first + 50_000]], own[right[first : first + 50_000]]
                    differing = np.bitwise_count(bits[l] ^ bits[r]).reshape(len(l), sketches, -1).sum(2, dtype=np.int64)
                    able = possible(size[l], size[r], *differing.T)
                    found.append((node[l[able]], node[r[able]]))
            a, b = (np.concatenate(column) for column in zip(*found))
            some = _few_each(a, b, tries) if tries else slice(None)
            pairs.append((a[some], b[some]))
        a, b = (np.concatenate(column) for column in zip(*pairs))
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        fresh = (np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0)
        return pa.table({"a": a[fresh], "b": b[fresh]})

    # Where such tiles have too many rows for one task, several get them.
    together = rows.groupBy("least", "low", "high").agg(F.ceil(F.count("*") / _SHARE).alias("tasks"))
    share = F.pmod(F.xxhash64("least", "low", "high", F.pmod(F.xxhash64("tile"), "tasks")), F.lit(shares))
    dealt = rows.join(together, ["least", "low", "high"]).withColumn("share", share).drop("least", "tasks")
    return dealt.repartition(shares, "share").groupBy("share").applyInArrow(compare, "a long, b long").distinct()


def similarity_groups(tiles: DataFrame, features: DataFrame, possible: Callable, confirm: Callable[[DataFrame], DataFrame], sketches: int = 1) -> DataFrame:
    """Groups of nodes joined by confirmed links; nodes without any link are left out.

    ``tiles`` comes from ``shared_tiles``.  ``features`` has one row per node: node, size, and bits, an array
    of longs that holds so many ``sketches`` of equal length.  ``possible`` says whether two sizes and the
    number of differing bits of each sketch allow a link; it gets columns or arrays.  ``confirm`` gets pairs of nodes (a < b) and keeps those that are links.
    """
    crowded = tiles.where("tile IS NOT NULL").select("tile", F.col("a").alias("node"))
    centres = crowded.groupBy("tile").agg(F.array_distinct(F.array(F.min("node"), F.max("node"))).alias("centres"))
    central = crowded.join(centres, "tile").select("node", F.explode("centres").alias("centre")).where("node <> centre")
    central = central.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    pairs = tiles.where("tile IS NULL").select("a", "b").unionByName(central).distinct()
    left, right = (features.select(F.col("node").alias(side), F.struct("size", "bits").alias(f"of_{side}")) for side in "ab")
    words = len(features.first()["bits"]) if not features.isEmpty() else 0

    def alike(pairs: DataFrame) -> DataFrame:
        each = words // sketches
        differing = [differing_bits(F.col("of_a.bits"), F.col("of_b.bits"), range(place * each, (place + 1) * each)) if each else F.lit(0) for place in range(sketches)]
        return pairs.join(left, "a").join(right, "b").where(possible(F.col("of_a.size"), F.col("of_b.size"), *differing)).select("a", "b")

    tried = kept(alike(pairs))
    links = kept(confirm(tried))
    groups = kept(connected_groups(links))
    for tries in (_TRIES, None):
        labelled = crowded.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        apart = labelled.groupBy("tile").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("tile")
        members = labelled.join(apart, "tile").join(features.select("node", "size", "bits"), "node")
        more = kept(_block_pairs(members, possible, sketches, tries).join(tried, ["a", "b"], "left_anti"))
        if more.isEmpty():
            break
        tried, links = tried.unionByName(more), kept(confirm(more))
        if not links.isEmpty():
            # Groups found so far stand for their links.
            groups = kept(connected_groups(links.unionByName(groups.select(F.col("node").alias("a"), F.col("group").alias("b")))))
    return groups
