"""Finding passages of a test set inside documents.

Questions and answers are cut into windows of consecutive words.  All windows become one
Aho-Corasick automaton, so a document is scanned once whatever the number of windows.  Texts are
compared by their words alone: case of A-Z, punctuation and spacing don't matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import schema_with, ship_code

WINDOW_WORDS = 10
#: Characters of test items that one automaton holds; a larger test set is scanned for in blocks.
BLOCK_CHARACTERS = 8_000_000

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_PLAIN = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or byte in _LETTERS else 32 for byte in range(256))
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalise(text: str | None) -> str:
    """The words of a text, each between single spaces; one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split(b" ")
    words = [word for word in words if word]
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


class PassageFinder:
    """An automaton over the windows of test items, given as (item id, text)."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = WINDOW_WORDS):
        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            # Other bytes than the space may count as white space once they stand for characters.
            words = normalise(text).split(" ")[1:-1]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[f" {' '.join(words[start : start + window])} "].add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, found in owners.items():
            self.automaton.add_word(passage, (passage.count(" ") - 1, found))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def find(self, words: str) -> tuple[list[tuple[int, int]], set[str]]:
        """The passages in a normalised text as (first word, word after the last), and their items."""
        hits = [] if self.empty or not words else list(self.automaton.iter(words))
        if not hits:
            return [], set()
        spaces = np.flatnonzero(np.frombuffer(words.encode("latin-1"), np.uint8) == 32)
        last = np.searchsorted(spaces, [end for end, _ in hits]).tolist()
        return [(stop - length, stop) for stop, (_, (length, _)) in zip(last, hits)], set().union(*(found for _, (_, found) in hits))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _source_spans(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words as spans of characters in the text they came from."""
    places = [match.span() for match in _WORD.finditer(text)]
    return [{"start": places[start][0], "end": places[end - 1][1]} for start, end in spans]


@lru_cache(maxsize=2)
def _finder(block: int, items: Broadcast, window: int) -> PassageFinder:
    return PassageFinder(items.value, window)


def _item_blocks(items: DataFrame, item: str, text: str, characters: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in items.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((row[0] or "", row[1]))
        size += len(row[1])
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame, items: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add to every document which test items it repeats, and where.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.  Added are
    ``word_count``, ``hit_count`` (words inside any window), ``hit_items`` (distinct item ids as
    sorted text) and ``hit_spans`` (start and end characters in the document, end exclusive).
    Columns of these names are replaced; rows and other columns stay.  A null or empty text has no
    words, and an item without words matches nothing.  Items are broadcast in blocks of bounded
    size, and each document is scanned once per block.
    """
    added = "word_count long, hit_count long, hit_items array<string>, hit_spans array<struct<start: long, end: long>>"
    ship_code(documents.sparkSession)
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _item_blocks(items, item, item_text, block_characters)]
    kept = documents.drop("word_count", "hit_count", "hit_items", "hit_spans")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [normalise(value) for value in batch[text]]
            spans: list[list[tuple[int, int]]] = [[] for _ in words]
            found: list[set[str]] = [set() for _ in words]
            for number, block in enumerate(blocks):
                finder = _finder(number, block, window)
                for i, value in enumerate(words):
                    more, owners = finder.find(value)
                    if more:
                        spans[i] += more
                        found[i] |= owners
            spans = [_merged(own) for own in spans]
            yield batch.assign(
                word_count=[max(0, value.count(" ") - 1) for value in words],
                hit_count=[sum(end - start for start, end in own) for own in spans],
                hit_items=[sorted(own) for own in found],
                hit_spans=[_source_spans(value, own) if own else [] for value, own in zip(batch[text], spans)],
            )

    return kept.mapInPandas(find, schema_with(kept, added))
