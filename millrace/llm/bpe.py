"""Byte-pair encoding and decoding with a published vocabulary of lower-case words.

Each word's merges are chosen by a segment tree over the ranks of its adjacent pairs: the root is
the lowest rank and, among equals, the leftmost pair.  A merge changes at most three leaves, so a
word of n symbols takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from millrace.llm.tasks import hold, schema_with, ship_code

#: Children of a tree node; the words of most texts fit one node.
_FAN = 16
#: Runs of characters whose ids are kept.  Words are among them, as a run that is one word has its ids.
_KEPT_WORDS = 250_000
_KEPT_LENGTH = 64
#: Characters at which str.split() splits although they are not white space in Unicode.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


class BytePairCoder:
    """Encodes texts to ids and ids back to text as the vocabulary file prescribes."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens = {number: token for token, number in (self.ids | special).items()}
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else None
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.letters = _byte_letters()
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens in it become their ids."""
        if self.split_special and any(token in text for token in self.special):
            parts = self.split_special(text)
            return [i for part in parts for i in ([self.special[part]] if part in self.special else self._encode_plain(part))]
        return self._encode_plain(text)

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, separated by spaces; unknown ids are left out."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])

    def _encode_plain(self, text: str) -> list[int]:
        # No word of the pattern holds white space, so the ids of a run between spaces can be kept.
        runs = regex.split(r"\p{White_Space}+", text) if _SEPARATORS.search(text) else text.split()
        known = self.known
        try:
            return list(chain.from_iterable([known[run] for run in runs]))
        except KeyError:
            return list(chain.from_iterable([known[run] if run in known else self._encode_run(run) for run in runs]))

    def _encode_run(self, run: str) -> tuple[int, ...]:
        # Lower-casing goes character by character, so a capital sigma never becomes the final form.
        words = self.find_words(unicodedata.normalize("NFC", run).replace("Σ", "σ").lower())
        ids = tuple(chain.from_iterable([self.known.get(word) or self._encode_new(word) for word in words]))
        return self._keep(run, ids)

    def _encode_new(self, word: str) -> tuple[int, ...]:
        return self._keep(word, tuple(self.encode_word(word)))

    def _keep(self, text: str, ids: tuple[int, ...]) -> tuple[int, ...]:
        if len(text) <= _KEPT_LENGTH:
            if len(self.known) >= _KEPT_WORDS:
                self.known.clear()
            self.known[text] = ids
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Merge adjacent symbols, lowest rank first and leftmost among equals, until none can merge."""
        letters, ids, merges = self.letters, self.ids, self.merges
        symbols = [letters[byte] for byte in word.encode("utf-8", "replace")]
        symbols[-1] += self.end
        marks = [ids[symbol] for symbol in symbols]
        count = len(marks)
        none = len(merges) * count
        # A leaf holds rank * count + position, so the smallest leaf is the leftmost lowest rank.
        leaves = [merges[pair][0] * count + i if (pair := (marks[i], marks[i + 1])) in merges else none for i in range(count - 1)]
        leaves.append(none)
        levels = [leaves]
        while len(levels[-1]) > _FAN:
            levels.append([min(levels[-1][i : i + _FAN]) for i in range(0, len(levels[-1]), _FAN)])
        top = levels[-1]
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        while (best := min(top)) < none:
            i = best % count
            j = after[i]
            mark = marks[i] = merges[marks[i], marks[j]][1]
            marks[j] = -1
            following = after[i] = after[j]
            previous = before[i]
            leaves[i] = leaves[j] = none
            if following < count:
                before[following] = i
                if (pair := (mark, marks[following])) in merges:
                    leaves[i] = merges[pair][0] * count + i
            if previous >= 0:
                pair = marks[previous], mark
                leaves[previous] = merges[pair][0] * count + previous if pair in merges else none
            if top is not leaves:
                for leaf in (previous, i, j):
                    for below, above in pairwise(levels):
                        leaf = max(leaf, 0) // _FAN
                        above[leaf] = min(below[leaf * _FAN : leaf * _FAN + _FAN])
        return [mark for mark in marks if mark >= 0]


def encode_texts(texts: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the ids turned back to text) to every row.

    ``vocabulary`` is the path, on the machine that plans the job, of a tokenizer definition of the
    word-end kind.  Its content, a fixed file of a few megabytes, is broadcast.  A null or empty
    text has no ids and decodes to an empty text.  Columns of those two names are replaced; all
    others and the number of rows stay.  Whole texts are encoded, one at a time.
    """
    spark = texts.sparkSession
    ship_code(spark)
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kept = texts.drop("token_ids", "decoded")
    place = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = hold(("bpe", definition.value), lambda: BytePairCoder(definition.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [coder.encode(value.as_py() or "") for value in rows.column(place)]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
                columns = [pa.ListArray.from_arrays(offsets, flat), pa.array(map(coder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*batch.schema.names, "token_ids", "decoded"])

    return kept.mapInArrow(encode, schema_with(kept, "token_ids array<int>, decoded string"))
