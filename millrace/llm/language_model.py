"""An n-gram model of a whole corpus as a weighted backoff automaton, and every text's score under it.

A state of the automaton is a sequence of preceding words.  It has an arc for each word seen after
it, and a failure arc to the state without its first word for all others.  With Dirichlet smoothing
of strength ``m``, both weights follow from counts alone: a failure arc out of a state seen ``c`` times
weighs ``m / (c + m)``, and single words have add-one probabilities.

The automaton grows with the corpus, so no machine ever holds it whole.  Texts are dealt into chunks;
each chunk asks for the counts of just its own n-grams, sent as sorted arrays of hashes, and builds
from the answers the part of the automaton that its texts can visit, for some of its texts at a time.  A
chunk sends no empty requests, so there are never more of them than n-grams, and they grow with the corpus
and no faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import schema_with, ship_code
from millrace.llm.words import mix, slices, word_hashes

ORDER = 2
STRENGTH = 100.0
CHUNK_CHARACTERS = 12_000_000
_START, _END = np.uint64(0x5A17), np.uint64(0xE0D)
#: Long texts are read in pieces of so many tokens, all pieces side by side.
_PIECE = 512
#: Tokens for which one automaton is built and held, or a single longer text.
_PART_TOKENS = 400_000


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, the highest of all first, which compresses well in a shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of start sign, words and end sign of every text, one text after the other, and their number."""
    parts = [word_hashes(texts[part]) for part in slices(texts)]
    words = np.concatenate([own for own, _ in parts]) if parts else np.zeros(0, np.uint64)
    lengths = np.concatenate([own for _, own in parts]) if parts else np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    tokens = np.insert(words, np.concatenate([ends - lengths, ends]), np.repeat([_START, _END], len(lengths)))
    # np.insert puts values for the same place in the order given: an empty text's start before its
    # end, but the start of a text before the end of the one before it; the signs are set anew.
    edges = np.cumsum(lengths + 2)
    tokens[edges - 1] = _END
    tokens[edges - lengths - 2] = _START
    return tokens, lengths + 2


def _histories(tokens: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n-gram length: the places where such an n-gram ends, and its hashes there.

    N-grams don't cross texts.  The start sign counts as a word of its own only in length 1.
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, used = tokens, np.arange(len(tokens))
    yield 1, used, grams
    for length in range(2, order + 1):
        grams = mix(np.concatenate([np.zeros(1, np.uint64), grams[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)
        used = np.flatnonzero(place >= length - 1)
        yield length, used, grams[used]


def _shards(length: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """Where the sorted hashes of each shard begin, and the end."""
    width = ((1 << 64) - 1) // shards
    return np.concatenate([np.searchsorted(keys, np.arange(shards, dtype=np.uint64) * np.uint64(width)), [len(keys)]])


@dataclass
class Automaton:
    """States, numbered from the empty history 0, with arcs sorted by ``state * words + word``."""

    words: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Read one word from each state: moves ``states`` on and returns the weights of the arcs taken."""
        weights = np.zeros(len(states))
        waiting = np.arange(len(states))
        while len(waiting):
            wanted = states[waiting] * self.words + words[waiting]
            arcs = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arcs] == wanted
            moved, arcs = waiting[found], arcs[found]
            weights[moved] += self.arc_weights[arcs]
            states[moved] = self.arc_targets[arcs]
            waiting = waiting[~found]
            weights[waiting] += self.failure_weights[states[waiting]]
            states[waiting] = self.failure_targets[states[waiting]]
        return weights


def build_automaton(grams: list[tuple[np.ndarray, np.ndarray, np.ndarray]], chance: np.ndarray, strength: float) -> tuple[Automaton, np.ndarray]:
    """The automaton over the n-grams of some texts, and the state of the last word alone at every place.

    ``grams`` holds for each length, from 1 on: the number of the n-gram that ends at each place (-1:
    none), a place of every n-gram, and how often the learnt texts hold it.  ``chance`` is the
    probability of each single word.  N-grams that were never learnt get no state and no arc, but the
    empty history has an arc for every word.
    """
    words, order = grams[0][0], len(grams)
    states = np.zeros(len(words), np.int64)
    failure_weights, failure_targets = [np.zeros(1)], [np.zeros(1, np.int64)]
    reached, size = [states], 1
    for numbers, places, counts in grams[: max(1, order - 1)]:
        learnt = np.flatnonzero(counts > 0)
        own = np.zeros(len(counts) + 1, np.int64)
        own[learnt] = size + np.arange(len(learnt))
        failure_weights.append(np.log10(strength / (counts[learnt] + strength)))
        failure_targets.append(reached[-1][places[learnt]])
        # Where the longer history is unknown, the state is that of the longest known one.
        reached.append(np.where(own[numbers] > 0, own[numbers], reached[-1]))
        size += len(learnt)
    arcs, weights, targets = [], [], []
    for length, (numbers, places, counts) in enumerate(grams, 1):
        learnt = np.arange(len(counts)) if length == 1 else np.flatnonzero(counts > 0)
        ends = places[learnt]
        if length > 1:
            shorter, _, seen = grams[length - 2]
            smoothed = np.zeros(len(counts))
            smoothed[learnt] = (counts[learnt] + strength * chance[shorter[ends]]) / (seen[shorter[ends - 1]] + strength)
            chance = smoothed
        arcs.append((reached[length - 1][ends - 1] if length > 1 else 0) * len(grams[0][1]) + words[ends])
        weights.append(np.log10(chance[learnt]))
        targets.append(reached[min(length, max(1, order - 1))][ends] if order > 1 else np.zeros(len(ends), np.int64))
    keys = np.concatenate(arcs)
    ranks = np.argsort(keys)
    made = Automaton(
        len(grams[0][1]), keys[ranks], np.concatenate(weights)[ranks], np.concatenate(targets)[ranks],
        np.concatenate(failure_weights), np.concatenate(failure_targets),
    )
    return made, reached[1]


def read_texts(automaton: Automaton, words: np.ndarray, lengths: np.ndarray, first_states: np.ndarray, order: int, piece: int = _PIECE) -> np.ndarray:
    """The log10 probability of every token, from one pass through each text from left to right.

    The first token of a text is its start sign and gets 0; ``first_states`` are the states behind it.
    A state depends on the last ``order - 1`` tokens only, so a piece within a text reads those first.
    """
    piece = max(piece, order)
    pieces = -(-(lengths - 1) // piece)
    text = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = np.cumsum(lengths)
    begins = (ends - lengths)[text] + 1 + number * piece
    stops = np.minimum(begins + piece, ends[text])
    enters = np.where(number > 0, begins - (order - 1), begins)
    ranks = np.argsort(enters - stops, kind="stable")
    begins, stops, enters = begins[ranks], stops[ranks], enters[ranks]
    states = np.where(number > 0, 0, first_states[text])[ranks]
    steps = stops - enters
    weights = np.zeros(len(words))
    for step in range(int(steps[0]) if len(steps) else 0):
        active = int(np.searchsorted(-steps, -step))
        places = enters[:active] + step
        gained = automaton.read(states[:active], words[places])
        own = places >= begins[:active]
        weights[places[own]] = gained[own]
    return weights


def score_tokens(
    tokens: np.ndarray, lengths: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]], learnt_tokens: int, vocabulary: int,
    order: int, strength: float, part_tokens: int = _PART_TOKENS,
) -> list[np.ndarray]:
    """For every text: its known tokens, its score by single words, and its score under the automaton.

    ``counts`` holds for each length the sorted hashes of all n-grams of the texts, and how often each was learnt.
    """
    ends = np.cumsum(lengths)
    cuts = np.flatnonzero(np.diff((ends - lengths) // part_tokens)) + 1
    sums = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    for own in np.split(lengths, cuts):
        if not len(own):
            continue
        part, tokens = tokens[: own.sum()], tokens[own.sum() :]
        grams = []
        for (_, used, hashes), (keys, totals) in zip(_histories(part, own, order), counts):
            distinct, places, found = np.unique(hashes, return_index=True, return_inverse=True)
            numbers = np.full(len(part), -1)
            numbers[used] = found
            grams.append((numbers, used[places], totals[np.searchsorted(keys, distinct)]))
        words, _, uses = grams[0]
        chance = (uses + 1) / (learnt_tokens + vocabulary + 1)
        starts = np.cumsum(own) - own
        automaton, states = build_automaton(grams, chance, strength)
        total = read_texts(automaton, words, own, states[starts] if order > 1 else np.zeros(len(starts), np.int64), order)
        known, by_word = uses[words] > 0, np.log10(chance)[words]
        known[starts] = by_word[starts] = 0
        sums.append(tuple(np.add.reduceat(values, starts, dtype=kind) for values, kind in ((known, np.int64), (by_word, float), (total, float))))
    return [np.concatenate(column) for column in zip(*sums)]


def _learnt_words(texts: DataFrame, text: str) -> tuple[int, int]:
    """How many tokens the texts have, end signs included, and how many different ones."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words, uses = np.unique(_tokens(rows[text].tolist())[0], return_counts=True)
            kept = words != _START
            yield pd.DataFrame({"word": words[kept].view(np.int64), "uses": uses[kept]})

    words = texts.select(text).mapInPandas(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    tokens, vocabulary = words.agg(F.sum("uses"), F.count("*")).first()
    return tokens or 0, vocabulary


def score_texts(
    texts: DataFrame, key: str | Column, learn: Column, *, text: str = "text", order: int = ORDER,
    strength: float = STRENGTH, chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score the text of every row.

    Words are runs of anything but white space, in which A-Z count as a-z.  Every text is followed
    by an end sign, which counts as a token; a null text is an empty one.  Added are
    ``token_count``, ``known_count`` (tokens that the learnt texts hold), ``learnt_tokens`` (tokens
    of all learnt texts), ``word_score`` (log10 probability by add-one word frequencies alone) and
    ``score`` (log10 probability under the automaton).  Columns of these names are replaced.

    ``key`` spreads the rows over chunks and should tell most rows apart.  Counts cover all rows and
    are exact up to collisions of 64-bit hashes.
    """
    added = "token_count long, known_count long, learnt_tokens long, word_score double, score double"
    kept = texts.drop("token_count", "known_count", "learnt_tokens", "word_score", "score")
    ship_code(texts.sparkSession)
    characters = texts.agg(F.sum(F.length(text))).first()[0] or 0
    chunks = max(1, math.ceil(characters / chunk_characters))
    shards = chunks * order
    learnt_tokens, vocabulary = _learnt_words(kept.where(learn), text)
    dealt = kept.withColumns({"__learn": F.coalesce(learn, F.lit(False)), "__chunk": F.pmod(F.xxhash64(key, F.col(text)), F.lit(chunks))})

    def ask(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = _tokens(rows[text].tolist())
        learnt = np.repeat(rows["__learn"].to_numpy(bool), lengths)
        asked = []
        for length, used, grams in _histories(tokens, lengths, order):
            ranks = np.argsort(grams)
            grams = grams[ranks]
            first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
            counts = np.add.reduceat(learnt[used[ranks]].astype(np.uint32), first, dtype=np.uint32) if len(first) else np.zeros(0, np.uint32)
            keys = grams[first]
            cuts = _shards(length, keys, shards)
            for shard in range(shards):
                own = slice(cuts[shard], cuts[shard + 1])
                if own.start < own.stop:
                    asked.append((group[0], length, shard, _pack(keys[own]), _pack(counts[own])))
        return pd.DataFrame(asked, columns=["chunk", "length", "shard", "grams", "counts"])

    def answer(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack(packed, np.uint64) for packed in rows["grams"]]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(packed, np.uint32) for packed in rows["counts"]])
        totals = np.bincount(places, counts, len(distinct)).astype(np.uint64)
        parts = np.split(totals[places], np.cumsum([len(own) for own in keys])[:-1])
        return rows[["chunk", "length", "shard"]].assign(totals=[_pack(part) for part in parts])

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = _tokens(rows[text].tolist())
        answers = answers.sort_values(["length", "shard"])
        counts = []
        for length, _, hashes in _histories(tokens, lengths, order):
            packed = answers["totals"][answers["length"] == length]
            counts.append((np.unique(hashes), np.concatenate([np.zeros(0), *(_unpack(part, np.uint64) for part in packed)])))
        sums = score_tokens(tokens, lengths, counts, learnt_tokens, vocabulary, order, strength)
        return rows.drop(columns=["__learn", "__chunk"]).assign(token_count=lengths - 1, known_count=sums[0], learnt_tokens=learnt_tokens, word_score=sums[1], score=sums[2])

    asked = dealt.groupBy("__chunk").applyInPandas(ask, "chunk long, length int, shard long, grams binary, counts binary")
    answers = asked.groupBy("length", "shard").applyInPandas(answer, "chunk long, length int, shard long, totals binary")
    return dealt.groupBy("__chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, schema_with(kept, added))
