"""Language identification in two steps: the family of a text, then the language within the family.

Both steps use linear support vector machines, one for each pair of candidates, on the relative
frequencies of hashed letter trigrams.  Closely related languages are so told apart by machines that
never had to separate them from distant ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import let_go, schema_with, ship_code
from millrace.llm.words import slices

#: Language codes by family; a language that isn't listed is a family of its own.
FAMILIES: Mapping[str, str] = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
UNDETERMINED = "und"
#: Labelled texts that the machines are fitted on, over all languages together.
SAMPLE_ROWS = 2000
_BUCKETS = 4096
_SNIPPET_WORDS = 12
#: Characters of text whose trigrams are hashed at a time.
_PART_CHARACTERS = 1 << 18


def trigram_frequencies(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: square roots of the shares of its letter trigrams, by hash bucket."""
    rows = np.zeros((len(texts), _BUCKETS), np.float32)
    letters = np.arange(256) >= 128
    letters[97:123] = True
    for part in slices(texts, _PART_CHARACTERS):
        coded = [f" {(text or '').lower()} ".encode("utf-8", "replace") for text in texts[part]]
        raw = np.frombuffer(b"".join(coded), np.uint8)
        raw = np.where(letters[raw], raw, 32).astype(np.uint32)
        grams = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        used = (raw[1:-1] != 32) | ((raw[:-2] != 32) & (raw[2:] != 32))
        ends = np.cumsum([len(text) for text in coded])
        for row, start, end in zip(range(part.start, part.stop), [0, *ends], ends):
            counts = np.bincount(grams[start : end - 2][used[start : end - 2]], minlength=_BUCKETS)
            rows[row] = np.sqrt(counts / max(1, counts.sum()))
    return rows


def _fit_machine(rows: np.ndarray, places: np.ndarray, signs: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), by dual coordinate descent.

    It learns from the rows at ``places``; the last weight is the constant.
    """
    weights, duals = np.zeros(rows.shape[1], np.float32), np.zeros(len(places))
    constant = 0.0
    scale = np.array([rows[place] @ rows[place] for place in places]) + 1 + 0.5 / cost
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(places)):
            row = rows[places[i]]
            gradient = signs[i] * (row @ weights + constant) - 1 + duals[i] * 0.5 / cost
            dual = max(0.0, duals[i] - gradient / scale[i])
            if dual != duals[i]:
                change = (dual - duals[i]) * signs[i]
                weights += np.float32(change) * row
                constant += change
                duals[i] = dual
    return np.append(weights, np.float32(constant))


@dataclass
class PairwiseChoice:
    """Chooses among labels by the sum of the margins of one machine per pair of labels."""

    labels: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, places: np.ndarray, labels: np.ndarray) -> PairwiseChoice:
        """Learn from the rows at ``places``, which have these labels."""
        names = sorted(set(labels.tolist()))
        machines = []
        for first, second in combinations(names, 2):
            own = (labels == first) | (labels == second)
            machines.append(_fit_machine(rows, places[own], np.where(labels[own] == first, 1.0, -1.0)))
        return cls(names, np.array(machines, np.float32).reshape(len(machines), rows.shape[1] + 1))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the chosen label and a confidence between 0 and 1."""
        votes = np.zeros((len(rows), len(self.labels)))
        margins = rows @ self.machines[:, :-1].T + self.machines[:, -1]
        for margin, (first, second) in zip(margins.T, combinations(range(len(self.labels)), 2)):
            share = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
            votes[:, first] += share
            votes[:, second] += 1 - share
        best = votes.argmax(1)
        return np.array(self.labels, object)[best], votes.max(1) / max(1, len(self.labels) - 1) if len(self.labels) > 1 else np.ones(len(rows))


@dataclass
class LanguageModel:
    """The family choice, and for each family the choice among its languages."""

    families: PairwiseChoice
    languages: dict[str, PairwiseChoice]

    @classmethod
    def fit(cls, rows: np.ndarray, languages: np.ndarray, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
        family_of = {language: family for family, members in families.items() for language in members.split()}
        kinds = np.array([family_of.get(language, language) for language in languages], object)
        every = np.arange(len(rows))
        return cls(PairwiseChoice.fit(rows, every, kinds), {kind: PairwiseChoice.fit(rows, every[kinds == kind], languages[kinds == kind]) for kind in set(kinds.tolist())})

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of trigram frequencies the language and a confidence between 0 and 1."""
        kinds, sure = self.families.choose(rows)
        languages = np.empty(len(rows), object)
        for kind, choice in self.languages.items():
            own = kinds == kind
            if own.any():
                languages[own], inner = choice.choose(rows[own])
                sure[own] *= inner
        return languages, sure


def fit_languages(labelled: DataFrame, key: str | Column, *, text: str = "text", language: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on about ``sample_rows`` texts with a known language, spread evenly over languages.

    ``key`` decides by its hash which rows are drawn, so the same rows are drawn each time.  Each
    drawn text counts twice: whole, and as a passage of a few words from its middle, so that short
    texts are recognised too.  None is returned if no row has both a text and a language.
    """
    ship_code(labelled.sparkSession)
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(F.lit(11), key).alias("draw")).where("text IS NOT NULL AND language IS NOT NULL")
    counts = {row["language"]: row["count"] for row in known.groupBy("language").count().collect()}
    if not counts:
        return None
    share = {name: min(1.0, sample_rows / len(counts) / count) for name, count in counts.items()}
    steps = 1_000_000
    limit = F.coalesce(*(F.when(F.col("language") == name, int(part * steps)) for name, part in share.items()))
    drawn = known.where(F.pmod("draw", F.lit(steps)) < limit).select("text", "language")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            words = [value.split() for value in batch["text"]]
            middles = [" ".join(own[len(own) // 2 :][:_SNIPPET_WORDS]) for own in words]
            rows = trigram_frequencies([*batch["text"], *middles]).astype(np.float16)
            yield pd.DataFrame({"language": [*batch["language"]] * 2, "frequencies": [row.tobytes() for row in rows]})

    sample = drawn.mapInPandas(featurise, "language string, frequencies binary").orderBy("language", "frequencies").toArrow()
    rows = np.empty((len(sample), _BUCKETS), np.float32)
    for place, row in enumerate(sample["frequencies"]):
        rows[place] = np.frombuffer(row.as_buffer(), np.float16)
    languages = np.array(sample["language"].to_pylist(), object)
    del sample
    filled = rows.any(1)
    if not filled.all():
        rows, languages = rows[filled], languages[filled]
    return LanguageModel.fit(rows, languages) if len(rows) else None


def identify_languages(texts: DataFrame, model: LanguageModel | None, *, text: str = "text") -> DataFrame:
    """Add ``predicted_language`` and ``confidence`` (0 to 1) to every row.

    A text that is null, empty or without any letter is undetermined (``und``) with confidence 0, as
    is every text if there is no model.  Columns of these two names are replaced, others stay.
    """
    ship_code(texts.sparkSession)
    kept = texts.drop("predicted_language", "confidence")
    shared = texts.sparkSession.sparkContext.broadcast(model)
    lettered = kept.withColumn("confidence", F.col(text).rlike(r"\p{L}").cast("double"))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            languages = np.full(len(batch), UNDETERMINED, object)
            sure = np.zeros(len(batch))
            usable = np.flatnonzero(batch["confidence"].to_numpy() > 0) if shared.value else []
            for start in range(0, len(usable), 256):
                own = usable[start : start + 256]
                languages[own], sure[own] = shared.value.predict(trigram_frequencies(batch[text].iloc[own].tolist()))
            yield batch.assign(confidence=sure, predicted_language=languages)

    return lettered.mapInPandas(identify, schema_with(lettered, "predicted_language string"))
