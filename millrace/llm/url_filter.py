"""Allowing or blocking URLs: explicit rules first, and a classifier of their words for all others.

Host names run words together.  A Viterbi search splits them into the likeliest sequence of known
words, and a multinomial naive Bayes model then weighs the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tasks import schema_with, ship_code

#: Words that speak for blocking before any URL has been seen.
UNWANTED_WORDS = "adult bet bonus casino cheap escort free loan nude pills poker porn sex spam viagra xxx".split()
#: Words and tokens rarer than this share of all occurrences are treated as unseen, which bounds a
#: model to a million entries whatever it is fitted on.
LEAST_SHARE = 1e-6
_LONGEST_WORD = 24
#: What is left open runs to the end of the page.
_UNSEEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|</?[a-z!?][^>]*+(?:>|\z)|&#?[a-z0-9]{1,31};"
_WORD = re.compile(r"[^\W\d_]+|\d+")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda letters: letters[0].lower(), host), path


class RuleBook:
    """Finds the longest rule that fits a URL; among equal rules blocking wins."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[Rule]] = defaultdict(list)
        for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.verdict == "block"), reverse=True):
            self.by_host[rule.host].append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        best = None
        while host:
            fits = next((rule for rule in self.by_host.get(host, ()) if path.startswith(rule.path)), None)
            if fits and (best is None or len(fits.name) > len(best.name)):
                best = fits
            host = host.partition(".")[2]
        return best


class WordSplitter:
    """Splits run-together names into the likeliest words under unigram frequencies."""

    def __init__(self, counts: Mapping[str, int]):
        self.total = sum(counts.values()) + 1
        self.chances = {word: math.log(count / self.total) for word, count in counts.items() if count > 0}
        self.longest = min(_LONGEST_WORD, max(map(len, counts), default=1))
        self.known: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        """Unknown stretches cost more the longer they are, so they stay whole but known words win."""
        if name in self.known:
            return self.known[name]
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - self.longest), end):
                chance = self.chances.get(name[start:end])
                unknown = -math.log(self.total) - 2.5 * (end - start)
                options.append((best[start] + (unknown if chance is None else chance), start))
            score, start = max(options)
            best.append(score)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        if len(self.known) < 100_000:
            self.known[name] = words[::-1]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host, and those of the path marked as such; every number is the same token."""
        own = [word for part in _WORD.findall(host) for word in (["#"] if part.isdigit() else self.split(part))]
        return own + ["/" + ("#" if part.isdigit() else part) for part in _WORD.findall(path.lower())]


@dataclass
class UrlModel:
    """A multinomial naive Bayes model over URL tokens, with add-one smoothing."""

    splitter: WordSplitter
    counts: dict[str, Counter] = field(default_factory=lambda: {"allow": Counter(), "block": Counter()})
    urls: Counter = field(default_factory=Counter)

    def __post_init__(self) -> None:
        totals = {verdict: own.total() for verdict, own in self.counts.items()}
        words = len(self.counts["allow"] | self.counts["block"]) + 1
        self.unseen = math.log((totals["allow"] + words) / (totals["block"] + words))
        self.prior = math.log((self.urls["block"] + 1) / (self.urls["allow"] + 2))
        self.weights = {word: math.log((self.counts["block"][word] + 1) / (self.counts["allow"][word] + 1)) for word in self.counts["allow"] | self.counts["block"]}

    def score(self, host: str, path: str) -> float:
        """Log odds of blocking."""
        tokens = self.splitter.tokens(host, path)
        return self.prior + sum(self.weights.get(token, 0.0) + self.unseen for token in tokens)


def _frequent(tokens: DataFrame, *keys: str) -> list:
    """Sums of ``uses`` by token for those that reach ``LEAST_SHARE`` of all uses."""
    total = tokens.agg(F.sum("uses")).first()[0] or 0
    return tokens.groupBy(*keys).agg(F.sum("uses").alias("uses")).where(F.col("uses") >= LEAST_SHARE * total).collect()


def visible_text(html: Column) -> Column:
    """The text of a page, title included, without scripts, styles, comments, tags and character references."""
    return F.regexp_replace(html, _UNSEEN, " ")


def fit_splitter(texts: DataFrame, *, text: str = "text") -> WordSplitter:
    """Learn word frequencies from all texts; unwanted words are known whether or not they occur."""
    words = texts.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, _LONGEST_WORD))
    found = _frequent(words.groupBy("word").agg(F.count("*").alias("uses")), "word")
    return WordSplitter(dict.fromkeys(UNWANTED_WORDS, 1) | {row["word"]: row["uses"] for row in found})


def fit_url_model(urls: DataFrame, rules: Sequence[Rule], splitter: WordSplitter, *, url: str = "url") -> UrlModel:
    """Learn which words go with allowed and blocked URLs from all those that a rule decides.

    Words that the deciding rule itself names are left out: the rule explains them, not the site.
    """
    ship_code(urls.sparkSession)
    book = RuleBook(rules)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for value in batch["url"]:
                rule = book.find(*split_url(value))
                if rule:
                    found[rule.verdict, ""] += 1
                    named = {*splitter.tokens(rule.host, rule.path)}
                    found.update((rule.verdict, token) for token in splitter.tokens(*split_url(value)) if token not in named)
            yield pd.DataFrame([(*key, uses) for key, uses in found.items()], columns=["verdict", "token", "uses"])

    tokens = urls.select(F.col(url).alias("url")).mapInPandas(count, "verdict string, token string, uses long")
    model = UrlModel(splitter)
    for row in _frequent(tokens, "verdict", "token"):
        if row["token"]:
            model.counts[row["verdict"]][row["token"]] = row["uses"]
        else:
            model.urls[row["verdict"]] = row["uses"]
    # The words known to be unwanted weigh as much together as all that was seen.
    share = max(1, model.counts["block"].total() // len(UNWANTED_WORDS))
    model.counts["block"].update(dict.fromkeys(UNWANTED_WORDS, share))
    return UrlModel(splitter, model.counts, model.urls)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, *, url: str = "url") -> DataFrame:
    """Add host, path, rule (null if none fits), verdict (allow or block) and block_score to every row.

    A null URL, or one without ``://``, has an empty host and path; the model judges it by its prior
    alone.  Columns of these names are replaced; rows and other columns stay.
    """
    ship_code(urls.sparkSession)
    kept = urls.drop("host", "path", "rule", "verdict", "block_score")
    shared = urls.sparkSession.sparkContext.broadcast((RuleBook(rules), model))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, own = shared.value
        for batch in batches:
            parts = [split_url(value) for value in batch[url]]
            found = [book.find(*part) for part in parts]
            scores = [own.score(*part) for part in parts]
            yield batch.assign(
                host=[host for host, _ in parts], path=[path for _, path in parts], rule=[rule and rule.name for rule in found],
                verdict=[rule.verdict if rule else "block" if score > 0 else "allow" for rule, score in zip(found, scores)], block_score=scores,
            )

    return kept.mapInPandas(judge, schema_with(kept, "host string, path string, rule string, verdict string, block_score double"))
