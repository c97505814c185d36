"""Source mixes, hard negatives and ranked search on made-up rows, against plain versions of them."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import hard_negatives, jobs, ranked_search
from millrace.llm.hard_negatives import mine_hard_negatives
from millrace.llm.ranked_search import search_documents, term_weight
from millrace.llm.source_mix import emit_copies, plan_mix
from tests.compare import assert_same_rows


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Each source's target, by sharing out the excess again and again."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[place % len(weights)] for place, name in enumerate(order)}
    target, full = {}, set()
    while True:
        free = [name for name in order if name not in full]
        rest = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        target |= {name: rest * weight[name] / sum(weight[own] for own in free) for name in free}
        above = {name for name in free if target[name] > most * sizes[name]}
        if not above:
            return target
        full |= above
        target |= {name: most * sizes[name] for name in above}


def test_sources_come_near_their_targets(spark):
    draw = random.Random(3)
    rows = [(key, draw.choice(["a"] * 30 + ["Z", "é", "b", "c", "", None]), draw.choice([None, 0, 1, 50, 90, 400]), 7) for key in range(3000)]
    documents = spark.createDataFrame([*rows, (None, "a", 5, 7), (2, "a", 5, 7), (2, "a", 5, 7)], "doc_id long, source string, size long, copies long")
    planned = plan_mix(documents, "size")
    sizes = Counter()
    for row in documents.collect():
        sizes[row["source"]] += row["size"] or 0
    expected = _targets(sizes)
    taken = Counter()
    found = planned.collect()
    for row in found:
        taken[row["source"]] += row["copies"] * (row["size"] or 0)
        assert row["source_size"] == sizes[row["source"]] and row["target"] == pytest.approx(expected[row["source"]])
        assert 0 <= row["copies"] <= 2
    assert len(found) == 3003 and all(abs(taken[name] - expected[name]) <= max(400, 0.02 * expected[name]) for name in sizes)
    assert Counter(found) == Counter(plan_mix(documents.repartition(5), "size").collect())
    emitted = emit_copies(planned)
    assert "copies" not in emitted.columns and emitted.count() == sum(row["copies"] for row in found)


def test_mixes_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert plan_mix(empty, "size").collect() == []
    (row,) = plan_mix(spark.createDataFrame([(1, None, None)], empty.schema), "size").collect()
    assert (row["source_size"], row["target"], row["copies"]) == (0, 0.0, 0)


def _hard_negatives(rows, asks, positives=5, negatives=10):
    """All hard negatives by comparing all pairs."""
    sound = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector is not None and all(part is not None and abs(part) < float("inf") for part in vector):
            parts = [int(256 * part // 1) for part in vector]
            sound[key] = min(sound.get(key, (label, parts)), (label, parts))

    def score(left, right):
        return sum(a * b for a, b in zip(sound[left][1], sound[right][1]))

    found = set()
    for anchor in filter(asks, sound):
        ranked = sorted((other for other in sound if other != anchor), key=lambda other: (-score(anchor, other), other))
        for positive in [other for other in ranked if sound[other][0] == sound[anchor][0]][:positives]:
            top = score(anchor, positive)
            hard = [other for other in ranked if sound[other][0] != sound[anchor][0] and 30 * top <= 100 * score(anchor, other) <= 90 * top]
            found |= {(anchor, positive, place, other, top, score(anchor, other)) for place, other in enumerate(hard[:negatives], 1)}
    return found


def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    # Made-up vectors: coarse ones, so that scores tie, with copies of one vector and broken rows.
    rows = [(key, [draw.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(draw.choice([6, 6, 6, 4]))], draw.randrange(3)) for key in range(400)]
    rows += [(key, [0.3] * 6, key % 3) for key in range(400, 500)] + [(600, [0.0] * 6, 1), (601, [], 1), (602, [0.1] * 6, 99)]
    rows += [(700, None, 1), (710, [None, 0.1], 1), (720, [float("nan")] * 6, 1), (730, [float("inf")] * 6, 1), (740, [0.1] * 6, None), (None, [0.3] * 6, 1), (20, [0.3] * 6, 2), (20, [0.3] * 6, 2)]
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, label int, anchor string").repartition(4)
    expected = _hard_negatives(rows, lambda key: key % 20 == 0)
    for stripe, block in ((8192, 8192), (60, 11)):
        monkeypatch.setattr(hard_negatives, "_STRIPE_ROWS", stripe)
        monkeypatch.setattr(hard_negatives, "_BLOCK_ANCHORS", block)
        assert {tuple(row) for row in mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()} == expected
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def _ranking(documents, queries, size=10):
    """The best documents for each query, by scoring all of them."""
    def terms(text):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))

    held = [(key, terms(text)) for key, text in documents if terms(text)]
    words, holders = sum(own.total() for _, own in held), Counter(term for _, own in held for term in own)
    found = []
    for name, text in set(queries):
        scored = []
        for key, own in held:
            burden = 25 + 75 * own.total() * len(held) // words
            score = sum(uses * term_weight(len(held), holders[term]) * (10**9 * own[term] // (1000 * own[term] + 8 * burden)) for term, uses in terms(text).items())
            if score and key is not None:
                scored.append((-score, key))
        found += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:size], 1)]
    return Counter(found)


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(6)
    # Made-up texts of few words, so that scores tie, with odd rows, copies and one very long text.
    texts = [" ".join(draw.choice(["the", "The", "sea", "été", "x1", "salt,", "rare%d" % draw.randrange(90)]) for _ in range(draw.choice([1, 4, 30]))) for _ in range(500)]
    documents = [*enumerate(texts), (900, None), (901, ""), (902, " ,.\n"), (None, "sea salt"), *[(key, "sea salt the") for key in range(1000, 1100)], (1050, "sea salt the"), (2000, "sea rare1 " * 20_000)]
    queries = [(1, "The sea, the SALT"), (2, "rare1 rare2 été"), (3, "unheard of"), (4, None), (5, ""), (6, "x1"), (6, "x1"), (6, "rare3"), (None, "sea")]
    rows = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, score long").repartition(4)
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = _ranking(documents, [row for row in queries if row[1]])
    for characters, cells in ((200_000, 8_000_000), (20, 64)):
        monkeypatch.setattr(ranked_search, "BLOCK_CHARACTERS", characters)
        monkeypatch.setattr(ranked_search, "_CELLS", cells)
        assert Counter(map(tuple, search_documents(rows, items).collect())) == expected
    assert search_documents(rows.limit(0), items).collect() == search_documents(rows, items.limit(0)).collect() == []


def test_best_documents_equal_their_sql(spark, sf001):
    assert assert_same_rows(jobs.best_documents(spark, sf001), sf001, jobs.BEST_DOCUMENTS_SQL) == 400


def test_word_counts_of_a_mix(spark, sf001):
    found = {row["doc_id"]: row for row in jobs.mixed_documents(spark, sf001).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        assert found[row["doc_id"]]["size"] == len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        assert found[row["doc_id"]]["taken"] % max(1, found[row["doc_id"]]["size"]) == 0
