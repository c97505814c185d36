"""The text operators on small made-up rows, against plain versions of what they compute."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import tasks
from millrace.llm.bpe import BytePairCoder, encode_texts
from millrace.llm.contamination import find_passages
from millrace.llm.fingerprints import add_fingerprint, band_lexicon, likeness
from millrace.llm.jaccard_join import join_similar
from millrace.llm.jobs import archived_pages, page_verdicts, tokenizer_file
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.language_model import score_texts, score_tokens
from millrace.llm.personal_data import disguised_spans, find_personal_data
from millrace.llm.url_filter import Rule, RuleBook, WordSplitter, split_url, visible_text
from millrace.llm.warc import ArchiveError, chunked, read_pages, split_records, unchunked, write_archives
from millrace.llm.words import mix

_SENTENCE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
#: Made-up texts: odd, empty, repeated and long ones.
_TEXTS = [None, "", " \n\t", "A.", "héllo WORLD", "x" * 5000, _SENTENCE, _SENTENCE, _SENTENCE.upper(), _SENTENCE + " end", "<|endoftext|> it's 42", _SENTENCE + "\n\n" + "other words " * 30]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(number, text, "en", 7) for number, text in enumerate(_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long").repartition(3)


def _by_id(rows):
    return {row["doc_id"]: row for row in rows.collect()}


def test_encoding_equals_the_tokenizers_library(texts):
    plain = Tokenizer.from_file(tokenizer_file())
    for number, row in _by_id(encode_texts(texts, tokenizer_file())).items():
        ids = plain.encode(_TEXTS[number] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_passages_are_found_where_they_are(spark, texts):
    items = spark.createDataFrame([(1, "Three, FOUR five six seven eight nine ten eleven twelve thirteen!"), (2, "héllo world"), (3, None), (4, "")], "item_id long, text string")
    for size in (1, 1_000_000):
        found = _by_id(find_passages(texts, items, block_characters=size))
        assert (found[6]["word_count"], found[6]["hit_count"], found[6]["hit_items"]) == (20, 11, ["1"])
        (span,) = found[6]["hit_spans"]
        assert _SENTENCE[span["start"] : span["end"]] == "three four five six seven eight nine ten eleven twelve thirteen"
        assert found[4]["hit_items"] == ["2"] and found[0]["word_count"] == 0 == found[3]["hit_count"]


def test_scores_equal_counting_by_hand(texts):
    scored = _by_id(score_texts(texts, "doc_id", F.col("doc_id") < 9, chunk_characters=300))
    tokens = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")) + [None] for text in _TEXTS]
    counts = Counter(token for own in tokens[:9] for token in own)
    total, words = counts.total(), len(counts)
    pairs = Counter(pair for own in tokens[:9] for pair in zip([0, *own], own))
    states = Counter(state for own in tokens[:9] for state in [0, *own[:-1]])
    for number, own in enumerate(tokens):
        row = scored[number]
        chances = [(counts[token] + 1) / (total + words + 1) for token in own]
        better = [(pairs[pair] + 100 * chance) / (states[pair[0]] + 100) for pair, chance in zip(zip([0, *own], own), chances)]
        assert (row["token_count"], row["learnt_tokens"], row["known_count"]) == (len(own), total, sum(counts[token] > 0 for token in own))
        assert row["word_score"] == pytest.approx(sum(map(math.log10, chances))) and row["score"] == pytest.approx(sum(map(math.log10, better)))


@pytest.mark.parametrize("order", [1, 3])
def test_longer_and_shorter_histories_score_as_counting_by_hand(spark, order):
    """The last text is read in several pieces, which must not change its score."""
    rows = [(number, " ".join("abcdefg"[number * place * place % 7] for place in range(size))) for number, size in enumerate((0, 1, 2, 9, 40, 1500))]
    scored = _by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", F.col("doc_id") != 3, order=order, strength=2.0))
    tokens = [["<", *text.split(), ">"] for _, text in rows]
    learnt = [own for number, own in enumerate(tokens) if number != 3]
    counts = Counter(tuple(own[end - size:end]) for own in learnt for size in range(1, order + 1) for end in range(size, len(own) + 1))
    words = {gram: uses for gram, uses in counts.items() if len(gram) == 1 and gram != ("<",)}

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (sum(words.values()) + len(words) + 1)
        return (counts[gram] + 2 * chance(gram[1:])) / (counts[gram[:-1]] + 2)

    for number, own in enumerate(tokens):
        by_hand = sum(math.log10(chance(tuple(own[max(0, end - order):end]))) for end in range(2, len(own) + 1))
        assert scored[number]["score"] == pytest.approx(by_hand)


def test_scoring_many_texts_takes_little_memory():
    """The automaton is built for some texts at a time, which changes no score."""
    lengths = np.full(3000, 100)
    tokens = mix(np.random.default_rng(3).integers(0, 50_000, lengths.sum()).astype(np.uint64))
    grams = [np.unique(tokens), np.unique(mix(np.append(np.uint64(0), tokens[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens))]
    counts = [(keys, 1 + np.arange(len(keys)) % 3) for keys in grams]
    whole = score_tokens(tokens, lengths, counts, 1000, 50_000, 2, 100.0, part_tokens=1_000_000)
    tracemalloc.start()
    parts = score_tokens(tokens, lengths, counts, 1000, 50_000, 2, 100.0, part_tokens=20_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(own, other) for own, other in zip(parts, whole)) and len(parts[0]) == len(lengths)
    assert peak < 4 * tokens.nbytes


def test_near_copies_form_groups(texts):
    found = {number: (row["shingle_count"], row["component"]) for number, row in _by_id(join_similar(texts)).items()}
    assert found[0] == (0, 0) and found[2] == (0, 2) and found[3] == (1, 3)
    assert [found[number] for number in (6, 7, 8, 9)] == [(16, 6), (16, 6), (16, 6), (17, 6)]
    assert found[11][1] == 11


def test_fingerprints_follow_the_text(texts):
    found = _by_id(add_fingerprint(texts, band_lexicon(texts, commonest=0.9)).withColumn("same", likeness(F.col("fingerprint"), F.col("fingerprint"))))
    assert found[6]["fingerprint"] == found[7]["fingerprint"] == found[8]["fingerprint"] and not any(found[0]["fingerprint"])
    assert {row["same"] for row in found.values()} == {1.0}


def test_languages_of_unseen_texts(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").where("text IS NOT NULL AND n_chars > 200")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = identify_languages(documents.where(unseen), fit_languages(documents.where(~unseen), "doc_id"))
    assert found.agg(F.avg((F.col("lang") == F.col("predicted_language")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(spark, texts):
    found = _by_id(identify_languages(texts, fit_languages(texts, "doc_id")))
    assert [found[number]["predicted_language"] for number in (0, 1, 2, 6)] == ["und", "und", "und", "en"]


def test_personal_data_plain_and_disguised(spark):
    # All addresses and numbers are made up for the test.
    text = "Ask ann@example.com, 10.0.0.1, 4111 1111 1111 1111 or +1 (555) 010-0199; or bob [at] example [dot] org"
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    found = [(span["kind"], text[span["start"] : span["end"]], span["disguised"]) for span in row["personal_data"]]
    assert found == [("email", "ann@example.com", False), ("ip", "10.0.0.1", False), ("card", "4111 1111 1111 1111", False), ("phone", "+1 (555) 010-0199", False), ("email", "bob [at] example [dot] org", True)]
    assert disguised_spans("look at example.com and at the dot") == []


def test_disguised_addresses_stand_beside_their_plain_fragments(spark):
    # All addresses are made up for the test; the first has a Cyrillic letter.
    fragments = {"j\u043ehn@example.com": "hn@example.com", "ann@example.co dot uk": "ann@example.co", "john dot smith@example.com": "smith@example.com"}
    for row in find_personal_data(spark.createDataFrame([(f"Ask {text}!",) for text in fragments], "text string")).collect():
        found = {(row["text"][span["start"] : span["end"]], span["disguised"]) for span in row["personal_data"]}
        whole = row["text"][4:-1]
        assert found == {(fragments[whole], False), (whole, True)} and len(row["personal_data"]) == 2


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["é\r\n\r\nWARC/1.1\r\n" * 40, None, "", "é\r\n\r\nWARC/1.1\r\n" * 40, "short", "short", "\r\n\r\n" * 300]
    pages = spark.createDataFrame([(number, None, text) for number, text in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/archive", segment_bytes=100)
    rows = {int(row["record_id"].split(":")[2]): row for row in read_pages(spark, f"{tmp_path}/archive").collect()}
    assert len(rows) == len(html) and rows[3]["type"] == "revisit" and rows[3]["refers_to"] == "<urn:page:0>"
    assert all(bytes(rows[number]["payload"]) == (text or "").encode() for number, text in enumerate(html) if number != 3)
    assert unchunked(chunked(b"abc" * 9000)) == b"abc" * 9000
    with pytest.raises(ArchiveError):
        unchunked(b"5\r\nabc")
    with pytest.raises(ArchiveError):
        list(split_records(iter([b"WARC/1.1\r\nContent-Length: 9", b"abc"])))


def test_rules_and_words_of_urls():
    book = RuleBook([Rule("allow", "org"), Rule("block", "example.org", "/es/")])
    assert split_url("HTTP://WWW.Example.org/es/1?x#y") == ("www.example.org", "/es/1") and split_url(None) == ("", "")
    assert book.find("www.example.org", "/es/1").name == "example.org/es/" and book.find("example.org", "") is None
    assert WordSplitter({"cheap": 5, "pills": 3, "the": 9}).split("cheappills") == ["cheap", "pills"]


def test_host_names_are_split_by_the_words_of_whole_pages(spark, tmp_path):
    # Made-up pages.  Only their bodies hold the words of the host names.
    html = "<title>Hi</title><style>p {}</style><script>if (a < b) redmice()</script><!-- bluemice --><p class='x'>red cats,<br>blue&nbsp;mice</p>"
    urls = ["https://redcats.org/", "https://redmice.net/", "https://bluemice.net/"]
    spark.createDataFrame([(number, url, html) for number, url in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    scores = {row["page_id"]: row["block_score"] for row in page_verdicts(spark, str(tmp_path)).collect()}
    assert scores[1] < scores[2]  # "red" is known from an allowed host
    assert spark.range(1).select(visible_text(F.lit(html))).first()[0].split() == ["Hi", "red", "cats,", "blue", "mice"]


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("somewhere") == os.path.join("somewhere", "word_bpe_49k.json")


def test_pages_with_negative_ids_are_revisited(spark, tmp_path):
    # Made-up pages; the first two have the same payload.
    pages = [(-5, "u", "same " * 40), (7, "u", "same " * 40), (8, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {row["page_id"]: row for row in archived_pages(spark, str(tmp_path)).collect()}
    assert (found[7]["record_type"], found[7]["refers_to"], found[7]["payload_bytes"]) == ("revisit", -5, 200)
    assert found[7]["payload_digest"] == found[-5]["payload_digest"] and found[8]["payload_bytes"] == 0


def test_the_ids_of_a_word_are_kept_once():
    with open(tokenizer_file(), encoding="utf-8") as file:
        coder = BytePairCoder(file.read())
    coder.encode("one two, One")
    kept = [text for own in vars(coder).values() if isinstance(own, dict) for text, ids in own.items() if isinstance(text, str) and isinstance(ids, tuple)]
    assert sorted(kept) == [",", "One", "one", "two", "two,"]


def test_a_worker_keeps_one_thing_at_a_time():
    made = []
    for name in ("first", "first", "second", "first"):
        tasks.hold(name, lambda: made.append(name))
    assert made == ["first", "second", "first"]
    tasks.let_go()
    tasks.hold("first", lambda: made.append("again"))
    assert made[-1] == "again"
