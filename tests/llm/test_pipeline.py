"""All stages of the corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline

_WORDS = {
    "en": "the and with river house because through evening window children yellow thinking should weather another which mother garden".split(),
    "de": "und nicht der haus weil durch abend fenster kinder gelb denken sollte wetter anderes welche mutter garten zwischen".split(),
}


def _text(lang, seed, size=60):
    return " ".join(random.Random(seed).choices(_WORDS[lang], k=size))


def test_each_stage_drops_its_own_documents_and_keeps_all_columns(spark, tmp_path):
    clean = {number: (_text(lang, number), lang) for number, lang in enumerate(["en", "de"] * 12)}
    passage = _text("en", 500, 12)
    texts = clean | {
        100: (None, "en"),
        101: ("12 34 !!", "en"),
        102: (clean[3][0], "de"),
        103: (_text("en", 900), None),
        104: (f"{_text('en', 901)} {passage} {_text('en', 902)}", "en"),
        105: ("\n".join(_text("de", seed, 8) for seed in range(910, 920)), "de"),
        106: ("\n".join([*(_text("de", seed, 8) for seed in range(910, 919)), _text("de", 950, 8)]), "de"),
    }
    # The last two columns are named like columns that operators add.
    rows = [(number, text, lang, "web", len(text or ""), f"own {number}", -number) for number, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, confidence string, hit_count long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {row["doc_id"]: row for row in docs.collect()}
        if name != "tokens":
            assert docs.columns == columns
            assert all((row["confidence"], row["hit_count"]) == (f"own {number}", -number) for number, row in left[name].items())
    assert set(texts) - set(left["language_id"]) == {100, 101}
    assert left["language_id"][103]["lang"] == "en"
    assert set(left["language_id"]) - set(left["line_dedup"]) == {102}
    assert left["line_dedup"][106]["text"].strip() == _text("de", 950, 8)
    assert left["line_dedup"][106]["n_chars"] == len(left["line_dedup"][106]["text"])
    assert set(left["near_duplicates"]) == set(left["line_dedup"])
    assert set(left["near_duplicates"]) - set(left["decontamination"]) == {104}
    assert set(left["tokens"]) == {*clean, 103, 105, 106}
