"""Stages of the corpus pipeline, on small rows made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(letters, seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


def test_language_stage_decides_by_the_text(spark):
    rows = [(k, made_up(("abcde", "vwxyz")[k % 2], k), "av"[k % 2], "s", 1) for k in range(80)]
    odd = [(100, made_up("abcde", 100), "v", "s", 1), (101, made_up("vwxyz", 101), None, "s", 1), (102, made_up("αβγδε", 102), "a", "s", 1)]
    odd += [(103, "12 %", "a", "s", 1), (104, None, "a", "s", 1), (105, "", None, "s", 1), (106, "bad", "a", "s", 1)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + odd, DOCS), "").collect()}
    assert found.pop(106) in ("a", "v")
    assert found == {r[0]: r[2] for r in rows} | {100: "a", 101: "v"}


def test_language_stage_keeps_documents_without_any_label(spark):
    rows = [(1, "some words", None, "s", 1), (2, "12 %", None, "s", 1), (3, None, None, "s", 1)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(1, "und")]


def test_source_mix_takes_half_as_many_words_again(spark):
    rows = [(k, made_up("abcde", k, 20), "a", f"s{k % 3}", 1) for k in range(120)]
    found = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert len(found) == 180 and len({r.doc_id for r in found}) > 90


def test_stages_keep_clashing_columns_and_odd_rows(spark):
    # made-up documents; the extra columns have names that the stages might use themselves
    text = "the quick brown fox jumps over the lazy dog and runs away from it "
    rows = [(k, t, "en", s, 1, f"r{k}", "f", 7) for k, (t, s) in enumerate([(text * 3, "a"), (text * 3, "b"), (text + "once more", None), (None, "a"), ("", "a"), ("12 %", "b"), ("dog", "a")])]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long, row string, found string, copies long")
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in known.collect()) == [0, 0, 1, 2, 6]
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in single.collect()) == [0, 2, 3, 4, 5, 6]
    hidden = corpus_pipeline.replace_personal_data(spark, docs, "")
    mixed = corpus_pipeline.mix_to_weights(spark, single, "")
    for found in (known, single, hidden, mixed):
        assert found.columns == docs.columns and all(r.row == f"r{r.doc_id}" and (r.found, r.copies) == ("f", 7) for r in found.collect())
    assert corpus_pipeline.encode_to_ids(spark, docs, "").count() == len(rows) + 1
