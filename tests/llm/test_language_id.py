"""Tests for language filters: held-out accuracy, false-positive correction and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from covermill.llm import language_id
from covermill.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_identified_languages,
)
from covermill.llm.queries import document_languages

# Eleven synthetic languages, which need two filter planes. Adjacent ones share half their letters.
ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzαβγδεζηθικ"[3 * i : 3 * i + 6]
    for i in range(11)
}


def random_text_in_language(language, num_words, seed):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text_in_language(language, 400, i), language)
        for language in ALPHABETS
        for i in range(8)
    ]
    rows += [(None, "l0"), ("", "only empty"), ("unlabelled ЖЖЖ", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(labelled):
    return fit_language_filters(labelled)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        document_languages(spark, sample_dir).join(ground_truth_df, "doc_id").collect()
    )
    assert len(rows) == ground_truth_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_predicts_languages_across_multiple_planes(filters):
    assert set(filters.languages) == set(ALPHABETS)
    texts = [
        random_text_in_language(language, 20, "new").upper() for language in ALPHABETS
    ]
    languages, _ = filters.predict(pa.array(texts))
    assert list(languages) == list(ALPHABETS)


def test_corrects_for_false_positives_in_saturated_filter(filters):
    noise = np.random.default_rng(0).random(filters.planes.shape[1]) < 0.9
    saturated = LanguageFilters(filters.languages, filters.planes.copy())
    saturated.planes[0] |= noise
    expected_lang = filters.languages[-1]
    letters = "жзийклмнопрстуф"
    unseen_text = " ".join(
        "".join(random.Random(i).choices(letters, k=9)) for i in range(900)
    )
    languages, scores = saturated.predict(
        pa.array([f"{random_text_in_language(expected_lang, 2000, 0)} {unseen_text}"])
    )
    assert saturated.false_positive_rates[0] > scores[0]
    assert languages[0] == expected_lang


def test_prediction_uses_full_text(documents, filters):
    text = f"{random_text_in_language('l0', 60_000, 0)} {random_text_in_language('l7', 90_000, 0)}"
    assert identify_languages(documents({1: text}), filters).first().lang_pred == "l7"


def test_scores_are_independent_of_chunk_size(filters, monkeypatch):
    texts = pa.array(
        [
            random_text_in_language("l1", 9, 0),
            "",
            "é",
            random_text_in_language("l5", 7, 0) + random_text_in_language("l9", 3, 0),
        ]
    )
    _, expected_scores = filters.predict(texts)
    monkeypatch.setattr(language_id, "_STEP", 7)
    assert np.array_equal(filters.predict(texts)[1], expected_scores)


def test_handles_edge_case_rows(documents, filters):
    known_text = random_text_in_language("l3", 9, 0)
    rows = [(1, None), (2, ""), (3, "12 + 3 = ² Ⅷ 😀"), (4, "ЖЖЖ")]
    rows += [(None, known_text), (5, known_text), (5, known_text)]
    result = identify_languages(documents(rows), filters).collect()
    by_id = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(rows)
    assert by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4] == (filters.languages[0], 0.0)
    assert by_id[None] == by_id[5] and by_id[5][0] == "l3"


def test_drops_unidentified_documents_and_fills_missing_labels(documents, filters):
    known_texts = {
        1: random_text_in_language("l2", 30, 0),
        2: random_text_in_language("l2", 30, 1),
    }
    docs_df = documents(known_texts | {3: "ЖЖЖ", 4: None, 5: "42"})
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") == 1, "given"))
    filtered_df = filter_identified_languages(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id: row.lang for row in filtered_df.collect()} == {
        1: "given",
        2: "l2",
    }


def test_minimal_sample_covers_every_language(labelled):
    minimal_filters = fit_language_filters(labelled, sample_bytes_per_language=1)
    assert (minimal_filters.false_positive_rates > 0).all() and len(
        minimal_filters.languages
    ) == len(ALPHABETS)


def test_handles_empty_training_and_prediction_inputs(documents, labelled, filters):
    untrained = fit_language_filters(labelled.limit(0))
    assert identify_languages(documents({1: "text"}), untrained).collect() == [
        (1, "und", 0.0)
    ]
    assert identify_languages(documents({}), filters).collect() == []


def test_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        fit_language_filters(labelled)
