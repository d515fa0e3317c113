"""Tests that the sparse suffix array search matches a brute-force sliding-window comparison."""

import random
from collections import defaultdict

import pytest

from covermill.llm import repeated_passages
from covermill.llm.repeated_passages import (
    find_repeated_passages,
    remove_copied_passages,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, split_words


def brute_force(texts, min_words):
    occurrences_by_window = defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(text)
        for start in range(len(words) - min_words + 1):
            occurrences_by_window[tuple(words[start : start + min_words])].append(
                (doc_id, start)
            )
    shared_windows = [
        (doc_id, min(occurrences)[0] < doc_id, start, min(occurrences)[0])
        for occurrences in occurrences_by_window.values()
        if min(occurrences)[0] < max(occurrences)[0]
        for doc_id, start in occurrences
    ]
    passages = []
    for doc_id, is_copy, start, source_id in sorted(shared_windows):
        last = passages[-1] if passages else None
        if last and (last[0], last[3]) == (doc_id, is_copy) and start <= last[2]:
            passages[-1] = (
                doc_id,
                last[1],
                start + min_words,
                is_copy,
                min(last[4], source_id),
            )
        else:
            passages.append((doc_id, start, start + min_words, is_copy, source_id))
    return sorted(passages)


def found(df, min_words=50):
    return sorted(
        map(tuple, find_repeated_passages(df, min_words).drop("text_hash").collect())
    )


def test_finds_exact_word_offsets_and_ignores_short_passages(documents):
    passage = random_text(50, "passage")
    too_short = random_text(49, "short")
    texts = {
        1: f"{random_text(7, 1)} {passage} {random_text(9, 2)} {too_short}",
        2: passage.replace("b", "B").replace(" ", " \n") + "\t" + too_short,
        3: f"{random_text(60, 3)} {random_text(60, 3)}",
    }
    assert found(documents(texts)) == [(1, 7, 57, False, 1), (2, 0, 50, True, 1)]


@pytest.mark.parametrize("crowd", [2, 12, 10_000])
@pytest.mark.parametrize("min_words", [2, 11])
def test_overlapping_repeats_match_brute_force(
    documents, monkeypatch, min_words, crowd
):
    # A two-word vocabulary produces many overlapping, branching and repeated matches.
    rng = random.Random(min_words)
    texts = {
        i: " ".join(rng.choices("ab", k=rng.randint(0, 70))) for i in range(-5, 40)
    }
    monkeypatch.setattr(repeated_passages, "_LEAST_CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "_GREATEST_CROWD", crowd)
    assert found(documents(texts), min_words) == brute_force(texts, min_words)


def test_finds_all_occurrences_of_high_frequency_passage(documents, salted_joins):
    texts = {
        i: f"{random_text(i % 40, i)} {random_text(55, 'hot')} {random_text(i % 7, -i)}"
        for i in range(400)
    }
    assert found(documents(texts)) == brute_force(texts, 50)


def test_edge_case_and_long_texts_match_brute_force(documents):
    long_text = random_text(150_000, "long")
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text[-2_000:],
                "a " * 99,
                "a " * 50,
            ]
        )
    )
    assert found(documents(texts)) == brute_force(texts, 50)


def test_ignores_matches_between_rows_with_null_or_equal_ids(documents):
    text_a = random_text(60, 1)
    text_b = random_text(70, 2)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (2, text_a[:90]),
        (3, text_b),
    ]
    assert found(documents(rows)) == [(2, 0, 70, False, 2), (3, 0, 70, True, 2)]


def test_empty_input(documents):
    assert found(documents({})) == []


def test_removes_only_copied_passages(documents):
    texts = {
        1: "a b c d",
        2: " x\na  B c\ny b c d z ",
        3: "b c d",
        4: None,
        5: "\tkept ",
    }
    documents_df = documents(texts)
    result_df = remove_copied_passages(
        documents_df, find_repeated_passages(documents_df, min_words=3)
    )
    assert result_df.columns == documents_df.columns
    assert {row.doc_id: row.text for row in result_df.collect()} == texts | {
        2: " x\ny z ",
        3: "",
    }


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_removes_passages_per_text_when_ids_are_duplicated(
    documents, monkeypatch, crowd
):
    monkeypatch.setattr(repeated_passages, "_LEAST_CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "_GREATEST_CROWD", crowd)
    expected_by_text = {
        "u v w x a b c": "u v w x ",
        "a b c y z": "y z",
        "short": "short",
        None: None,
    }
    documents_df = documents([(1, "a b c"), *((2, text) for text in expected_by_text)])
    result_df = remove_copied_passages(
        documents_df, find_repeated_passages(documents_df, min_words=3)
    )
    actual = [row.text for row in result_df.where("doc_id = 2").collect()]
    assert sorted(actual, key=str) == sorted(expected_by_text.values(), key=str)
