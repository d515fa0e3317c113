"""Tests that line deduplication keeps a duplicate line only in the document with the highest id."""

import random
from collections import defaultdict

import pytest

from covermill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.texts import EDGE_CASE_TEXTS, ascii_lower, random_text

LINE = "a line of 20 letters"


def brute_force(texts, min_length, min_documents):
    def dedup_key(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_key[dedup_key(line)].add(doc_id)
    max_id_by_key = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_key.items()
        if len(key) >= min_length and len(doc_ids) >= min_documents
    }
    return {
        i: text
        and "\n".join(
            line
            for line in text.split("\n")
            if max_id_by_key.get(dedup_key(line), i) == i
        )
        for i, text in texts.items()
    }


def run_line_dedup(docs_df, *thresholds):
    result_df = apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df, *thresholds))
    assert result_df.columns == docs_df.columns
    return {row.doc_id: row.text for row in result_df.collect()}


def test_bitmaps_run_length_encode_retained_lines(documents):
    mixed_text = f"{LINE}\nb\nc\n \t{LINE.upper()}\r\n{LINE}\nf"
    texts = {1: mixed_text, 2: LINE, 3: f"{LINE}\n{LINE}", 4: "x"}
    assert sorted(build_keep_bitmaps(documents(texts)).drop("text_hash").collect()) == [
        (1, 6, 3, [(1, 2), (5, 1)]),
        (2, 1, 1, []),
    ]


def test_keeps_short_lines_rare_lines_and_non_ascii_variants(documents):
    short_line = "é" * 19 + "   "
    rare_line = random_text(9, 0)
    texts = {
        1: f"{short_line}\n{rare_line}\n{rare_line}\né{LINE}\n{LINE}",
        2: f"{short_line}\n{rare_line}\né{LINE}\n{LINE}",
        3: f"{short_line}\nÉ{LINE}\n{LINE}\u00a0",
    }
    assert run_line_dedup(documents(texts)) == texts


@pytest.mark.parametrize("min_documents", [1, 3, 40])
def test_skewed_lines_match_brute_force(documents, salted_joins, min_documents):
    rng = random.Random(0)
    lines = [random_text(1 + i % 5, i) for i in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    texts = {
        i: "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9)))
        for i in range(500)
    }
    # A line can be a hot key yet appear in too few documents to be deduplicated.
    texts |= dict.fromkeys([500, 501], "\n".join([LINE] * 400))
    thresholds = 20, min_documents
    assert run_line_dedup(documents(texts), *thresholds) == brute_force(
        texts, *thresholds
    )


def test_handles_edge_case_and_very_long_texts(documents):
    long_text = "\n".join(LINE if i % 2 else f"{LINE} {i}" for i in range(60_000))
    texts = dict(enumerate([long_text, *EDGE_CASE_TEXTS * 3, LINE, LINE]))
    assert run_line_dedup(documents(texts)) == brute_force(texts, 20, 3)


def test_null_and_duplicate_ids_do_not_inflate_document_count(documents):
    assert build_keep_bitmaps(
        documents([(None, LINE), (1, LINE), (1, LINE), (2, LINE)])
    ).isEmpty()
    docs_df = documents([(None, LINE), (1, LINE), (1, LINE), (2, LINE), (3, LINE)])
    result_df = apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df), "lost").sort(
        "doc_id"
    )
    assert [row.lost for row in result_df.collect()] == [0, 1, 1, 1, 0]


def test_deduplicates_texts_with_same_id_independently(documents):
    rows = [
        (1, f"{LINE}\na"),
        (1, f"b\n{LINE}"),
        (1, "c\nd\ne"),
        (1, None),
        (2, LINE),
        (3, LINE),
    ]
    docs_df = documents(rows)
    result_df = apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df), "lost").where(
        "doc_id = 1"
    )
    removed_counts = {row.text: row.lost for row in result_df.collect()}
    assert removed_counts == {"a": 1, "b": 1, "c\nd\ne": 0, None: 0}


def test_ignores_stale_bitmap_when_text_has_changed(documents):
    bitmaps_df = build_keep_bitmaps(documents(dict.fromkeys([1, 2, 3], LINE)))
    result_df = apply_keep_bitmaps(
        documents({1: "rewritten\nsince", 2: LINE}), bitmaps_df
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: "rewritten\nsince",
        2: "",
    }


def test_handles_empty_input(documents):
    assert run_line_dedup(documents({})) == {}
