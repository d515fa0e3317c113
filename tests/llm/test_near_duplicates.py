"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest

from covermill.llm import components, group_links
from covermill.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.llm.texts import EDGE_CASE_TEXTS, random_text, random_words, split_words


def brute_force(texts, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                i: low if label == high else label for i, label in component.items()
            }
    return sorted((i, len(shingles[i]), component[i], i == component[i]) for i in texts)


def assert_matches_brute_force(documents, texts, threshold_pct=85):
    result_df = find_near_duplicates(documents(texts), threshold_pct / 100)
    assert sorted(result_df.collect()) == brute_force(texts, threshold_pct)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


def test_threshold_is_exact_and_grouping_is_transitive(documents):
    words = random_words(200, 0)
    # These have 100, 85, 73 and 62 shingles, so only the last adjacent pair is under 85% similar.
    texts = {
        9 - i: " ".join(words[:count]) for i, count in enumerate([104, 89, 77, 66])
    }
    result_df = find_near_duplicates(documents(texts), 0.85)
    expected = [
        (6, 62, 6, True),
        (7, 73, 7, True),
        (8, 85, 7, False),
        (9, 100, 7, False),
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(("percent", "block_bytes"), [(85, 30_000), (80, 1 << 21)])
def test_large_cluster_matches_brute_force(
    documents, salted_joins, monkeypatch, percent, block_bytes
):
    monkeypatch.setattr(group_links, "_LEAST_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(group_links, "_GREATEST_BLOCK_BYTES", block_bytes)
    # Each text is an edit of an earlier one, giving a dense core, chains and many isolated nodes.
    rng = random.Random(0)
    variants = [random_words(120, 0)]
    for _ in range(260):
        parent = rng.choice([variants[0], rng.choice(variants)])
        variants.append(apply_random_edits(parent, rng.randint(0, 3), rng))
    rng.shuffle(variants)
    assert_matches_brute_force(
        documents, dict(enumerate(map(" ".join, variants))), percent
    )


@pytest.mark.parametrize("max_remaining", [40, 10_000])
def test_each_long_chain_forms_one_connected_component(
    spark, monkeypatch, max_remaining
):
    monkeypatch.setattr(components, "_MAX_REMAINING_EDGES", max_remaining)
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        (sign * (a + 1), sign * (b + 1)) for a, b in pairwise(nodes) for sign in (1, -1)
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels = components.document_components(edges_df).collect()
    assert (
        len(labels) == 600 and len({(node > 0, label) for node, label in labels}) == 2
    )
    assert all(node * label > 0 for node, label in labels)


def test_handles_edge_case_short_and_very_long_texts(documents):
    long_text = random_text(150_000, 0)
    extra_texts = ["A b", "a\tB ", "a b c", "É", "é", "a " * 5, "a " * 9]
    extra_texts += [long_text, long_text[:-9_000], long_text[:99_000]]
    assert_matches_brute_force(
        documents,
        dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *extra_texts], -3)),
    )


def test_keeps_one_row_per_group(documents):
    text = random_text(99, 0)
    duplicates = [(None, text), (2, text), (2, text), (3, f"{text} more"), (3, "")]
    docs_df = documents([*duplicates, (4, None), (5, None)])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5]


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents({})).collect() == []
