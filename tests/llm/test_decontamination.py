"""Tests that verbatim and reparameterised benchmark items are detected without false positives."""

import random
from itertools import groupby, product

import pytest

from covermill.llm import decontamination
from covermill.llm.decontamination import (
    MatchRules,
    find_contamination,
    match_windows,
    remove_contaminated,
)
from covermill.llm.queries import contaminated_documents
from tests.llm.conftest import with_clashing_columns
from tests.llm.texts import EDGE_CASE_TEXTS, random_text

# These questions are synthetic test data.
QUESTION = (
    "{0} walks {2} {3} to visit {1}, and {1} walks {4} {3} to visit {0}. "
    "If {5} rests for {6} on the way, how much longer than {7} does the trip take?"
)
ITEM = QUESTION.format("Tom", "Ann", "3", "miles", "12", "Tom", "5 minutes", "Ann")
SHORT_ITEM = "which metal melts at room temperature?"
DENSE_ITEM = "Tom drives 60 km in 2 hours. Ann drives 90 km in 3 hours. Who is faster?"


@pytest.fixture
def benchmark(spark):
    return lambda *items: with_clashing_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def embed_in_random_text(text):
    return f"{random_text(30, text)} {text} {random_text(30, len(text))}"


def findings(docs_df, benchmark_df):
    return {
        row.doc_id: row for row in find_contamination(docs_df, benchmark_df).collect()
    }


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_detects_copied_and_reparameterised_items(
    documents, benchmark, no_broadcasts, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", max_broadcast)
    texts = {
        1: ITEM,
        2: ITEM.lower().replace(" ", "  \n"),
        3: ITEM.upper().replace(",", " ***"),
        4: ITEM.replace("rests", "briefly rests"),
        5: " ".join(ITEM.split()[:13]),
        6: QUESTION.format(
            "Zoë", "Ravi", "1,250.5", "km", "seven", "Zoë", "2 hours", "Ravi"
        ),
        7: " ".join(ITEM.split()[-9:]),
        8: "nothing of the kind",
    }
    matches = findings(
        documents({i: embed_in_random_text(t) for i, t in texts.items()}),
        benchmark((9, ITEM)),
    )
    assert {i: row.reparameterised for i, row in matches.items()} == {
        i: i == 6 for i in range(1, 7)
    }
    assert [matches[i].coverage for i in (1, 2, 3, 4, 6)] == [1.0] * 5
    assert (
        matches[5].matched_words,
        matches[6].slot_consistency,
        matches[6].item_id,
    ) == (13, 1.0, 9)


def test_ignores_templates_with_inconsistent_slot_values(documents, benchmark):
    template = (
        "{} owes {} money, {} owes {} thanks, and {} owes {} nothing but {} a reply"
    )
    texts = {
        1: template.format("Bo", "Al", "Al", "Bo", "Bo", "Al", "Bo"),
        2: template.format("Bo", "Al", "Cy", "Di", "Ed", "Flo", "Gus"),
    }
    item = template.format("Tom", "Ann", "Ann", "Tom", "Tom", "Ann", "Tom")
    assert set(findings(documents(texts), benchmark((1, item)))) == {1}


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_detects_reparameterised_slot_dense_items(
    documents, benchmark, no_broadcasts, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", max_broadcast)
    reparameterised = (
        "Bob drives 80 km in 4 hours. Eve drives 50 km in 5 hours. Who is faster?"
    )
    texts = {
        1: DENSE_ITEM,
        2: reparameterised,
        3: embed_in_random_text(f"Exercise 12, Part 3: {reparameterised} 5 Points"),
        4: reparameterised.replace("Who is faster?", "and both arrive late"),
        5: " ".join(DENSE_ITEM.split()[:9]),
        6: reparameterised.replace("drives", "swims"),
    }
    matches = findings(documents(texts), benchmark((1, DENSE_ITEM)))
    assert {
        i: (row.matched_words, row.reparameterised) for i, row in matches.items()
    } == {
        1: (17, False),
        2: (17, True),
        3: (17, True),
        4: (14, True),
        5: (9, False),
    }


def test_slot_dense_items_require_consistent_slot_values(documents, benchmark):
    template = "{} pays {} $5. {} pays {} $7. {} pays {} $2. {} pays {} $9."
    texts = {
        1: template.format(*"Bo Al Al Bo Bo Al Al Bo".split()),
        2: template.format(*"Bo Al Cy Di Ed Flo Gus Hal".split()),
    }
    item = template.format(*"Tom Ann Ann Tom Tom Ann Ann Tom".split())
    assert set(findings(documents(texts), benchmark((1, item)))) == {1}


def test_match_extends_across_number_lists(documents, benchmark):
    def build_question(start, length):
        numbers = " ".join(map(str, range(start, start + length)))
        return f"{numbers} come before {numbers} and after {numbers}"

    def build_inputs(length):
        text = f"7 7 {build_question(length, length)} 7"
        return documents({1: text}), benchmark((1, build_question(0, length)))

    matches = findings(*build_inputs(30))
    assert [(row.coverage, row.reparameterised) for row in matches.values()] == [
        (1.0, True)
    ]
    hits_df = match_windows(*build_inputs(20_000)).select("start", "item_start", "size")
    assert hits_df.collect() == [(3, 1, 60_004)]


def test_items_with_few_literals_match_without_false_positives(documents, benchmark):
    cases = [
        ("What is 15% of 80?", "What is 20% of 50?", "What is 20% of it?"),
        ("Convert 5 km to miles.", "Convert 8 kg to pounds.", "From 3 days to weeks."),
        ("Add 3, 5, 7 and 9.", "Add 1, 2, 4 and 8.", "Figures 3, 5, 7 and 8."),
        ("Who wrote Salt and Smoke?", "Who wrote Fog and Rain?", "Bo wrote Al and Cy."),
    ]
    benchmark_df = benchmark(*[(i, case[0]) for i, case in enumerate(cases)])
    texts = {
        10 * variant + i: case[variant]
        for i, case in enumerate(cases)
        for variant in (1, 2)
    }
    matches_df = find_contamination(documents(texts), benchmark_df).select(
        "doc_id", "item_id", "coverage"
    )
    assert sorted(matches_df.collect()) == [(10 + i, i, 1.0) for i in range(len(cases))]


def test_matched_words_agree_with_brute_force_alignment(documents, benchmark):
    rng = random.Random(1)
    slot_types = {"1": "<number>", "2": "<number>", "km": "<unit>", "kg": "<unit>"}
    vocabulary = [*slot_types, "1", "2", "to", "by"]
    items = [
        rng.choices(vocabulary, k=24) + ["to", "by", "by", "to"] for _ in range(10)
    ]
    items = [rng.sample(item, len(item)) for item in items]
    texts = [
        [rng.choice(vocabulary) if rng.random() < 0.2 else w for w in t]
        for t in items * 5
    ]
    expected = set()
    for (d, text), (i, item), shift in product(
        enumerate(texts), enumerate(items), range(-20, 21)
    ):
        pairs = {
            p: (w, text[p + shift])
            for p, w in enumerate(item)
            if 0 <= p + shift < len(text)
        }
        is_match = {
            p: slot_types.get(a, a) == slot_types.get(b, b)
            for p, (a, b) in pairs.items()
        }
        for run in [
            list(run) for matched, run in groupby(is_match, is_match.get) if matched
        ]:
            literal_count = sum(item[p] not in slot_types for p in run)
            for window in (run[k : k + 8] for k in range(len(run) - 7)):
                if literal_count >= 4 or all(
                    item[p] == text[p + shift] for p in window
                ):
                    expected |= {(d, i, shift, p + 1) for p in window}
    docs_df = documents(enumerate(map(" ".join, texts)))
    hits = match_windows(docs_df, benchmark(*enumerate(map(" ".join, items)))).collect()
    assert expected and expected == {
        (hit.doc_id, hit.item_id, hit.start - hit.item_start, hit.item_start + offset)
        for hit in hits
        for offset in range(hit.size)
    }


def test_placeholder_heavy_windows_require_verbatim_match(documents, benchmark):
    texts = {1: "sort 4 8 15 16 23 42 7 1 9", 2: "sort 1 2 3 4 5 6 7 8 9"}
    assert set(findings(documents(texts), benchmark((1, texts[1])))) == {1}


@pytest.mark.parametrize("max_broadcast", [0, 100_000])
def test_number_lists_only_match_items_with_same_numbers(
    documents, benchmark, no_broadcasts, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", max_broadcast)
    # All 26,000 windows on each side of the join share the same template.
    number_lists = [
        (i, " ".join(str(i * 20 + n) for n in range(20))) for i in range(3999)
    ]
    hits_df = match_windows(
        documents(number_lists[:2000]), benchmark(*number_lists[1999:])
    )
    hits = hits_df.select(
        "doc_id", "item_id", "start", "item_start", "is_verbatim"
    ).collect()
    assert sorted(hits) == [(1999, 1999, start, start, True) for start in range(1, 14)]


def test_short_items_require_full_match(documents, benchmark):
    texts = {
        1: embed_in_random_text(SHORT_ITEM),
        2: embed_in_random_text(SHORT_ITEM[6:]),
        3: "yes or no",
    }
    assert set(
        findings(documents(texts), benchmark((1, SHORT_ITEM), (2, "yes or no")))
    ) == {1}


def test_detects_items_in_scripts_without_spaces(documents, benchmark):
    item = "日本で一番高い山の名前は何ですか"
    texts = {1: f"今日の問題。{item}。", 2: "今日は天気がとても良いので散歩に行きます"}
    assert set(findings(documents(texts), benchmark((1, item)))) == {1}


def test_handles_edge_case_rows_in_both_inputs(documents, benchmark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, ITEM), (20, ITEM), (20, ITEM)]
    rows.append((21, f"{random_text(100_000, 1)} {'1,' * 20_000} {SHORT_ITEM}"))
    benchmark_df = benchmark(
        (5, ITEM), (4, ITEM), (None, SHORT_ITEM), (6, None), (7, "")
    )
    matches = find_contamination(documents(rows), benchmark_df).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [(20, 4), (21, None)]


def test_removes_only_contaminated_documents(documents, benchmark):
    docs_df = documents({1: ITEM, 2: None, None: "no id", 3: "clean"})
    clean_df = remove_contaminated(docs_df, benchmark((1, ITEM)))
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {2, None, 3}


def test_handles_empty_inputs(documents, benchmark):
    assert findings(documents({}), benchmark((1, ITEM))) == {}
    assert findings(documents({1: ITEM}), benchmark()) == {}


def test_rejects_inconsistent_match_rules():
    with pytest.raises(ValueError):
        MatchRules(window_words=20)


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    def read_normalised_texts(table_name):
        rows = spark.read.parquet(f"{sample_dir}/{table_name}.parquet").collect()
        return {row[0]: "".join(filter(str.isalpha, row.text.lower())) for row in rows}

    items = read_normalised_texts("benchmark")
    texts = read_normalised_texts("documents")
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    matches = contaminated_documents(spark, sample_dir).collect()
    assert expected and {(row.doc_id, row.item_id) for row in matches} == expected
