"""End-to-end tests that each corpus pipeline stage is applied and clean documents are retained."""

import pytest

import corpus_pipeline
from tests.llm.conftest import with_clashing_columns
from tests.llm.texts import random_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage_outputs(spark, tmp_path):
    """Return a function that runs the pipeline and collects the output rows of each stage."""

    def run_pipeline(rows, benchmark_text):
        rows = [
            (
                doc_id,
                text,
                None if doc_id == 1 else "xx",
                None,
                len(text) if text else None,
            )
            for doc_id, text in rows
        ]
        documents_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        segments_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        stage_names = [name for name, _ in corpus_pipeline.STAGES]
        stage_dfs = [
            spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names
        ]
        assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
        return [df.collect() for df in [*stage_dfs[:-1], segments_df]]

    return run_pipeline


def test_each_stage_filters_expected_documents(stage_outputs):
    footer = random_text(8, "footer")
    benchmark_text = random_text(20, "item")
    original = random_text(200, "original")
    rows = [
        (1, random_text(50, 1)),
        (2, None),
        (3, "12 345 !!!"),
        (4, footer),
        (5, f"{random_text(50, 5)}\n{footer}"),
        (6, f"{random_text(50, 6)}\n{footer}"),
        (7, original),
        (8, f"{original} and more"),
        (9, f"{random_text(50, 9)} {benchmark_text}"),
        *[(10, random_text(20_000, 10))] * 2,
        (11, ""),
        (None, random_text(50, None)),
    ]
    language_filtered, line_deduped, doc_deduped, decontaminated, segments = (
        stage_outputs(rows, benchmark_text)
    )
    assert {row.doc_id for row in language_filtered} == {1, 4, 5, 6, 7, 8, 9, 10, None}
    assert {row.doc_id for row in line_deduped} == {1, 5, 6, 7, 8, 9, 10, None}
    assert sorted(row.doc_id for row in doc_deduped) == [1, 5, 6, 7, 9, 10]
    assert {row.doc_id: row.text for row in decontaminated} == {
        doc_id: random_text(50, 5) if doc_id == 5 else dict(rows)[doc_id]
        for doc_id in (1, 5, 6, 7, 10)
    }
    assert all(
        row.n_chars == len(row.text) and row.lang == "xx" for row in decontaminated
    )
    token_counts = {segment.doc_id: segment.doc_tokens for segment in segments}
    assert set(token_counts) == {1, 5, 6, 7, 10}
    assert sum(segment.length for segment in segments) == sum(token_counts.values())


def test_empty_input(stage_outputs):
    assert stage_outputs([], None) == [[]] * 5
