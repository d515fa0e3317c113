"""Tests that run every query on edge-case rows with injected task failures."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from covermill.llm import queries
from covermill.llm.__main__ import QUERIES
from tests.llm.conftest import with_clashing_columns
from tests.llm.texts import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def tables(spark):
    """Build one DataFrame with all four tables' columns, a null in each and a duplicate row."""
    passage = random_text(70, 0)
    texts = [text.encode() for text in [*EDGE_CASE_TEXTS[2:], *[passage] * 3]]
    # The last text is deliberately corrupted with synthetic invalid UTF-8.
    texts += [None, b"", passage.encode() + b" \xff\xc3 "]
    rows = [
        (i * 20, text, [1.0, float(i)] if text else None)
        for i, text in enumerate(texts)
    ]
    rows += [rows[7], (None, b"no id", [1.0, 1.0])]
    base_df = spark.createDataFrame(
        rows, "id long, bytes binary, embedding array<float>"
    )
    id_columns = dict.fromkeys(["doc_id", "item_id", "page_id", "vec_id"], F.col("id"))
    string_columns = dict.fromkeys(
        ["text", "html", "url"], F.col("bytes").cast("string")
    )
    label_columns = {"lang": F.when(F.col("id") > 0, "xx")}
    df = base_df.withColumns(id_columns | string_columns | label_columns).repartition(
        2, "id"
    )
    return with_clashing_columns(df).drop("a.b")


@pytest.mark.parametrize("name", QUERIES)
def test_scan_task_retries_do_not_change_results(spark, tables, monkeypatch, name):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    results = []
    for df in (tables, tables.mapInArrow(yield_then_fail_first_attempt, tables.schema)):
        monkeypatch.setattr(queries, "scan_table", lambda *_, df=df: df)
        results.append(sorted(QUERIES[name](spark, "unused").collect(), key=str))
    assert results[0] and results[0] == results[1]
