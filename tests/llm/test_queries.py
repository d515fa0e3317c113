"""Tests that queries match their reference SQL and JVM-only queries use built-in operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from covermill import cli
from covermill.llm.__main__ import QUERIES
from covermill.specs import load_spec_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "repeated_passages",
        "archived_pages",
        "deduplicated_lines",
        "near_duplicate_groups",
    ],
)
def test_result_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, load_spec_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["contaminated_documents", "document_shards", "deduplicated_lines"]
)
def test_plans_use_only_builtin_operators(spark, sample_dir, monkeypatch, name):
    dfs, original_write = [], DataFrameWriter.parquet

    def record_and_write(writer, path):
        dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    dfs.append(QUERIES[name](spark, sample_dir))
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_cli_exposes_all_queries(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    cli.main(["archived_pages", sample_dir, "--output-dir", str(tmp_path)], QUERIES)
    assert len(QUERIES) == 10 and any(tmp_path.glob("archives/files/*.warc.gz"))
