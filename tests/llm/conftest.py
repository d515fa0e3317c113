"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators import joins

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    findings _findings words count range task accepted dropped line start size group payload part
    ids rank digest partition window kept text_hash a.b
""".split()


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from an id-to-text mapping or (id, text) pairs, adding clashing columns."""

    def build_documents(
        texts: Mapping | Iterable[tuple], num_partitions: int = 3
    ) -> DataFrame:
        pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
        df = spark.createDataFrame(pa.table(columns)).repartition(
            num_partitions, "doc_id"
        )
        return with_clashing_columns(df)

    return build_documents


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("other").alias(name) for name in CLASHING_NAMES])


@pytest.fixture
def salted_joins(no_broadcasts: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force salted joins on small tables: disable broadcasts and sample every row for hot keys."""
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
