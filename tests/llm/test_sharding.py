"""Tests that shards are balanced, sorted and contiguously numbered."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from covermill.llm import sharding
from covermill.llm.queries import document_shards
from covermill.llm.sharding import assign_shards, write_document_shards
from tests.llm.texts import EDGE_CASE_TEXTS


def group_by_shard(rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def run_sharding(spark, rows, num_shards, **options):
    records_df = spark.createDataFrame(rows, "key string, id long, size long")
    result_df = assign_shards(
        records_df, num_shards, F.col("key"), F.col("size"), F.col("id"), **options
    )
    return group_by_shard(result_df.collect())


def test_sample_corpus_shards_are_complete_and_balanced(spark, sample_dir, output_dir):
    source_rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    rows = document_shards(spark, sample_dir, output_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in source_rows
    )
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(
        row.size for row in rows
    )


@pytest.mark.parametrize("samples_per_range", [1, 16])
def test_splits_hot_key_and_preserves_order(spark, monkeypatch, samples_per_range):
    # One sample per range leaves many ranges oversized, forcing them to be split again.
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", samples_per_range)
    rng = random.Random(0)
    rows = [
        ("hot" if i % 3 else f"{rng.random()}é", i, rng.randint(1, 99))
        for i in range(9_000)
    ]
    shards = run_sharding(spark, rows, 6, tolerance=0.05)
    assert [row[:3] for shard in shards.values() for row in shard] == sorted(rows)
    mean = sum(size for *_, size in rows) / 6
    assert all(
        abs(sum(row.size for row in shards[i]) - mean) <= 0.05 * mean + 99
        for i in range(6)
    )


def test_does_not_split_small_key_groups(spark):
    shards = run_sharding(
        spark, [(str(i // 4), i, 5) for i in range(8_000)], 7, tolerance=0.05
    )
    keys_per_shard = [{row.key for row in shard} for shard in shards.values()]
    assert sum(map(len, keys_per_shard)) == 2_000


def test_shifts_shard_boundary_to_avoid_splitting_large_key_group(spark):
    shards = run_sharding(spark, [(f"{i // 100:02d}", i, 5) for i in range(8_000)], 3)
    assert [len(shards[shard]) for shard in range(3)] == [2_700, 2_600, 2_700]


def test_rejects_tolerance_requiring_too_many_ranges(spark):
    with pytest.raises(ValueError, match="at least 0.2"):
        run_sharding(spark, [], 10_000)


def test_handles_nulls_duplicates_and_oversized_records(spark):
    rows = [(None, None, None), (None, 1, 0), ("a", None, -5), ("b", 2, 10**12)]
    rows += [("c", 3, 7)] * 500
    shards = run_sharding(spark, rows, 3)
    assert [row[:3] for shard in shards.values() for row in shard] == rows


@pytest.mark.parametrize("texts", [[], ["alone"], EDGE_CASE_TEXTS * 2])
def test_documents_round_trip_through_shard_files(documents, output_dir, texts):
    documents_df = documents(enumerate(texts)).withColumn("slot", F.lit("replaced"))
    result_df = write_document_shards(documents_df, f"{output_dir}/shards", shards=4)
    assert set(result_df.columns) == {*documents_df.columns, "shard"}
    rows = [
        row for shard in group_by_shard(result_df.collect()).values() for row in shard
    ]
    assert {row.doc_id: (row.text, row.range) for row in rows} == {
        doc_id: (text, "other") for doc_id, text in enumerate(texts)
    }
