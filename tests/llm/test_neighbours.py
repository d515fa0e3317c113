"""Tests comparing the learned nearest-neighbour index with a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.llm import routing
from covermill.llm.neighbours import (
    build_index,
    nearest_neighbours,
    recall_by_probes,
    search,
)
from covermill.llm.queries import nearest_embeddings
from tests.llm.conftest import with_clashing_columns


@pytest.fixture
def embeddings(spark):
    def build_embeddings(rows):
        rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
        schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
        df = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
        return with_clashing_columns(df.repartition(3))

    return build_embeddings


def make_clustered_vectors(count, num_clusters=20):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((num_clusters, 16))
    vectors = centroids[rng.integers(num_clusters, size=count)]
    vectors += 0.3 * rng.standard_normal((count, 16))
    return (vectors * rng.uniform(0.5, 2, (count, 1))).astype(np.float32)


def brute_force(vectors, query_ids, k):
    vectors = np.asarray(vectors, np.float64)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def recall(actual, expected):
    actual, expected = (
        {(q, v, score) for q, _, v, score in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors = table.sort_by("vec_id")["embedding"].to_pylist()
    actual = nearest_embeddings(spark, data_dir).collect()
    expected = brute_force(vectors, range(0, len(vectors), 20), 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9


def test_clustered_vectors_are_fully_indexed_and_need_few_probes(embeddings):
    vectors = make_clustered_vectors(6_000)
    vectors_df = embeddings(enumerate(vectors))
    index = build_index(vectors_df, sample_size=1_000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert sum(index.partition_sizes) == index.vectors.count() == 6_000
    num_probes = len(index.partition_sizes) // 4
    expected = brute_force(vectors, range(0, 6_000, 20), 10)
    measured_recall = recall(
        search(index, queries_df, 10, num_probes).collect(), expected
    )
    assert measured_recall >= 0.9
    assert recall_by_probes(index, queries_df, 10)[num_probes - 1] == pytest.approx(
        measured_recall
    )


def test_probing_all_partitions_is_exact_with_skew_and_ties(embeddings, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    vectors = make_clustered_vectors(1_800)
    vectors[::3] = vectors[0] * 3
    vectors_df = embeddings(enumerate(vectors))
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), k=5, probes=1_000
    )
    assert sorted(result_df.collect()) == brute_force(vectors, range(0, 1_800, 20), 5)


def test_probes_extra_partitions_to_reach_k_candidates(embeddings):
    vectors_df = embeddings(enumerate(make_clustered_vectors(400)))
    assert (
        search(
            build_index(vectors_df), vectors_df.where("vec_id < 3"), k=300, probes=1
        ).count()
        == 900
    )


def test_ignores_invalid_vectors(embeddings):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    valid_vector_rows = [
        (10, [1, 0]),
        (11, [-2, 1]),
        (11, [-2, 1]),
        (12, [3, 3]),
        (None, [9, 9]),
    ]
    vectors_df = embeddings([*enumerate(invalid_vectors), *valid_vector_rows])
    assert sorted(nearest_neighbours(vectors_df, vectors_df, k=20).collect()) == [
        (10, 1, 12, 3.0),
        (10, 2, 11, -2.0),
        (11, 1, 10, -2.0),
        (11, 2, 12, -3.0),
        (12, 1, 10, 3.0),
        (12, 2, 11, -3.0),
    ]


@pytest.mark.parametrize(("count", "found"), [(0, 0), (1, 0), (200, 400)])
def test_handles_empty_input_and_identical_vectors(embeddings, count, found):
    vectors_df = embeddings((vec_id, [1, 2]) for vec_id in range(count))
    assert nearest_neighbours(vectors_df, vectors_df, k=2).count() == found


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = routing.build_knn_graph(
        routing.normalise_vectors(make_clustered_vectors(2_000))
    )
    labels = routing.partition_graph(neighbours, 7, np.random.default_rng(0))
    assert np.allclose(np.bincount(labels), 2_000 / 7, rtol=0.1)
    assert (labels[neighbours] != labels[:, None]).mean() < 0.15
