"""Approximate nearest neighbour search by inner product, over learned partitions.

A router (see :mod:`covermill.llm.routing`) assigns each vector to its most probable partition and
routes each query to several. All vectors in the probed partitions are scored exactly. The number of
probes is calibrated against a brute-force search, because it depends on the data: well-clustered
vectors need few probes, and poorly clustered ones need many.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.llm.ragged import lengths_to_bounds, concat_ranges, run_starts
from covermill.llm.routing import Router, fit_router
from covermill.llm.tasks import Batches, Columns, map_batches
from covermill.operators.joins import get_shuffle_partitions
from covermill.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SAMPLES_PER_PARTITION = 32

# A task buffers one slice of a partition at a time. The slice size is the average number of rows
# per task, clamped to these limits.
_MIN_SLICE_ROWS = 256
_MAX_SLICE_BYTES = 32 << 20

_SCORES_PER_MATMUL = 1 << 20
_CANDIDATE_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_IdsAndVectors = tuple[np.ndarray, np.ndarray]


class _Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


_NO_MATCHES = _Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


@dataclass(frozen=True)
class PartitionIndex:
    """The materialized valid vectors (``vec_id``, ``embedding``, ``partition``) and their router."""

    vectors: DataFrame
    router: Broadcast[Router]
    dimension: int
    partition_sizes: tuple[int, ...]


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all finite."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    matches_dimension = F.size(vector) == dimension if dimension else F.lit(True)
    return embeddings.select(F.col("vec_id").cast("long"), vector).where(
        is_valid & matches_dimension
    )


def build_index(
    embeddings: DataFrame, sample_size: int = 8192, num_partitions: int | None = None
) -> PartitionIndex:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors whose dimension differs from the most common one cannot be compared and are excluded.

    Args:
        sample_size: Maximum number of rows used to fit the router, selected by lowest id hash.
        num_partitions: Defaults to a third of the square root of the row count. Limited by the
            size of the sample.
    """
    dim_counts = (
        filter_valid_vectors(embeddings)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimension, num_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = filter_valid_vectors(embeddings, dimension)
    _, sample = _sample_vectors(vectors, sample_size, dimension, seed=0)
    target_partitions = num_partitions or round(math.sqrt(num_rows) / 3)
    router = fit_router(
        sample, max(min(target_partitions, len(sample) // _SAMPLES_PER_PARTITION), 1)
    )

    router_bc = embeddings.sparkSession.sparkContext.broadcast(router)
    routed = _route_vectors(
        vectors, router_bc, dimension, lambda rankings: np.ones(len(rankings), int)
    )
    indexed = materialize(routed.withColumn("partition", F.col("partition")[0]))
    sizes = dict(indexed.groupBy("partition").count().collect())
    return PartitionIndex(
        indexed,
        router_bc,
        dimension,
        tuple(sizes.get(i, 0) for i in range(router.partitions)),
    )


def recall_by_probes(
    index: PartitionIndex, queries: DataFrame, k: int, sample_size: int = 512
) -> np.ndarray:
    """Measure recall for 1, 2, ... probes against a brute-force search over all rows.

    At most ``sample_size`` queries are evaluated.
    """
    valid_queries = filter_valid_vectors(queries, index.dimension)
    query_ids, vectors = _sample_vectors(
        valid_queries, sample_size, index.dimension, seed=1
    )
    queries_bc = queries.sparkSession.sparkContext.broadcast((query_ids, vectors))
    scored = map_batches(
        index.vectors, partial(_score_all, queries_bc, k), _CANDIDATE_SCHEMA
    )
    # Small enough to broadcast: at most k true neighbours per sampled query.
    ground_truth = F.broadcast(_rank_candidates(scored, k).select("query_id", "vec_id"))
    counts = (
        index.vectors.join(ground_truth, "vec_id")
        .groupBy("query_id", "partition")
        .count()
        .collect()
    )

    partition_ranks = dict(
        zip(query_ids, np.argsort(index.router.value.ranking(vectors), axis=1))
    )
    hits = np.zeros(len(index.partition_sizes))
    for query_id, partition, count in counts:
        hits[partition_ranks[query_id][partition]] += count
    return hits.cumsum() / hits.sum() if counts else np.ones(len(hits))


def search(index: PartitionIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find the ``k`` nearest vectors in each query's ``probes`` most probable partitions.

    Queries have the same schema as embeddings; invalid queries return no results. A query never
    matches a row with its own id. Ties are broken by the smaller id, and duplicate ids keep only
    their best score. If the probed partitions have too few rows, further partitions are probed.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (double-precision inner product).
    """
    num_tasks = get_shuffle_partitions(queries)
    rows_per_task = max(sum(index.partition_sizes) // num_tasks, _MIN_SLICE_ROWS)
    slice_rows = max(min(rows_per_task, _MAX_SLICE_BYTES // (8 * index.dimension)), 1)
    slice_counts = (
        max(math.ceil(size / slice_rows), 1) for size in index.partition_sizes
    )
    num_slices = constant_array(slice_counts, "int")[F.col("partition")]

    candidates = index.vectors.withColumns(
        {"slice": F.pmod(F.hash("vec_id"), num_slices), "is_query": F.lit(False)}
    )
    count_probes = partial(_probe_counts, np.array(index.partition_sizes), probes, k)
    routed_queries = (
        _route_vectors(
            filter_valid_vectors(queries, index.dimension),
            index.router,
            index.dimension,
            count_probes,
        )
        .withColumn("partition", F.explode("partition"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .withColumn("is_query", F.lit(True))
    )
    colocated = (
        candidates.unionByName(routed_queries)
        .repartition(num_tasks, "partition", "slice")
        .sortWithinPartitions("partition", "slice", "is_query")
    )
    scored = map_batches(
        colocated, partial(_score_slices, index.dimension, k), _CANDIDATE_SCHEMA
    )
    return _rank_candidates(scored, k)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Build an index and :func:`search` it with the fewest probes that reach ``target_recall``."""
    index = build_index(embeddings)
    recalls = recall_by_probes(index, queries, k)
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    logger.info(
        "%d of %d partitions give recall %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return search(index, queries, k, probes)


def _sample_vectors(
    vectors: DataFrame, size: int, dimension: int, seed: int
) -> _IdsAndVectors:
    """Sample up to ``size`` ids and vectors, pre-filtering by hash to limit data transfer."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(2**40)) / 2**40
    oversampled = vectors.where(sample_key * vectors.count() < 2 * size)
    return _ids_and_vectors(
        oversampled.orderBy(sample_key, "vec_id").limit(size).toArrow(), dimension
    )


def _ids_and_vectors(rows: pa.Table | pa.RecordBatch, dimension: int) -> _IdsAndVectors:
    components = np.asarray(pc.list_flatten(rows["embedding"]), np.float64)
    return np.asarray(rows["vec_id"]), components.reshape(-1, dimension)


def _route_vectors(
    vectors: DataFrame,
    router: Broadcast[Router],
    dimension: int,
    count_probes: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add a ``partition`` array of each vector's top partitions, sized by ``count_probes``."""

    def route_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rankings = router.value.ranking(_ids_and_vectors(batch, dimension)[1])
            counts = count_probes(rankings)
            top_partitions = rankings[np.arange(rankings.shape[1]) < counts[:, None]]
            partition_lists = pa.ListArray.from_arrays(
                lengths_to_bounds(counts), top_partitions
            )
            yield batch["vec_id"], batch["embedding"], partition_lists

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {vector_type}, partition array<int>"
    return map_batches(vectors, route_batches, schema)


def _probe_counts(
    sizes: np.ndarray, probes: int, k: int, rankings: np.ndarray
) -> np.ndarray:
    """Return each query's probe count: ``probes``, or more if needed to cover ``k`` other rows."""
    insufficient_probes = np.count_nonzero(sizes[rankings].cumsum(axis=1) <= k, axis=1)
    return np.minimum(np.maximum(insufficient_probes + 1, probes), len(sizes))


def _top_k_matches(k: int, *match_sets: _Matches) -> _Matches:
    """Return the top ``k`` matches per query in rank order, deduplicated by vector id."""
    query_id, vec_id, score = map(np.concatenate, zip(*match_sets))
    pair_order = np.lexsort((-score, vec_id, query_id))
    distinct = pair_order[run_starts(query_id[pair_order], vec_id[pair_order])]
    ranked = distinct[np.lexsort((-score[distinct], query_id[distinct]))]
    starts = run_starts(query_id[ranked])
    top_k = ranked[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(ranked)), k))
    ]
    return _Matches(query_id[top_k], vec_id[top_k], score[top_k])


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[_Matches]:
    """Yield the exact top ``k`` matches among ``vectors``, one block of queries at a time.

    A matrix product selects the candidates. Its rounding error depends on row position, so they are
    rescored by summing components in a fixed order, which gives equal vectors equal scores.
    """
    # Keep extra candidates so that duplicate ids cannot displace other vectors.
    num_candidates = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    max_component = np.abs(vectors).max()
    block_size = max(_SCORES_PER_MATMUL // len(vec_ids), 1)
    for start in range(0, len(query_ids), block_size):
        ids = query_ids[start : start + block_size]
        block = queries[start : start + block_size]
        is_not_self = ids[:, None] != vec_ids
        scores = np.where(is_not_self, block @ vectors.T, -np.inf)
        tolerance = 1e-12 * max_component * np.abs(block).sum(axis=1)
        threshold = (
            np.partition(scores, -num_candidates, axis=1)[:, -num_candidates]
            - tolerance
        )
        rows, columns = np.nonzero(is_not_self & (scores >= threshold[:, None]))
        exact_scores = np.zeros(len(rows))
        for query_components, vector_components in zip(block.T, vectors.T):
            exact_scores += query_components[rows] * vector_components[columns]
        yield _top_k_matches(k, _Matches(ids[rows], vec_ids[columns], exact_scores))


def _to_candidate_columns(matches: _Matches) -> Columns:
    """Group matches into one row per query, with arrays of vector ids and scores."""
    starts = run_starts(matches.query_id)
    offsets = np.append(starts, len(matches.query_id)).astype(np.int32)
    list_columns = (pa.ListArray.from_arrays(offsets, values) for values in matches[1:])
    return matches.query_id[starts], *list_columns


def _score_all(
    tried: Broadcast[_IdsAndVectors], k: int, batches: Batches
) -> Iterator[Columns]:
    query_ids, queries = tried.value
    top_k = _NO_MATCHES
    for batch in batches:
        vec_ids, vectors = _ids_and_vectors(batch, queries.shape[1])
        top_k = _top_k_matches(
            k, top_k, *_exact_knn(query_ids, queries, vec_ids, vectors, k)
        )
    yield _to_candidate_columns(top_k)


def _score_slices(dimension: int, k: int, batches: Batches) -> Iterator[Columns]:
    """Buffer each slice's vectors, which must arrive first, then score its queries as a stream."""
    for _, runs in groupby(_iter_sorted_runs(batches), key=itemgetter(0)):
        vector_batches = []
        for _, is_query, rows in runs:
            if not is_query:
                vector_batches.append(rows)
            elif vector_batches:
                candidates = _ids_and_vectors(
                    pa.Table.from_batches(vector_batches), dimension
                )
                matches = _exact_knn(*_ids_and_vectors(rows, dimension), *candidates, k)
                yield from map(_to_candidate_columns, matches)


def _iter_sorted_runs(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    for batch in batches:
        partition = batch["partition"].to_numpy()
        slice_id = batch["slice"].to_numpy()
        is_query = np.asarray(batch["is_query"])
        starts = run_starts(partition, slice_id, is_query)
        for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield (partition[start], slice_id[start]), is_query[start], batch.slice(
                start, length
            )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    schema = "query_id long, rank int, vec_id long, score double"
    return map_batches(by_query, partial(_merge_candidates, k), schema)


def _merge_candidates(k: int, batches: Batches) -> Iterator[Columns]:
    """Merge candidates, sorted by query, into the ranked top ``k`` for each query.

    Only the last query's top ``k`` are buffered between batches, however many slices it probed.
    """
    pending = _NO_MATCHES
    for batch in batches:
        query_id = np.repeat(
            batch["query_id"].to_numpy(), batch["vec_ids"].value_lengths()
        )
        flat_columns = (
            batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")
        )
        top_k = _top_k_matches(k, pending, _Matches(query_id, *flat_columns))
        last_query_start = np.searchsorted(top_k.query_id, query_id[-1])
        pending = _Matches(*(values[last_query_start:] for values in top_k))
        yield _with_ranks(_Matches(*(values[:last_query_start] for values in top_k)))
    yield _with_ranks(pending)


def _with_ranks(matches: _Matches) -> Columns:
    starts = np.searchsorted(matches.query_id, matches.query_id)
    return (
        matches.query_id,
        np.arange(len(starts)) - starts + 1,
        matches.vec_id,
        matches.score,
    )
