"""Range-partition records into shards of nearly equal size using sampled splitters.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
many more ranges than there are shards. Exact range sizes are then computed, oversized ranges are
resampled and split again, and consecutive ranges are merged into shards.

Only built-in Spark expressions are used. The driver collects a few rows per range, and the number
of ranges depends on the parameters and the shuffle partition count, not on the data.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.llm.corpus import unique_column_name
from covermill.operators.joins import get_shuffle_partitions
from covermill.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16
_RANGES_PER_TASK = 4
_MAX_RANGES = 100_000

# A range is oversized if, excluding its largest record, it exceeds the target size by this factor.
_MAX_RANGE_LOAD_FACTOR = 2


class _RangeStats(NamedTuple):
    """Exact range statistics. For ``largest``, records with equal key and identity count as one."""

    size: int = 0
    rows: int = 0
    largest: int = 0


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Column,
    size: Column,
    identity: Column,
    tolerance: float = 0.004,
    key_tolerance: float = 0.02,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns.

    Shards and slots are ordered by ``key``, then ``identity``, with nulls first. Records with the
    same key share a shard unless that would cause too much skew, in which case they are split.
    Duplicate rows get consecutive slots. Existing ``shard`` and ``slot`` columns are replaced.
    Small inputs may leave some shards empty.

    Args:
        key: Integer or string sort key.
        size: Integer weight to balance by. Nulls and values below 1 count as 1.
        identity: Integer or string tiebreaker for records with the same key.
        tolerance: Allowed relative deviation from the mean shard size, excluding unavoidable skew
            from individual large records. Must be increased for thousands of shards.
        key_tolerance: A shard boundary may shift by up to this fraction of the mean size, or by
            the size of the largest record, to keep a key's records together.
    """
    min_tolerance = shards * _MAX_RANGE_LOAD_FACTOR / _MAX_RANGES
    if shards < 1 or tolerance < min_tolerance:
        raise ValueError(
            f"expected a shard or more, and a tolerance of at least {min_tolerance}"
        )
    sort_key = F.struct(key.alias("key"), identity.alias("identity"))
    weights_df = materialize(
        df.groupBy(sort_key.alias("place")).agg(
            F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size"),
            F.count("*").alias("rows"),
        )
    )
    num_tasks = get_shuffle_partitions(df)
    target_ranges = max(
        math.ceil(shards * _MAX_RANGE_LOAD_FACTOR / tolerance),
        num_tasks * _RANGES_PER_TASK,
    )
    splitters, ranges = _find_splitters(weights_df, target_ranges)

    key_boundaries = [
        i + 1 for i, splitter in enumerate(splitters) if splitter["identity"] is None
    ]
    shard_ids = _assign_ranges(ranges, shards, key_boundaries, key_tolerance)
    range_col = unique_column_name(df, "range")
    task_col = unique_column_name(df, "task")
    range_id = F.col(range_col)
    bucketed_df = df.withColumn(
        range_col, _range_number(sort_key, splitters, weights_df)
    ).withColumn(
        task_col, constant_array(_assign_ranges(ranges, num_tasks), "int")[range_id]
    )
    rank = F.row_number().over(
        Window.partitionBy(task_col, range_col).orderBy(sort_key)
    )
    slot_offset = constant_array(_range_slot_offsets(ranges, shard_ids), "bigint")[
        range_id
    ]
    shard_columns = {
        "shard": constant_array(shard_ids, "int")[range_id],
        "slot": slot_offset + rank - 1,
    }
    return (
        bucketed_df.repartitionById(num_tasks, task_col)
        .withColumns(shard_columns)
        .drop(range_col, task_col)
    )


def document_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_document_shards(docs_df: DataFrame, path: str, shards: int) -> DataFrame:
    """Write documents as Parquet to new ``path/shard=N`` directories and read them back.

    The shard key is a hash of the text, which shuffles the corpus and co-locates identical texts.
    Shards are balanced by :func:`document_size`; see :func:`assign_shards` for edge cases.
    """
    sharded_df = assign_shards(
        docs_df, shards, F.xxhash64("text"), document_size(), F.col("doc_id")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _find_splitters(
    weights_df: DataFrame, target_ranges: int
) -> tuple[list[dict], list[_RangeStats]]:
    """Return splitters that leave no range oversized, along with each range's statistics."""
    splitters: list[dict] = []
    for attempt in count():
        bucketed_df = weights_df.withColumn(
            "range", _range_number(F.col("place"), splitters, weights_df)
        )
        ranges = _compute_range_stats(bucketed_df, len(splitters) + 1)
        target_size = max(sum(stats.size for stats in ranges) / target_ranges, 1)
        is_oversized = [
            stats.size - stats.largest > _MAX_RANGE_LOAD_FACTOR * target_size
            for stats in ranges
        ]
        if not any(is_oversized):
            return splitters, ranges
        oversized_df = bucketed_df.where(
            constant_array(is_oversized, "boolean")[F.col("range")]
        )
        sample = _weighted_sample(
            oversized_df, target_size / _SAMPLES_PER_RANGE, seed=attempt
        )
        new_splitters = {
            range_id: list(_quantiles(list(rows), ranges[range_id].size / target_size))
            for range_id, rows in groupby(sample, key=lambda row: row.range)
        }
        splitters = [
            splitter
            for range_id in range(len(ranges))
            for splitter in [
                *new_splitters.get(range_id, ()),
                *splitters[range_id : range_id + 1],
            ]
        ]


def _compute_range_stats(bucketed_df: DataFrame, num_ranges: int) -> list[_RangeStats]:
    ranges = [_RangeStats()] * num_ranges
    totals_df = bucketed_df.groupBy("range").agg(
        F.sum("size"), F.sum("rows"), F.max("size")
    )
    for range_id, *stats in totals_df.collect():
        ranges[range_id] = _RangeStats(*stats)
    return ranges


def _weighted_sample(bucketed_df: DataFrame, interval: float, seed: int) -> list[Row]:
    """Return a sorted, weighted sample of about one record per ``interval`` units of size."""
    uniform = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(2**40)) / 2**40
    sample_df = bucketed_df.where(uniform * interval < F.col("size")).select(
        "place", "range", F.greatest("size", F.lit(interval)).alias("weight")
    )
    # Sort the bounded sample in a single task; a global sort would scan all weights twice.
    sorted_df = sample_df.repartition(1).sortWithinPartitions("place")
    return sorted_df.withColumn(
        "place", F.to_json("place", {"ignoreNullFields": "false"})
    ).collect()


def _quantiles(sample: Sequence[Row], num_parts: float) -> Iterator[dict]:
    """Yield splitters that divide the sample into about ``num_parts`` ranges of equal weight."""
    target_weight = sum(row.weight for row in sample) / math.ceil(num_parts)
    weighted_keys = [(json.loads(row.place), row.weight) for row in sample]
    range_weight = 0.0
    for key, group in groupby(weighted_keys, key=lambda item: item[0]["key"]):
        records = list(group)
        is_hot_key = sum(weight for _, weight in records[1:]) > target_weight
        for i, (sort_key, weight) in enumerate(records):
            if (
                range_weight
                and range_weight + weight / 2 > target_weight
                and (i == 0 or is_hot_key)
            ):
                # A null identity sorts first, so that splitter keeps the key's records together.
                yield sort_key if i else {"key": key, "identity": None}
                range_weight = 0.0
            range_weight += weight


def _range_number(
    sort_key: Column, splitters: Sequence[dict], weights_df: DataFrame
) -> Column:
    """Count the splitters less than or equal to ``sort_key`` using binary search."""
    if not splitters:
        return F.lit(0)
    bounds = constant_array(
        splitters, weights_df.schema["place"].dataType.simpleString()
    )
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        constant_array(steps, "int"),
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step - 1) <= sort_key, low + step
        ).otherwise(low),
    )


def _assign_ranges(
    ranges: Sequence[_RangeStats],
    num_parts: int,
    preferred: Sequence[int] = (),
    tolerance: float = 0,
) -> list[int]:
    """Assign consecutive ranges to partitions, balancing sizes as evenly as the ranges allow.

    A partition starts at a ``preferred`` range if one is close enough to its ideal boundary.
    """
    starts = list(accumulate((stats.size for stats in ranges), initial=0))
    preferred_starts = [starts[i] for i in preferred]
    mean_size = starts[-1] / num_parts
    max_shift = max(tolerance * mean_size, *(stats.largest for stats in ranges))
    bounds = []
    for ideal in (mean_size * part for part in range(1, num_parts)):
        bound = _nearest_value(preferred_starts or starts, ideal)
        bounds.append(
            bound if abs(bound - ideal) <= max_shift else _nearest_value(starts, ideal)
        )
    bounds.sort()
    return [bisect_right(bounds, start) for start in starts[:-1]]


def _nearest_value(sorted_values: Sequence[int], target: float) -> int:
    index = bisect_left(sorted_values, target)
    return min(
        sorted_values[max(index - 1, 0) : index + 1],
        key=lambda value: abs(value - target),
    )


def _range_slot_offsets(
    ranges: Sequence[_RangeStats], shard_ids: Sequence[int]
) -> Iterator[int]:
    rows_in_shard = Counter()
    for stats, shard in zip(ranges, shard_ids):
        yield rows_in_shard[shard]
        rows_in_shard[shard] += stats.rows
