"""High fan-out transformations, partitioned by output size.

Adaptive query execution sizes tasks by input bytes, so a few rows that expand into millions would
end up in a single task. The shuffles here therefore use explicit partition counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.functions.nulls import all_not_null
from covermill.operators.changes import union_by_name
from covermill.operators.joins import HotKeys, get_shuffle_partitions
from covermill.sources.scratch import cached

_CELL = "_cell"
_CELLS_PER_PARTITION = 32
_MIN_ROWS_PER_CELL = 256

# Tasks hold the rows they count or join in memory, so the task count scales with the row count.
_ROWS_PER_TASK = 1_000_000

# Replicate rows in stages of these sizes to keep arrays small, even for very large counts.
_COPIES_PER_BATCH = 1 << 26
_COPIES_PER_CHUNK = 1 << 10


def expanding_join(
    facts: DataFrame, *others: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a many-to-many equi-join, spreading hot keys across partitions.

    Equivalent to ``facts.join(other, on, how)`` for each other table in turn. A key with a large
    output is partitioned into a grid with one axis per table. Each row is hashed to one position on
    its own axis and replicated along the rest, so every combination is joined in exactly one cell.

    The tables are evaluated twice, first to count their keys, and must have matching key types.
    The join uses the session's shuffle partition count, or one partition per million input rows if
    that is higher.

    Args:
        how: ``left`` or ``inner``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"an expanding join cannot be a {how} join")
    keys, tables = list(on), [facts, *others]
    with cached(_key_hashes(tables, keys)) as hashes:
        num_tasks = math.ceil(hashes.count() / _ROWS_PER_TASK)
        num_partitions = max(num_tasks, get_shuffle_partitions(facts))
        splits = (
            _split_by_key_frequency(hashes, num_partitions)
            if num_tasks > 1
            else [hashes]
        )
        sizes = [
            _key_sizes(split, len(tables), keeps_unmatched=how == "left")
            for split in splits
        ]
        strides = _grid_strides(
            union_by_name(*sizes), keys, len(tables), num_partitions
        )
    joined, *right_dfs = (
        _replicate_to_cells(df, strides, axis).repartition(num_partitions, *keys, _CELL)
        for axis, df in enumerate(tables)
    )
    for axis, df in enumerate(right_dfs, 1):
        # An axis is only split if it has rows, so an empty cell does not mean the key is unmatched.
        is_unsplit = strides[axis] == strides[axis + 1]
        flagged = df.withColumn("_matched", F.lit(True))
        joined = joined.join(flagged, [*keys, _CELL], how).where(
            F.col("_matched") | is_unsplit
        )
        joined = joined.drop("_matched")
    return joined.drop(_CELL)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, e.g. to restore duplicates after joining row counts."""

    def split_counts(counted: DataFrame, size: int) -> DataFrame:
        remaining = F.explode(F.sequence("_copies", F.lit(1), F.lit(-size)))
        exploded = counted.withColumn("_remaining", remaining)
        return exploded.withColumn("_copies", F.least("_remaining", F.lit(size))).drop(
            "_remaining"
        )

    counted = df.withColumn("_copies", num_copies.cast("long")).where(
        F.col("_copies") > 0
    )
    chunks = split_counts(split_counts(counted, _COPIES_PER_BATCH), _COPIES_PER_CHUNK)
    return split_counts(chunks.repartition(get_shuffle_partitions(df)), 1).drop(
        "_copies"
    )


def _key_hashes(tables: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Return the key hash and table axis of each row with non-null join keys."""
    key_hash = F.xxhash64(*keys).alias("_key")
    tagged = [
        df.where(all_not_null(*keys)).select(key_hash, F.lit(axis).alias("_axis"))
        for axis, df in enumerate(tables)
    ]
    return union_by_name(*tagged)


def _split_by_key_frequency(hashes: DataFrame, num_partitions: int) -> list[DataFrame]:
    """Split into hot-key rows, left unshuffled, and all other rows, repartitioned by key.

    Partial aggregation uses memory for every key a task reads, and a compressed file can hold many
    millions. It is therefore reserved for the few keys that would skew a shuffle partition.
    """
    is_hot = F.xxhash64("_key").isin(*HotKeys(hashes, ["_key"]).slices(["_key"]))
    return [
        hashes.where(is_hot),
        hashes.where(~is_hot).repartition(num_partitions, "_key"),
    ]


def _key_sizes(hashes: DataFrame, num_axes: int, keeps_unmatched: bool) -> DataFrame:
    """Count the input rows per axis and the output rows for each key that produces output."""
    fact_count, *other_counts = (
        F.count_if(F.col("_axis") == axis) for axis in range(num_axes)
    )
    counts = [
        fact_count,
        *(F.greatest(n, F.lit(int(keeps_unmatched))) for n in other_counts),
    ]
    sizes = hashes.groupBy("_key").agg(
        F.array(*counts).alias("_counts"),
        math.prod(counts, start=F.lit(1.0)).alias("_output"),
    )
    return sizes.where(F.col("_output") > 0)


def _grid_strides(
    sizes: DataFrame, keys: list[str], num_axes: int, num_partitions: int
) -> Column:
    """Return each key's strides: cumulative products of axis lengths, from 1 to the cell count."""
    with cached(sizes) as cached_sizes:
        total_rows = cached_sizes.agg(F.sum("_output")).first()[0] or 0
        num_cells = num_partitions * _CELLS_PER_PARTITION
        cell_size = max(total_rows / num_cells, _MIN_ROWS_PER_CELL)
        # Each hot key fills more than four cells, which bounds the number of rows collected.
        hot_keys = cached_sizes.where(F.col("_output") > 4 * cell_size).collect()

    single_cell = F.lit([1] * (num_axes + 1))
    if not hot_keys:
        return single_cell
    grids = {
        key_hash: list(
            accumulate(_axis_lengths(counts, size / cell_size), int.__mul__, initial=1)
        )
        for key_hash, counts, size in sorted(hot_keys, key=lambda row: -row[2])
    }
    strides_by_hash = F.map_from_arrays(
        constant_array(grids, "bigint"), constant_array(grids.values(), "array<int>")
    )
    key_hash = F.xxhash64(*keys)
    is_hot = all_not_null(*keys) & key_hash.isin(*grids)
    return F.when(is_hot, strides_by_hash[key_hash]).otherwise(single_cell)


def _axis_lengths(counts: Sequence[int], min_cells: float) -> list[int]:
    """Size the grid by doubling the axis with the most rows per position, minimizing replication."""
    lengths = [1] * len(counts)
    while math.prod(lengths) < min_cells:
        lengths[
            max(range(len(counts)), key=lambda axis: counts[axis] / lengths[axis])
        ] *= 2
    return lengths


def _replicate_to_cells(df: DataFrame, strides: Column, axis: int) -> DataFrame:
    """Replicate each row to every grid cell that shares its position on ``axis``."""
    grid = F.col("_strides")
    stride = grid[axis]
    next_stride = grid[axis + 1]
    num_cells = F.element_at(grid, -1)
    length = (next_stride / stride).cast("int")
    # The partition ID spreads out exact duplicates and is stable across task retries.
    position = F.pmod(F.hash(*df.columns, F.spark_partition_id()), length)
    replica = F.col("_copy")
    cell = replica % stride + position * stride + (replica - replica % stride) * length
    return (
        df.withColumn("_strides", strides)
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(0), (num_cells / length).cast("int") - 1)),
        )
        .select(*df.columns, cell.alias(_CELL))
    )
