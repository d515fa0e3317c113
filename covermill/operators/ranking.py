"""Ranking and surrogate key generation without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName
from covermill.functions.arrays import constant_array
from covermill.operators.joins import get_shuffle_partitions
from covermill.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the ``row_number`` limit in every task before the shuffle, so a group's final task
    receives at most ``n`` rows from each, regardless of the group's size.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        # Spark skips the limit pushdown above this threshold, so take the top n per slice first.
        num_slices = get_shuffle_partitions(df)
        slice_window = Window.partitionBy(
            *keys, F.pmod(F.hash(*df.columns), num_slices)
        ).orderBy(*order)
        df = df.withColumn(rank_col, F.row_number().over(slice_window)).where(
            F.col(rank_col) <= n
        )
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(group_window)).where(
        F.col(rank_col) <= n
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, first: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers in the given order.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized
    before the partition offsets are computed, so the numbers are stable across task retries.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of data size.
    partition_stats = (
        indexed.groupBy("_range").agg(F.count("*"), F.min("_position")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_number = first
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset = constant_array(offsets, "bigint")[F.col("_range")]
    return indexed.select(*df.columns, (F.col("_position") + offset).alias(output_col))


def assign_surrogate_keys(
    df: DataFrame, existing: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign consecutive positive keys, starting above the maximum ``key`` in ``existing``."""
    max_key = existing.agg(F.max(key)).first()[0] or 0
    return add_row_numbers(df, order, key, first=max(max_key, 0) + 1)
