"""Idempotent micro-batch sinks whose cost scales with the batch size, not the table's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.operators.joins import estimate_size_bytes
from covermill.sources.published import PublishedTable

LOAD_DAY_COLUMN = "load_day"

MAX_PARTS = 64


def append_batch(table: PublishedTable, batch_df: DataFrame, batch_name: str) -> None:
    """Write a batch as a separate part, which is overwritten if the batch is replayed.

    When the table exceeds ``MAX_PARTS``, the smallest quarter of the prior parts is compacted.
    This bounds the number of directories no matter how long the stream runs.
    """
    table.publish_part(batch_df, batch_name)
    if len(table.parts) > MAX_PARTS:
        prior_parts = [part for part in table.parts if part != batch_name]
        prior_parts.sort(key=lambda part: estimate_size_bytes(table.read([part])))
        table.merge_parts(prior_parts[: MAX_PARTS // 4])


def add_to_totals(
    table: PublishedTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    batch_name: str,
) -> None:
    """Add a batch's sums to a small table of running totals, exactly once.

    The totals and the batch name are published together, so a replayed batch can be detected.
    """
    if batch_name in table.parts:
        # A stateful stream commits its state only when the batch is evaluated.
        increments_df.write.format("noop").mode("append").save()
        return
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments_df.dtypes
        if name not in keys
    ]
    table.publish(
        table.read().unionByName(increments_df).groupBy(*keys).agg(*sum_exprs),
        batch_name,
    )


def read_prior_rows_in_window(
    table: PublishedTable, batch_df: DataFrame, batch_name: str, margin_days: int = 0
) -> DataFrame:
    """Read rows from prior batches within ``margin_days`` of any ``load_day`` in ``batch_df``.

    The distinct days have low cardinality, so they are collected and pushed down as a filter.
    Rows arrive roughly in load-time order, so the scan skips nearly all historical data.
    """
    prior_parts = [part for part in table.parts if part != batch_name]
    if not prior_parts:
        return batch_df.limit(0)
    load_days = [
        row[0] for row in batch_df.select(LOAD_DAY_COLUMN).distinct().collect()
    ]
    window_days = {
        day + offset
        for day in load_days
        for offset in range(-margin_days, margin_days + 1)
    }
    return table.read(prior_parts).where(F.col(LOAD_DAY_COLUMN).isin(*window_days))
