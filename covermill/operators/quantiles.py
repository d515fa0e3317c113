"""Exact quantiles for low-cardinality values, such as days or rounded logarithms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the requested nearest-rank percentiles for each group.

    Nulls are ignored. Rows are first aggregated into a histogram, so a group's task processes only
    its distinct values, regardless of the row count.
    """
    histogram = df.where(F.col(column).isNotNull()).groupBy(*keys, column).count()
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy(column)),
            "total": F.sum("count").over(window),
        }
    )
    running_count = F.col("reached")
    total = F.col("total")
    return cumulative.groupBy(*keys).agg(
        F.max(total).alias("value_count"),
        *[
            F.min(
                F.when(running_count * 100 >= total * percentile, F.col(column))
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
