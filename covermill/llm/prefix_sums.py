"""Distributed prefix sums: global offsets without moving all rows to a single partition.

In the first pass, each task computes 0-based local offsets and the rows are materialized. The
second pass adds the totals of the preceding partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array


def partition_offset(df: DataFrame, partition_col: str, size_col: str) -> Column:
    """Return, for each row, the sum of ``size_col`` over all rows with a lower ``partition_col``.

    ``df`` must be materialized so that rows cannot change partitions between passes. One total per
    first-pass task is collected to the driver.
    """
    totals = dict(df.groupBy(partition_col).agg(F.sum(size_col)).collect())
    ordered_totals = (totals.get(i, 0) for i in range(max(totals, default=0)))
    return constant_array(accumulate(ordered_totals, initial=0), "bigint")[
        F.col(partition_col)
    ]
