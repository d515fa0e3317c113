"""Detect person IDs with a suspiciously large share of service lines, such as placeholder IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.sources.tables import read_table

# A frequent-items sketch overcounts by at most about 3 * total rows / capacity. A capacity of
# this factor times one_in keeps the error under half of the reporting threshold.
_SKETCH_CAPACITY_FACTOR = 10

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def approx_heavy_claimants(claim_lines: DataFrame, one_in: int) -> DataFrame:
    """Return persons with at least ``1 / one_in`` of all lines, and their estimated line counts.

    Only fixed-size sketches are shuffled, regardless of person cardinality. Counts are never
    underestimated, so there are no false negatives, but persons somewhat below the threshold may
    be included.
    """
    max_items_tracked = F.lit(one_in * _SKETCH_CAPACITY_FACTOR)
    top_k = F.lit(one_in * 2)
    partial_sketches = (
        claim_lines.where(F.isnotnull("empi_id"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "empi_id", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    # Group by a constant so empty input yields no rows; a global aggregate would merge zero sketches.
    top_claimants = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("lines").alias("total_lines"),
    )
    return top_claimants.select(
        F.inline("top").alias("empi_id", "approx_lines"), "total_lines"
    ).where(F.col("approx_lines") * one_in >= F.col("total_lines"))


def run_approx_heavy_claimants(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find person IDs with a large share of all service lines (at least 1 in 1000 by default)."""
    return approx_heavy_claimants(read_table(spark, data_dir, "claim_lines"), one_in)
