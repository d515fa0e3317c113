"""The distribution of paid amounts per service line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, is_not_denied
from covermill.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def approx_paid_percentiles(claim_lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of paid amounts on non-denied lines, per feed.

    Each task builds partial quantile summaries and only those are shuffled, so skew toward one
    feed is not a problem. Every estimate is a value present in the data.
    """
    paid = F.col("paid_amount")
    estimates = F.percentile_approx(
        paid.cast("double"), list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        claim_lines.where(is_not_denied("service_status") & paid.isNotNull())
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("line_rows"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def run_approx_paid_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the paid amount per service line."""
    return approx_paid_percentiles(read_table(spark, data_dir, "claim_lines"))
