"""Detect outliers in each feed's monthly claim volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, KNOWN_FORMS, has_form_type
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table

_SERIES_KEY = [*FEED_KEY, "form_type"]

BASELINE_MONTHS = 6
MIN_BASELINE_MONTHS = 4

# A month is flagged if it deviates from its baseline by both this fraction and this many Poisson
# standard deviations (the square root of the count). Neither threshold alone suits all feed sizes.
MIN_RELATIVE_DEVIATION = 0.25
MIN_DEVIATION_SCORE = 3


def feed_volume_outliers(claims: DataFrame) -> DataFrame:
    """Return service months with a ``drop`` or ``spike`` in claim rows, per feed and form type.

    The baseline is the median of the non-empty months among the previous six. At least four are
    required, so an isolated date does not start a series. Empty months count as 0, up to the last
    month in which any series with a baseline has claims, so a feed that stops early is detected.
    """
    month = F.col("month")
    row_count = F.col("claim_rows")
    baseline = F.col("baseline_rows")
    prior_count = F.when(F.col("months_later") > 0, F.col("count"))
    has_history = F.count(prior_count) >= MIN_BASELINE_MONTHS
    monthly_volumes = materialize(
        claims.where(
            has_form_type(*KNOWN_FORMS) & all_not_null(*FEED_KEY, "incurred_from_date")
        )
        .groupBy(*_SERIES_KEY, F.trunc("incurred_from_date", "month").alias("month"))
        .count()
        .withColumn(
            "months_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MONTHS)))
        )
        .groupBy(*_SERIES_KEY, F.add_months(month, "months_later").alias("month"))
        .agg(
            sum_or_zero(F.when(prior_count.isNull(), F.col("count"))).alias(
                "claim_rows"
            ),
            F.when(has_history, F.median(prior_count)).alias("baseline_rows"),
        )
        .where(baseline.isNotNull())
    )
    last_month = monthly_volumes.where(row_count > 0).agg(F.max(month)).scalar()
    tolerance = F.greatest(
        baseline * MIN_RELATIVE_DEVIATION, F.sqrt(baseline + 1) * MIN_DEVIATION_SCORE
    )
    outliers = monthly_volumes.where(
        (month <= last_month) & (F.abs(row_count - baseline) > tolerance)
    )
    return outliers.withColumn(
        "finding", F.when(row_count < baseline, "drop").otherwise("spike")
    )


def run_feed_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial or duplicate loads that a check for empty months would miss."""
    return feed_volume_outliers(read_table(spark, data_dir, "claims"))
