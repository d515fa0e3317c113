"""Distinguish new enrollment from missing data for pharmacy claims with no prior visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, PERSON_KEY, in_population
from covermill.functions.dates import month_number
from covermill.functions.numbers import ratio, sum_or_zero
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.plans.enrollment.spans import find_consecutive_month_spans
from covermill.plans.pharmacy.timeline import (
    SERVICE_DATE_COLUMN,
    build_pharmacy_timeline,
    filter_recent_claims,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_tables


def rx_lookback_by_coverage(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count recent pharmacy claims with no visit in the past year, by length of enrollment.

    ``coverage`` is ``full_year`` if the member was continuously enrolled in the claim month and the
    previous twelve, ``part_year`` for a shorter span, and ``not_enrolled`` if not enrolled in the
    claim month. Only ``full_year`` suggests missing claims: other members' visits may have been
    billed elsewhere.
    """
    population_roster = normalize_roster(member_months).where(
        in_population(settings.population_id)
    )
    spans = find_consecutive_month_spans(population_roster, PERSON_KEY).alias("run")
    timeline = build_pharmacy_timeline(filter_recent_claims(claims, settings)).alias(
        "day"
    )
    claim_month = month_number(SERVICE_DATE_COLUMN)
    key_conditions = [F.col(f"day.{key}") == F.col(f"run.{key}") for key in PERSON_KEY]
    coverage = (
        F.when(F.isnull("first"), "not_enrolled")
        .when(claim_month - F.col("first") >= 12, "full_year")
        .otherwise("part_year")
    )
    unsupported_count = F.when(F.col("recent_visits") == 0, F.col("rx_claims"))
    return (
        timeline.join(
            spans,
            [*key_conditions, claim_month.between(F.col("first"), F.col("last"))],
            "left",
        )
        .groupBy(*[f"day.{key}" for key in FEED_KEY], coverage.alias("coverage"))
        .agg(
            F.sum("rx_claims").alias("rx_claims"),
            sum_or_zero(unsupported_count).alias("unsupported_claims"),
        )
        .withColumn("unsupported_share", ratio("unsupported_claims", "rx_claims"))
    )


def run_rx_lookback_by_coverage(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Break down the look-back check by continuous enrollment over the past year."""
    claims, member_months = read_tables(spark, data_dir, "claims", "member_months")
    return rx_lookback_by_coverage(claims, member_months, settings)
