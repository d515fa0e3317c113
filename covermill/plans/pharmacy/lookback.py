"""Reports on the time between a pharmacy claim and the member's last professional visit.

Prescriptions normally follow a visit. Many pharmacy claims without one suggest that a source's
professional claims are incomplete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    FEED_KEY,
    PERSON_KEY,
    PHARMACY,
    PROFESSIONAL,
    has_form_type,
)
from covermill.functions.numbers import ratio, rounded_ratio, sum_or_zero
from covermill.operators.expansion import expanding_join
from covermill.operators.joins import HotKeys, lookup_join
from covermill.plans.pharmacy.timeline import (
    SERVICE_DATE_COLUMN,
    PERSON_DAY_KEY,
    pharmacy_claims,
    build_pharmacy_timeline,
    filter_recent_claims,
    get_trailing_period,
    filter_professional_visits,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table

_REPORT_KEY = ["source_description", "population_id"]


def _count_claims_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("rx_claims")))


def _percentage_columns(buckets: dict[str, Column], total: Column) -> list[Column]:
    return [
        rounded_ratio(count, total, 2).alias(f"{name}_perc")
        for name, count in buckets.items()
    ]


def _rx_claim_columns() -> list[Column | str]:
    return [
        *_REPORT_KEY,
        F.col("claim_uid").alias("rx_claim"),
        "empi_id",
        F.col(SERVICE_DATE_COLUMN).alias("rx_incurred_from_date"),
    ]


def rx_lookback_quality(claims: DataFrame, settings: ReportSettings) -> DataFrame:
    """Compute per-source shares of look-backs with a visit within a year, an older visit or none.

    Each look-back is a (pharmacy claim, prior visit date) pair, as returned by
    :func:`compute_rx_lookback_gaps`, and ``total_p_claims`` counts these pairs. A claim can thus be
    counted many times, and is excluded if the member has only later visits. Shares are fractions.
    Use :func:`summarize_rx_lookback_by_claim` to count each claim exactly once.
    """
    buckets = {
        "within_year": F.sum(F.col("rx_claims") * F.col("recent_visits")),
        "not_within_year": F.sum(F.col("rx_claims") * F.col("older_visits")),
        "no_p_claim": _count_claims_where(F.col("all_visits") == 0),
    }
    total = sum(buckets.values())
    return (
        build_pharmacy_timeline(filter_recent_claims(claims, settings))
        .groupBy(*_REPORT_KEY)
        .agg(*_percentage_columns(buckets, total), total.alias("total_p_claims"))
        .where(F.col("total_p_claims") > 0)
    )


def summarize_rx_lookback_by_claim(
    claims: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count pharmacy claims per source by latest prior visit: within a year, older or none."""
    has_recent_visit = F.col("recent_visits") > 0
    has_older_visit = F.col("older_visits") > 0
    buckets = {
        "within_year": _count_claims_where(has_recent_visit),
        "not_within_year": _count_claims_where(~has_recent_visit & has_older_visit),
        "no_p_claim": _count_claims_where(~has_recent_visit & ~has_older_visit),
    }
    total = F.sum("rx_claims")
    return (
        build_pharmacy_timeline(filter_recent_claims(claims, settings))
        .groupBy(*_REPORT_KEY)
        .agg(
            total.alias("rx_claims"),
            *[count.alias(f"{name}_count") for name, count in buckets.items()],
            *_percentage_columns(buckets, total),
        )
    )


def rx_lookback_monthly_trend(claims: DataFrame) -> DataFrame:
    """Count pharmacy claims with no visit in the past year by feed and month, over all history."""
    return (
        build_pharmacy_timeline(claims)
        .groupBy(*FEED_KEY, F.trunc(SERVICE_DATE_COLUMN, "month").alias("month"))
        .agg(
            F.sum("rx_claims").alias("rx_claims"),
            _count_claims_where(F.col("recent_visits") == 0).alias(
                "unsupported_claims"
            ),
        )
        .withColumn("unsupported_share", ratio("unsupported_claims", "rx_claims"))
    )


def compute_rx_lookback_gaps(claims: DataFrame, settings: ReportSettings) -> DataFrame:
    """Compute the days between each recent pharmacy claim and each of the member's prior visits.

    If the member has no visits at all, the claim gets one row with a null gap. Visits are grouped
    by date before the join, so a claim yields at most one row per day of the trailing period.
    """
    recent_claims = filter_recent_claims(claims, settings)
    visit_days = (
        filter_professional_visits(recent_claims)
        .groupBy(*PERSON_KEY, F.col(SERVICE_DATE_COLUMN).alias("visit_date"))
        .agg(F.count_distinct("claim_uid").alias("visit_claims"))
    )
    claim_visit_pairs = expanding_join(
        pharmacy_claims(recent_claims), visit_days, on=PERSON_KEY
    )
    gap_days = F.datediff(SERVICE_DATE_COLUMN, "visit_date")
    start_date, end_date = get_trailing_period(PROFESSIONAL, settings)
    return claim_visit_pairs.where(gap_days.isNull() | (gap_days >= 0)).select(
        *_rx_claim_columns(),
        gap_days.alias("date_diff"),
        F.zeroifnull("visit_claims").alias("p_claim_count"),
        F.lit(start_date).alias("begindaterange"),
        F.lit(end_date).alias("enddaterange"),
    )


def find_rx_last_professional_visit(
    claims: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Join recent pharmacy claims to the member's last visit and past-year count of visit days."""
    recent_claims = filter_recent_claims(claims, settings)
    hot_keys = HotKeys(recent_claims.where(has_form_type(PHARMACY)), PERSON_DAY_KEY)
    timeline = build_pharmacy_timeline(recent_claims)
    return lookup_join(
        pharmacy_claims(recent_claims), timeline, on=PERSON_DAY_KEY, hot=hot_keys
    ).select(
        *_rx_claim_columns(),
        "last_visit_date",
        "last_visit_uid",
        F.datediff(SERVICE_DATE_COLUMN, "last_visit_date").alias("days_since_visit"),
        F.zeroifnull("recent_visits").alias("visit_days_in_year"),
    )


def run_rx_lookback_quality(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Report per-source match rates between pharmacy claims and prior professional claims."""
    return rx_lookback_quality(read_table(spark, data_dir, "claims"), settings)


def run_rx_lookback_by_claim(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Report look-back results with each pharmacy claim in exactly one bucket."""
    return summarize_rx_lookback_by_claim(
        read_table(spark, data_dir, "claims"), settings
    )


def run_rx_lookback_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly share of unsupported pharmacy claims for all populations."""
    return rx_lookback_monthly_trend(read_table(spark, data_dir, "claims"))


def run_rx_lookback_gaps(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Return the visit-to-claim gaps, in days, underlying the look-back report."""
    return compute_rx_lookback_gaps(read_table(spark, data_dir, "claims"), settings)


def run_rx_last_professional_visit(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Join each pharmacy claim to the most recent prior professional claim."""
    return find_rx_last_professional_visit(
        read_table(spark, data_dir, "claims"), settings
    )
