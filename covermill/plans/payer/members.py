"""Medical and pharmacy member counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    FEED_KEY,
    MEDICAL_BENEFIT,
    PHARMACY_MEMBER_BENEFIT,
    has_benefit_type,
)
from covermill.plans.enrollment.eligibility import get_eligible_roster
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table

MEMBER_COUNT_KEY = [*FEED_KEY, "payer", "month_date_id"]

# Maps each member count column to the benefit type a member must have to be counted.
MEMBER_COUNTS = {
    "medical_member_months": MEDICAL_BENEFIT,
    "pharmacy_member_months": PHARMACY_MEMBER_BENEFIT,
}


def get_payer_roster(member_months: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the eligible enrollment rows used by the payer reports."""
    return get_eligible_roster(member_months, settings, settings.enrollment_sources)


def count_members(roster: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct medical and pharmacy members in the roster, grouped by ``keys``.

    Pre-aggregating to one row of flags per member gives both counts in one pass; two distinct
    counts in the same aggregation would shuffle every row twice.
    """
    member_flags = roster.groupBy(*keys, "empi_id").agg(
        *[
            F.bool_or(has_benefit_type(pattern)).alias(name)
            for name, pattern in MEMBER_COUNTS.items()
        ]
    )
    has_empi_id = F.col("empi_id").isNotNull()
    return member_flags.groupBy(*keys).agg(
        *[F.count_if(has_empi_id & F.col(name)).alias(name) for name in MEMBER_COUNTS]
    )


def member_month_counts(
    member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Count members per source, payer and month. A member can count under several payers."""
    return count_members(get_payer_roster(member_months, settings), MEMBER_COUNT_KEY)


def run_member_month_counts(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Count each payer's medical and pharmacy members by source and month."""
    return member_month_counts(read_table(spark, data_dir, "member_months"), settings)
