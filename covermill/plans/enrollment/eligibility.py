"""Enrollment eligibility filters for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import in_feeds
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table


def normalize_roster(member_months: DataFrame) -> DataFrame:
    """Rename enrollment columns to match those used by claims and reports."""
    return member_months.withColumnsRenamed(
        {"claim_source_description": "source_description", "payer_name": "payer"}
    )


def is_allowed_plan(settings: ReportSettings) -> Column:
    """Check that the plan name is neither null nor excluded."""
    plan = F.col("plan_name")
    return plan.isNotNull() & ~plan.isin(*settings.excluded_plans)


def is_allowed_member() -> Column:
    """Check that the member is not excluded; a null exclusion flag fails the filter."""
    return F.col("cms_exclusion_ind") != 1


def get_eligible_roster(
    member_months: DataFrame, settings: ReportSettings, sources: Sequence[str] | None
) -> DataFrame:
    """Return roster rows in the reporting period with an allowed plan and member.

    Rows are filtered to the configured population and the given sources. If ``sources`` is None,
    all populations and sources are included.
    """
    roster = normalize_roster(member_months).where(
        F.col("month").between(settings.begin, settings.end)
        & is_allowed_plan(settings)
        & is_allowed_member()
    )
    return (
        roster
        if sources is None
        else roster.where(in_feeds(settings.population_id, sources))
    )


def deduplicate_benefits(eligible_roster: DataFrame) -> DataFrame:
    """Deduplicate to one row per member, month, enrollment feed and benefit for claim matching."""
    return eligible_roster.select(
        "population_id",
        "enrollment_source_description",
        "source_description",
        "benefit_type",
        "month_date_id",
        "empi_id",
    ).distinct()


def get_eligible_member_months(
    member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return deduplicated eligible enrollment for the configured population and claim sources."""
    benefits = deduplicate_benefits(
        get_eligible_roster(member_months, settings, settings.sources)
    )
    return benefits.withColumnRenamed("source_description", "claim_source_description")


def run_eligible_member_months(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """List the enrollment rows that claims are matched against."""
    return get_eligible_member_months(
        read_table(spark, data_dir, "member_months"), settings
    )
