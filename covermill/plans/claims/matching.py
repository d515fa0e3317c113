"""Match claims to enrollment in the month of service and classify unmatched claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    MED,
    PERSON_MONTH_KEY,
    RX,
    benefit_group,
    covers_benefit_group,
    benefit_group_column,
    in_feeds,
    is_not_denied,
)
from covermill.functions.dates import month_ids
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.operators.joins import HotKeys, lookup_join
from covermill.plans.enrollment.eligibility import (
    is_allowed_member,
    is_allowed_plan,
    deduplicate_benefits,
    get_eligible_roster,
    normalize_roster,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_tables

# Match outcomes, indexed by the number of consecutive eligibility checks a roster row passes.
_ROSTER_OUTCOMES = ["wrong_benefit", "excluded_plan", "excluded_member", "enrolled"]


def prepare_non_denied_claims(claims: DataFrame) -> DataFrame:
    """Filter out denied claims and add ``month_date_id`` and ``benefit_group`` for matching."""
    return claims.where(is_not_denied()).withColumns(
        {
            "month_date_id": F.col("incurred_from_month_id"),
            "benefit_group": benefit_group(),
        }
    )


def aggregate_monthly_coverage(eligible_roster: DataFrame) -> DataFrame:
    """Count the distinct benefits covering medical and pharmacy claims per person and month."""
    return (
        deduplicate_benefits(
            eligible_roster.where(covers_benefit_group(MED) | covers_benefit_group(RX))
        )
        .groupBy(*PERSON_MONTH_KEY)
        .agg(
            *[
                F.count_if(covers_benefit_group(group)).alias(f"{group}_benefits")
                for group in (MED, RX)
            ]
        )
    )


def with_enrollment_match_count(
    claims: DataFrame, coverage: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``matching_rows``, the number of enrollment rows that cover each claim.

    Enrollment is aggregated before the join, so claims do not fan out when a person appears in
    multiple feeds.
    """
    match_count = F.zeroifnull(benefit_group_column(F.col("benefit_group"), "benefits"))
    joined = lookup_join(claims, coverage, on=PERSON_MONTH_KEY, hot=hot_keys)
    return joined.select(*claims.columns, match_count.alias("matching_rows"))


def split_matchable(
    claims: DataFrame, is_reported: Column
) -> tuple[DataFrame, DataFrame]:
    """Split claims into matchable and unmatchable rows.

    Claims from unreported feeds or with a null ``empi_id`` skip the join and get ``matching_rows`` 0.
    """
    is_matchable = is_reported & F.col("empi_id").isNotNull()
    unmatchable = claims.where(~is_matchable.eqNullSafe(True))
    return claims.where(is_matchable), unmatchable.withColumn(
        "matching_rows", F.lit(0).cast("long")
    )


def enrolled_flag() -> Column:
    return (F.col("matching_rows") > 0).cast("int").alias("member_enrolled_ind")


def match_claims_to_enrollment(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return all non-denied claims, flagged by whether an eligible benefit covers them."""
    output_columns = [
        "claim_id",
        "claim_uid",
        "population_id",
        "source_description",
        "empi_id",
        "incurred_from_month_id",
        "form_type",
    ]
    matchable, unmatchable = split_matchable(
        prepare_non_denied_claims(claims).select(
            *output_columns, "month_date_id", "benefit_group"
        ),
        in_feeds(settings.population_id, settings.sources),
    )
    coverage = aggregate_monthly_coverage(
        get_eligible_roster(member_months, settings, settings.sources)
    )
    matched = with_enrollment_match_count(matchable, coverage).unionByName(unmatchable)
    return matched.select(*output_columns, enrolled_flag(), "matching_rows")


def _aggregate_paid_by_person_month(
    claims: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Total claim rows and paid amounts per person, month and benefit group for reported feeds."""
    return (
        prepare_non_denied_claims(claims)
        .where(in_feeds(settings.population_id, settings.sources))
        .groupBy(*PERSON_MONTH_KEY, "benefit_group")
        .agg(F.count("*").alias("claim_rows"), F.sum("total_paid_charge").alias("paid"))
    )


def summarize_unenrolled_claim_reasons(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Total claim rows and paid amounts by source, month and reason for being unenrolled.

    If a person has multiple roster rows, the reason comes from the row that passes the most
    eligibility checks. Covered claims are included as ``enrolled`` so that the totals reconcile.
    """

    def count_checks_passed(group: str) -> Column:
        benefit_ok = covers_benefit_group(group)
        plan_ok = covers_benefit_group(group) & is_allowed_plan(settings)
        return (
            F.when(plan_ok & is_allowed_member(), 3)
            .when(plan_ok, 2)
            .when(benefit_ok, 1)
            .otherwise(0)
        )

    months = month_ids(settings.begin, settings.end)
    best_matches = (
        normalize_roster(member_months)
        .groupBy(*PERSON_MONTH_KEY)
        .agg(
            *[
                F.max(count_checks_passed(group)).alias(f"{group}_passed")
                for group in (MED, RX)
            ]
        )
    )
    checks_passed = benefit_group_column(F.col("benefit_group"), "passed")
    reason = (
        F.when(F.col("empi_id").isNull(), "no_person")
        .when(F.col("benefit_group").isNull(), "other_form")
        .when(checks_passed.isNull(), "not_on_roster")
        .otherwise(F.lit(_ROSTER_OUTCOMES)[checks_passed])
    )
    return (
        _aggregate_paid_by_person_month(claims, settings)
        .where(F.col("month_date_id").between(months[0], months[-1]))
        .join(best_matches, PERSON_MONTH_KEY, "left")
        .groupBy("source_description", "month_date_id", reason.alias("reason"))
        .agg(
            F.sum("claim_rows").alias("claim_rows"),
            sum_or_zero("paid").cast("double").alias("paid_amount"),
        )
    )


def enrollment_overlaps(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Find person-months with overlapping benefits and how much they inflate the claim metrics."""
    overlaps = (
        aggregate_monthly_coverage(
            get_eligible_roster(member_months, settings, settings.sources)
        )
        .where(all_not_null(*PERSON_MONTH_KEY))
        .withColumn("benefit_group", F.explode(F.lit([MED, RX])))
        .withColumn(
            "enrollment_rows", benefit_group_column(F.col("benefit_group"), "benefits")
        )
        .where(F.col("enrollment_rows") > 1)
    )
    paid_totals = _aggregate_paid_by_person_month(claims, settings)
    overstated_paid = F.zeroifnull("paid") * (F.col("enrollment_rows") - 1)
    return overlaps.join(
        paid_totals, [*PERSON_MONTH_KEY, "benefit_group"], "left"
    ).select(
        "source_description",
        "empi_id",
        "month_date_id",
        "benefit_group",
        "enrollment_rows",
        F.zeroifnull("claim_rows").alias("claim_rows"),
        overstated_paid.cast("double").alias("overstated_paid"),
    )


def run_claim_enrollment_match(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Flag each claim by whether the member was covered in the month of service."""
    claims, member_months = read_tables(spark, data_dir, "claims", "member_months")
    return match_claims_to_enrollment(claims, member_months, settings)


def run_unenrolled_claim_reasons(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Break down unenrolled claims by the reason they have no matching enrollment."""
    claims, member_months = read_tables(spark, data_dir, "claims", "member_months")
    return summarize_unenrolled_claim_reasons(claims, member_months, settings)


def run_enrollment_overlaps(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """List overlapping enrollment and the resulting double-counted paid amounts."""
    claims, member_months = read_tables(spark, data_dir, "claims", "member_months")
    return enrollment_overlaps(claims, member_months, settings)
