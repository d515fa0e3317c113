"""Per member per month (PMPM) cost by payer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    FEED_KEY,
    MED,
    MEDICAL_BENEFIT,
    PERSON_MONTH_KEY,
    RX,
    has_benefit_type,
    in_feeds,
)
from covermill.functions.dates import date_from_id
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import rounded_ratio, sum_or_zero
from covermill.plans.claims.matching import prepare_non_denied_claims
from covermill.plans.claims.metrics import run_claim_metrics, snapshot_metadata_columns
from covermill.plans.payer.members import count_members, get_payer_roster
from covermill.plans.payer.utilization import filter_by_enrollment_flag
from covermill.plans.populations import read_population_rows, publish_population
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.tables import read_table, read_tables

PAYER_METRICS_TABLE = "payer_metrics"
PAYER_KEY = [*FEED_KEY, "payer", "month"]

_AMOUNTS = ("paid", "allowed", "billed")
_BENEFIT_GROUPS = {"medical": MED, "pharmacy": RX}

# Columns initialized to zero, mapped to their data types. The updates populate the counts and the
# length of stay. The rates remain zero because utilization cannot be attributed to payers.
_ZERO_COLUMNS = {
    "claim_count_for_persons_with_no_coverage": "bigint",
    "claim_line_count_for_persons_with_no_coverage": "bigint",
    "accountable_provider_visit_count": "bigint",
    "accountable_provider_visits_per_1000_mbr_yrs": "double",
    "acute_admit_count": "bigint",
    "acute_days": "bigint",
    "acute_avg_los": "double",
    "acute_admits_per_1000_mbr_yrs": "double",
    "acute_days_per_1000_mbr_yrs": "double",
    "er_admit_count": "bigint",
    "er_admits_per_1000_mbr_yrs": "double",
    "non_specialist_visit_count": "bigint",
    "non_specialist_visits_per_1000_mbr_yrs": "double",
    "specialist_visit_count": "bigint",
    "specialist_visits_per_1000_mbr_yrs": "double",
}


def select_monthly_metrics(
    claim_metrics: DataFrame, member_enrolled_ind: int
) -> DataFrame:
    """Filter claim metrics by enrollment flag and convert the month ID to the payer date key."""
    return (
        filter_by_enrollment_flag(claim_metrics, member_enrolled_ind)
        .withColumn("month", date_from_id("month_date_id"))
        .drop("month_date_id")
    )


def compute_payer_pmpm(
    member_months: DataFrame, claim_metrics: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Build the base payer table from enrollment and one snapshot of the claim metrics.

    Claims have no payer column, so each payer's PMPM is the source-level total divided by that
    payer's member count. Amounts must not be summed across payers; use
    :func:`compute_payer_attributed_pmpm` for additive amounts. A benefit's PMPM is null in months
    when it has no members.
    """
    roster = get_payer_roster(member_months, settings).withColumn(
        "month", date_from_id("month_date_id")
    )
    null_string = F.lit(None).cast("string")
    return (
        count_members(roster, PAYER_KEY)
        .join(select_monthly_metrics(claim_metrics, 1), [*FEED_KEY, "month"], "left")
        .select(
            *snapshot_metadata_columns(settings),
            F.lit(settings.platform).alias("platform"),
            "source_description",
            "payer",
            null_string.alias("plan"),
            "month",
            *_cost_columns("medical"),
            *_cost_columns("pharmacy"),
            *[
                F.lit(0).cast(data_type).alias(name)
                for name, data_type in _ZERO_COLUMNS.items()
            ],
            null_string.alias("benefit_type"),
            "population_id",
            *[
                F.col(f"svc_ttl_{amount}_{group}").alias(
                    f"{benefit}_service_{amount}_amount"
                )
                for benefit, group in _BENEFIT_GROUPS.items()
                for amount in _AMOUNTS
            ],
        )
    )


def _cost_columns(benefit: str) -> list[Column]:
    """Return the member count, header total, PMPM and claim count columns for a benefit."""
    group = _BENEFIT_GROUPS[benefit]
    member_count = F.col(f"{benefit}_member_months")
    totals = {amount: F.col(f"hdr_ttl_{amount}_{group}") for amount in _AMOUNTS}
    return [
        member_count,
        *[
            total.alias(f"{benefit}_total_{amount}_amount")
            for amount, total in totals.items()
        ],
        *[
            rounded_ratio(total, member_count, 2).alias(f"{benefit}_{amount}_pmpm")
            for amount, total in totals.items()
        ],
        F.col(f"total_{group}_claim_count").alias(f"{benefit}_claim_count"),
        F.col(f"total_{group}_claim_line_count").alias(f"{benefit}_claim_line_count"),
    ]


def compute_payer_attributed_pmpm(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute medical PMPM, attributing each claim to the member's payer for that month.

    A member enrolled with several payers is attributed to the one whose name sorts first.
    """
    member_payers = (
        get_payer_roster(member_months, settings)
        .where(has_benefit_type(MEDICAL_BENEFIT) & all_not_null(*PERSON_MONTH_KEY))
        .groupBy(*PERSON_MONTH_KEY)
        .agg(F.min("payer").alias("payer"))
    )
    member_costs = (
        prepare_non_denied_claims(claims)
        .where(in_feeds(settings.population_id, settings.enrollment_sources))
        .where(F.col("benefit_group") == MED)
        .groupBy(*PERSON_MONTH_KEY)
        .agg(F.count("*").alias("claim_rows"), F.sum("total_paid_charge").alias("paid"))
    )
    total_paid = sum_or_zero("paid")
    return (
        member_payers.join(member_costs, PERSON_MONTH_KEY, "left")
        .groupBy("source_description", "payer", "month_date_id")
        .agg(
            F.count("*").alias("member_months"),
            sum_or_zero("claim_rows").alias("claim_rows"),
            total_paid.cast("double").alias("paid_amount"),
            rounded_ratio(total_paid, F.count("*"), 2).alias("paid_pmpm"),
        )
    )


def run_payer_pmpm(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the claim metrics, then build and publish the base payer table from them."""
    stored_metrics = run_claim_metrics(spark, data_dir, settings, output_dir)
    base_df = compute_payer_pmpm(
        read_table(spark, data_dir, "member_months"), stored_metrics, settings
    )
    table = output_table(spark, output_dir, PAYER_METRICS_TABLE)
    publish_population(table, base_df, settings.population_id)
    return read_population_rows(table, settings.population_id)


def run_payer_attributed_pmpm(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Compute medical PMPM by payer, with paid amounts that are additive across payers."""
    claims, member_months = read_tables(spark, data_dir, "claims", "member_months")
    return compute_payer_attributed_pmpm(claims, member_months, settings)
