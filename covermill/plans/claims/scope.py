"""Filter claims to a reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import KNOWN_FORMS, has_form_type, in_population
from covermill.operators.joins import lookup_join
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_tables

# The type of member_info row that marks an exclusion.
EXCLUSION_INFO_TYPE = "CMS_ACO_EXCLUSION_REASON"

SCOPE_COLUMNS = [
    "population_id",
    "source_description",
    "incurred_from_month_id",
    "empi_id",
    "form_type",
    "claim_id",
    "claim_status",
    "total_paid_charge",
    "total_billed_charge",
    "adjudicated_payer_allowed_amount",
]


def filter_claims_in_scope(
    claims: DataFrame, member_info: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the population's medical and pharmacy claims incurred in the period and paid by the cutoff.

    Claims are dropped for the month in which the member's exclusion starts. This applies only if it
    starts on the first of the month; a mid-month exclusion keeps that month's claims in scope.
    """
    status = F.col("claim_status")
    period_claims = claims.where(
        in_population(settings.population_id)
        & has_form_type(*KNOWN_FORMS)
        & (status.isNull() | status.isin(*settings.claim_statuses))
        & F.col("incurred_from_month").between(settings.begin, settings.end)
        & (F.col("paid_date") <= settings.paid_through)
    ).select(SCOPE_COLUMNS)
    exclusions = (
        member_info.where(F.col("cms_member_info_type") == EXCLUSION_INFO_TYPE)
        .select(
            "empi_id",
            F.col("effective_period_start_dt_id").alias("incurred_from_month_id"),
        )
        .distinct()
    )
    scoped_claims = lookup_join(
        period_claims, exclusions, on=exclusions.columns, how="left_anti"
    )
    return scoped_claims.select(SCOPE_COLUMNS)


def run_claims_in_scope(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """List claims in the reporting period, omitting those of newly excluded members."""
    return filter_claims_in_scope(
        *read_tables(spark, data_dir, "claims", "member_info"), settings
    )
