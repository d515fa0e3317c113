"""Monthly totals and rates of admissions and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_MONTH_KEY, in_population
from covermill.functions.numbers import ratio, rounded_ratio
from covermill.plans.claims.metrics import METRICS_KEY
from covermill.plans.payer.members import count_members, get_payer_roster
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table, read_tables

VISIT_COUNTS = [
    "accountable_provider_visit_count",
    "non_specialist_visit_count",
    "specialist_visit_count",
]

# Maps each rate per 1,000 member years to the rollup column used as its numerator.
RATES = {
    "acute_admits_per_1000_mbr_yrs": "acute_admit_count",
    "acute_days_per_1000_mbr_yrs": "acute_days",
    "er_admits_per_1000_mbr_yrs": "er_admit_count",
    "accountable_provider_visits_per_1000_mbr_yrs": "accountable_provider_visit_count",
    "non_specialist_visits_per_1000_mbr_yrs": "non_specialist_visit_count",
    "specialist_visits_per_1000_mbr_yrs": "specialist_visit_count",
}
MONTHS_IN_1000_YEARS = 12_000.0


def _aggregate_utilization(
    utilization: DataFrame, settings: ReportSettings, kind: str, *measures: Column
) -> DataFrame:
    in_scope = (F.col("kind") == kind) & in_population(settings.population_id)
    return utilization.where(in_scope).groupBy(*METRICS_KEY).agg(*measures)


def aggregate_admissions(utilization: DataFrame, settings: ReportSettings) -> DataFrame:
    """Aggregate the population's admissions by source, month and enrollment flag.

    Average length of stay is the unweighted mean of the input rows' averages, not total days
    divided by admissions.
    """
    return _aggregate_utilization(
        utilization,
        settings,
        "admission",
        F.sum("acute_count").alias("acute_admit_count"),
        F.sum("acute_days_total").alias("acute_days"),
        rounded_ratio(F.sum("acute_days_avg"), F.count("acute_days_avg"), 1).alias(
            "acute_avg_los"
        ),
        F.sum("ed_admit_to_ip_count").alias("er_admit_count"),
    )


def aggregate_encounters(utilization: DataFrame, settings: ReportSettings) -> DataFrame:
    """Aggregate the population's visits by source, month and enrollment flag."""
    return _aggregate_utilization(
        utilization,
        settings,
        "encounter",
        *[F.sum(name).alias(name) for name in VISIT_COUNTS],
    )


def filter_by_enrollment_flag(
    metrics: DataFrame, member_enrolled_ind: int
) -> DataFrame:
    """Filter monthly metrics to enrolled (1) or unenrolled (0) rows and drop the flag column."""
    return metrics.where(F.col("member_enrolled_ind") == member_enrolled_ind).drop(
        "member_enrolled_ind"
    )


def utilization_per_1000(
    member_months: DataFrame, utilization: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Compute enrolled members' admissions, days and visits per 1,000 medical member years.

    Rates are per source and month. Utilization has no payer column, so members are counted across
    payers.
    """
    roster = get_payer_roster(member_months, settings).where(
        F.col("month_date_id").isNotNull()
    )
    rates = [
        ratio(F.col(count_col) * MONTHS_IN_1000_YEARS, "medical_member_months").alias(
            rate_col
        )
        for rate_col, count_col in RATES.items()
    ]
    return (
        count_members(roster, FEED_MONTH_KEY)
        .join(
            filter_by_enrollment_flag(aggregate_admissions(utilization, settings), 1),
            FEED_MONTH_KEY,
            "left",
        )
        .join(
            filter_by_enrollment_flag(aggregate_encounters(utilization, settings), 1),
            FEED_MONTH_KEY,
            "left",
        )
        .select("source_description", "month_date_id", "medical_member_months", *rates)
    )


def run_admission_rollup(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Aggregate the population's hospital admissions and acute days by month."""
    return aggregate_admissions(read_table(spark, data_dir, "utilization"), settings)


def run_encounter_rollup(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Aggregate the population's visits by month and provider type."""
    return aggregate_encounters(read_table(spark, data_dir, "utilization"), settings)


def run_utilization_per_1000(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Compute admissions, acute days and visits per 1,000 member years."""
    member_months, utilization = read_tables(
        spark, data_dir, "member_months", "utilization"
    )
    return utilization_per_1000(member_months, utilization, settings)
