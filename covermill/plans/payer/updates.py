"""Update the base payer table with admissions, visits and uncovered claims.

Each update joins on population, source and month, so all payers of a source get the same values.
Matched rows are overwritten, even with nulls, and unmatched rows keep their zero defaults.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, FEED_MONTH_KEY, in_feeds
from covermill.functions.dates import month_id
from covermill.operators.changes import update_from
from covermill.plans.claims.metrics import CLAIM_METRICS_TABLE
from covermill.plans.payer.pmpm import (
    PAYER_KEY,
    PAYER_METRICS_TABLE,
    select_monthly_metrics,
    run_payer_pmpm,
)
from covermill.plans.payer.utilization import (
    VISIT_COUNTS,
    aggregate_admissions,
    aggregate_encounters,
    filter_by_enrollment_flag,
)
from covermill.plans.populations import read_population_rows, publish_population
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import read_table

_OUTPUT_COLUMNS = [*PAYER_KEY, "medical_member_months", "medical_paid_pmpm"]
_ADMISSION_COLUMNS = [
    "acute_admit_count",
    "acute_days",
    "acute_avg_los",
    "er_admit_count",
]

# Maps each no-coverage column to the claim metric whose medical and pharmacy values it sums.
_NO_COVERAGE_COLUMNS = {
    "claim_count_for_persons_with_no_coverage": "claim_count",
    "claim_line_count_for_persons_with_no_coverage": "claim_line_count",
}


def _with_enrolled_totals(payer: DataFrame, rollup: DataFrame) -> DataFrame:
    with_month_id = payer.withColumn("month_date_id", month_id("month"))
    return update_from(
        with_month_id, filter_by_enrollment_flag(rollup, 1), FEED_MONTH_KEY
    ).drop("month_date_id")


def with_admissions(
    payer: DataFrame, utilization: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Populate enrolled members' admissions, acute days and length of stay for all sources."""
    return _with_enrolled_totals(payer, aggregate_admissions(utilization, settings))


def with_visits(
    payer: DataFrame, utilization: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Populate enrolled members' visit counts, for the claim sources only."""
    source_utilization = utilization.where(
        in_feeds(settings.population_id, settings.sources)
    )
    return _with_enrolled_totals(
        payer, aggregate_encounters(source_utilization, settings)
    )


def with_uncovered_claims(
    payer: DataFrame, claim_metrics: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Populate claim and line counts for people without coverage, for the claim sources only."""
    count_columns = [
        (F.col(f"total_med_{metric}") + F.col(f"total_rx_{metric}")).alias(name)
        for name, metric in _NO_COVERAGE_COLUMNS.items()
    ]
    uncovered = select_monthly_metrics(claim_metrics, 0).where(
        in_feeds(settings.population_id, settings.sources)
    )
    join_keys = [*FEED_KEY, "month"]
    return update_from(payer, uncovered.select(*join_keys, *count_columns), join_keys)


def _update_stored_payer_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings,
    output_dir: str | None,
    update: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update the population's stored payer rows, building its base rows first if none exist."""
    output_dir = resolve_output_dir(spark, output_dir)
    population_id = settings.population_id
    partitions = output_table(spark, output_dir, PAYER_METRICS_TABLE).parts
    if not partitions or population_id not in (None, *partitions):
        run_payer_pmpm(spark, data_dir, settings, output_dir)
    table = output_table(spark, output_dir, PAYER_METRICS_TABLE)
    publish_population(
        table, update(read_population_rows(table, population_id)), population_id
    )
    return read_population_rows(table, population_id)


def run_payer_admissions(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write admissions to the stored payer table and return the updated columns."""
    utilization = read_table(spark, data_dir, "utilization")
    update = partial(with_admissions, utilization=utilization, settings=settings)
    updated = _update_stored_payer_metrics(
        spark, data_dir, settings, output_dir, update
    )
    return updated.select(*_OUTPUT_COLUMNS, *_ADMISSION_COLUMNS)


def run_payer_visits(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write visit counts to the stored payer table and return the updated columns."""
    utilization = read_table(spark, data_dir, "utilization")
    update = partial(with_visits, utilization=utilization, settings=settings)
    updated = _update_stored_payer_metrics(
        spark, data_dir, settings, output_dir, update
    )
    return updated.select(*_OUTPUT_COLUMNS, *VISIT_COUNTS)


def run_payer_uncovered_claims(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write no-coverage counts to the stored payer table and return the updated columns."""
    output_dir = resolve_output_dir(spark, output_dir)

    def update(payer: DataFrame) -> DataFrame:
        stored_metrics = output_table(spark, output_dir, CLAIM_METRICS_TABLE).read()
        return with_uncovered_claims(payer, stored_metrics, settings)

    updated = _update_stored_payer_metrics(
        spark, data_dir, settings, output_dir, update
    )
    return updated.select(*_OUTPUT_COLUMNS, *_NO_COVERAGE_COLUMNS)
