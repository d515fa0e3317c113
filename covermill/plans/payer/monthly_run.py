"""The monthly pipeline: publish claim metrics, then build the final payer table from them."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY
from covermill.plans.claims.metrics import (
    CLAIM_METRICS_INPUTS,
    CLAIM_METRICS_TABLE,
    claim_metrics,
)
from covermill.plans.payer.pmpm import PAYER_METRICS_TABLE, compute_payer_pmpm
from covermill.plans.payer.updates import (
    with_admissions,
    with_uncovered_claims,
    with_visits,
)
from covermill.plans.populations import (
    get_population_metadata,
    read_population_rows,
    publish_population,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import read_tables

logger = logging.getLogger(__name__)

# Maps each table to its month column and medical paid amount column.
_CONTROL_COLUMNS = {
    CLAIM_METRICS_TABLE: ("month_date_id", "hdr_ttl_paid_med"),
    PAYER_METRICS_TABLE: ("month", "medical_total_paid_amount"),
}


def payer_metrics(
    member_months: DataFrame,
    stored_claim_metrics: DataFrame,
    utilization: DataFrame,
    settings: ReportSettings,
) -> DataFrame:
    """Build the base payer table and apply all three updates in a single query plan."""
    return (
        compute_payer_pmpm(member_months, stored_claim_metrics, settings)
        .transform(with_admissions, utilization, settings)
        .transform(with_visits, utilization, settings)
        .transform(with_uncovered_claims, stored_claim_metrics, settings)
    )


def publish_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: ReportSettings,
    *,
    stop_after_claims: bool = False,
) -> None:
    """Publish the population's claim and payer metrics, skipping steps this run has completed.

    The run ID is a hash of the input path and the settings, including the run timestamp.
    Restarting after a stop or failure therefore runs only the remaining steps, while a different
    timestamp starts a new run. All inputs are validated before anything is written.

    Args:
        stop_after_claims: Stop once the claim metrics are published, for example to review them
            before the payer table is built from them.
    """
    claims, claim_lines, member_months, utilization = read_tables(
        spark, data_dir, *CLAIM_METRICS_INPUTS, "utilization"
    )
    run_id = (
        "run-" + hashlib.sha256(repr((data_dir, settings)).encode()).hexdigest()[:16]
    )
    logger.info("starting or resuming %s as of %s", run_id, settings.as_of.isoformat())

    population_id = settings.population_id
    claim_table = output_table(spark, output_dir, CLAIM_METRICS_TABLE)
    if get_population_metadata(claim_table, population_id).get("run") != run_id:
        metrics = claim_metrics(claims, claim_lines, member_months, settings)
        publish_population(claim_table, metrics, population_id, run=run_id)
    if stop_after_claims:
        return

    payer_table = output_table(spark, output_dir, PAYER_METRICS_TABLE)
    if get_population_metadata(payer_table, population_id).get("run") != run_id:
        stored_metrics = read_population_rows(claim_table, population_id)
        payer_df = payer_metrics(member_months, stored_metrics, utilization, settings)
        publish_population(payer_table, payer_df, population_id, run=run_id)


def compute_control_totals(
    spark: SparkSession, output_dir: str, table: str
) -> DataFrame:
    """Return a stored table's row, month and snapshot counts and medical paid total per feed."""
    month_col, medical_paid_col = _CONTROL_COLUMNS[table]
    stored_metrics = output_table(spark, output_dir, table).read()
    return stored_metrics.groupBy(F.lit(table).alias("table_name"), *FEED_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(month_col).alias("month_count"),
        F.count_distinct("snapshot_dt_tm").alias("snapshot_count"),
        F.sum(F.col(medical_paid_col).cast("decimal(28,2)"))
        .cast("double")
        .alias("medical_paid"),
    )


def run_payer_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the monthly pipeline and return the population's final payer table."""
    output_dir = resolve_output_dir(spark, output_dir)
    publish_monthly_metrics(spark, data_dir, output_dir, settings)
    table = output_table(spark, output_dir, PAYER_METRICS_TABLE)
    return read_population_rows(table, settings.population_id)


def run_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    *,
    stop_after_claims: bool = False,
) -> DataFrame:
    """Run the monthly pipeline one table at a time and return control totals for its output.

    The run stops once the claim metrics are published. Unless ``stop_after_claims`` is set, it is
    then restarted and resumes using only persisted state.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    publish_monthly_metrics(
        spark, data_dir, output_dir, settings, stop_after_claims=True
    )
    claim_totals = compute_control_totals(spark, output_dir, CLAIM_METRICS_TABLE)
    if stop_after_claims:
        return claim_totals
    publish_monthly_metrics(spark, data_dir, output_dir, settings)
    return claim_totals.union(
        compute_control_totals(spark, output_dir, PAYER_METRICS_TABLE)
    )
