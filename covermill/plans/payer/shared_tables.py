"""Claim and payer metrics tables shared across populations and exposed as SQL views."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from covermill.functions.claim_codes import in_population
from covermill.plans.claims.metrics import (
    CLAIM_METRICS_INPUTS,
    CLAIM_METRICS_TABLE,
    claim_metrics,
)
from covermill.plans.payer.monthly_run import payer_metrics
from covermill.plans.payer.pmpm import PAYER_METRICS_TABLE
from covermill.plans.populations import read_population_rows, publish_population
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import read_tables

CLAIM_METRICS_VIEW = "shared_claim_metrics"
PAYER_METRICS_VIEW = "shared_payer_metrics"

DEMO_RERUN = replace(
    DEMO_REPORT,
    begin=date(1999, 3, 1),
    end=date(2000, 12, 1),
    as_of=datetime(2001, 2, 1, tzinfo=UTC),
)


def run_population_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    claim_view: str = CLAIM_METRICS_VIEW,
    payer_view: str = PAYER_METRICS_VIEW,
) -> DataFrame:
    """Overwrite one population's rows in both shared tables and return the payer table.

    Only that population's claims are read, and other populations' rows and files are unchanged.
    The tables are exposed as catalog views with the given names, each updated atomically.
    """
    claims, claim_lines, member_months, utilization = read_tables(
        spark, data_dir, *CLAIM_METRICS_INPUTS, "utilization"
    )
    output_dir = resolve_output_dir(spark, output_dir)
    population_id = settings.population_id
    population_claims = claims.where(in_population(population_id))

    claim_table = output_table(spark, output_dir, CLAIM_METRICS_TABLE, view=claim_view)
    metrics = claim_metrics(population_claims, claim_lines, member_months, settings)
    stored_metrics = read_population_rows(
        publish_population(claim_table, metrics, population_id), population_id
    )

    payer_table = output_table(spark, output_dir, PAYER_METRICS_TABLE, view=payer_view)
    payer_df = payer_metrics(member_months, stored_metrics, utilization, settings)
    publish_population(payer_table, payer_df, population_id)
    return spark.table(payer_view)


def run_shared_metrics_tables(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    rerun_settings: ReportSettings = DEMO_RERUN,
    output_dir: str | None = None,
    claim_view: str = CLAIM_METRICS_VIEW,
    payer_view: str = PAYER_METRICS_VIEW,
) -> DataFrame:
    """Load the shared tables for all populations, then rerun one with ``rerun_settings``.

    The initial load makes one pass over the inputs and produces the same rows as running each
    population separately.
    """
    output_args = resolve_output_dir(spark, output_dir), claim_view, payer_view
    run_population_metrics(
        spark, data_dir, replace(settings, population_id=None), *output_args
    )
    return run_population_metrics(spark, data_dir, rerun_settings, *output_args)
