"""Maintain a table of each claim's latest version."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators.upserts import UpsertTable, append_missing
from covermill.sources.published import output_table
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import read_table

CURRENT_CLAIMS_TABLE = "current_claims"
UNIDENTIFIED_CLAIMS_TABLE = "unidentified_claims"

# Columns that determine a claim's latest version, in order of precedence.
VERSION_ORDER_COLUMNS = [
    "loaded_at",
    "total_paid_charge",
    "claim_status",
    "incurred_from_date",
]

DEMO_BATCH_CUTOFF = datetime(2000, 1, 1, tzinfo=UTC)


def current_claims(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Open the upsert table that stores the full row of each claim's latest version."""
    table = output_table(spark, output_dir, CURRENT_CLAIMS_TABLE)
    return UpsertTable(table, ["claim_uid"], VERSION_ORDER_COLUMNS)


def merge_claim_batch(batch: DataFrame, output_dir: str) -> None:
    """Upsert a batch of claim rows into the current claims table.

    A stored claim is replaced only by a newer version, so the merge is idempotent and batches may
    arrive out of order. Rows without a ``claim_uid`` cannot be identified and are quarantined.
    """
    spark = batch.sparkSession
    has_claim_uid = F.isnotnull("claim_uid")
    quarantine = output_table(spark, output_dir, UNIDENTIFIED_CLAIMS_TABLE)
    append_missing(quarantine, batch.where(~has_claim_uid))
    current_claims(spark, output_dir).upsert(batch.where(has_claim_uid))


def run_claims_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEMO_BATCH_CUTOFF,
) -> DataFrame:
    """Upsert the claims loaded before ``cutoff``, then the rest, and return the latest versions."""
    output_dir = resolve_output_dir(spark, output_dir)
    claims = read_table(spark, data_dir, "claims")
    is_before_cutoff = F.col("loaded_at") < cutoff
    for batch_filter in (is_before_cutoff, ~is_before_cutoff | F.isnull("loaded_at")):
        merge_claim_batch(claims.where(batch_filter), output_dir)
    return (
        current_claims(spark, output_dir)
        .read()
        .select("claim_uid", *VERSION_ORDER_COLUMNS)
    )
