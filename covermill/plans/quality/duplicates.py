"""Detect services that were billed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, is_not_denied
from covermill.functions.nulls import all_not_null
from covermill.sources.tables import read_table

SERVICE_KEY = [
    *FEED_KEY,
    "empi_id",
    "form_type",
    "incurred_from_date",
    "total_billed_charge",
]


def duplicate_billing(claims: DataFrame) -> DataFrame:
    """Return services billed under multiple claim IDs, excluding replacement claims.

    A service is identified by person, form type, service date and billed amount. Repeated rows
    with the same claim ID do not count as duplicate billing.
    """
    original_claims = claims.where(
        is_not_denied()
        & F.col("replaces_claim_id").isNull()
        & (F.col("total_billed_charge") > 0)
        & all_not_null(*SERVICE_KEY, "claim_id")
    )
    return (
        original_claims.select(*SERVICE_KEY, "claim_id")
        .distinct()
        .groupBy(*SERVICE_KEY)
        .agg(
            F.count("*").alias("claim_count"),
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
        )
        .where(F.col("claim_count") > 1)
    )


def run_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that appear under more than one claim ID."""
    return duplicate_billing(read_table(spark, data_dir, "claims"))
