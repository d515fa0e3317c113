"""Retroactive additions, corrections and terminations of enrollment.

Each change targets an enrollment key: one month of a member's benefit in one enrollment feed. The
valid change with the highest ID replaces all roster rows for its key, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.nulls import all_not_null
from covermill.operators.joins import lookup_join, bloom_filter_by_keys
from covermill.operators.upserts import append_missing, deduplicate_by_rank
from covermill.sources.published import PublishedTable, output_table
from covermill.sources.schemas import SCHEMAS

CHANGE_LOG_TABLE = "accepted_enrollment_changes"
INVALID_CHANGES_TABLE = "invalid_enrollment_changes"

UPSERT, DELETE = "upsert", "delete"
ENROLLMENT_KEY = [
    "empi_id",
    "month_date_id",
    "population_id",
    "claim_source_description",
    "enrollment_source_description",
    "benefit_type",
]

_ROSTER_COLUMNS = SCHEMAS["member_months"].names


def is_valid_change() -> Column:
    return all_not_null(*ENROLLMENT_KEY, "action") & F.col("action").isin(
        UPSERT, DELETE
    )


def apply_roster_changes(member_months: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the valid ``changes`` to the roster. Nulls in an upsert overwrite existing values."""
    valid = changes.where(is_valid_change()).select(
        "change_id", "action", *_ROSTER_COLUMNS
    )
    changed_keys = valid.select(ENROLLMENT_KEY).distinct()
    unchanged = lookup_join(
        member_months.select(_ROSTER_COLUMNS),
        changed_keys,
        on=ENROLLMENT_KEY,
        how="left_anti",
    )
    upserts = deduplicate_by_rank(valid, ENROLLMENT_KEY, ["change_id"]).where(
        F.col("action") == UPSERT
    )
    return upserts.select(_ROSTER_COLUMNS).unionByName(unchanged)


def open_change_log(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Open the deduplicated log of valid changes, stored as one part per batch."""
    return output_table(spark, output_dir, CHANGE_LOG_TABLE)


def ingest_changes(batch: DataFrame, output_dir: str) -> None:
    """Append new valid changes to the change log and quarantine new invalid ones."""
    spark = batch.sparkSession
    quarantine = output_table(spark, output_dir, INVALID_CHANGES_TABLE)
    append_missing(quarantine, batch.where(~is_valid_change()))
    log = open_change_log(spark, output_dir)
    changes = batch.where(is_valid_change())
    if log.version:
        seen_ids = bloom_filter_by_keys(
            log.read().select("change_id"), changes.select("change_id")
        )
        changes = changes.join(seen_ids, "change_id", "left_anti").select(batch.columns)
    log.append_if_any(changes)
