"""Streaming deduplication that stores each distinct version of a claim once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.dates import utc_date
from covermill.operators.joins import filter_by_keys
from covermill.sources.published import output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.tables import stream_table
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import (
    LOAD_DAY_COLUMN,
    append_batch,
    read_prior_rows_in_window,
)

CLAIM_VERSIONS_TABLE = "claim_versions"

_OUTPUT_COLUMNS = [
    "claim_id",
    "claim_uid",
    "population_id",
    "source_description",
    "empi_id",
    "claim_status",
    "incurred_from_date",
    "total_paid_charge",
    "loaded_at",
]


def run_stream_claim_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append incoming claim rows, dropping exact duplicates within and across batches.

    A duplicate may arrive at any time, so the state store would have to hold a second copy of the
    table forever. Each batch is anti-joined against the table instead. A duplicate has the same
    load time as its original, so only stored rows from the batch's load days need to be compared.
    """
    # Every batch has rows with a null load time. Assigning them all to one day would make each
    # batch scan all earlier files; any date that a duplicate shares with its original works.
    load_date = F.coalesce(utc_date("loaded_at"), "paid_date", "incurred_from_date")
    claims = stream_table(spark, data_dir, "claims")
    claims = claims.withColumn(LOAD_DAY_COLUMN, F.zeroifnull(F.unix_date(load_date)))
    empty_claims = create_empty_df(spark, claims.schema)
    versions_table = output_table(
        spark, output_dir, CLAIM_VERSIONS_TABLE, initial=empty_claims
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        existing_claims = read_prior_rows_in_window(
            versions_table, batch_df, batch_name
        )
        new_claims = filter_by_keys(batch_df.distinct(), existing_claims, "left_anti")
        append_batch(
            versions_table, new_claims.sortWithinPartitions(LOAD_DAY_COLUMN), batch_name
        )

    process_stream(claims, process_batch, versions_table, poll_seconds)
    return versions_table.read().select(_OUTPUT_COLUMNS)
