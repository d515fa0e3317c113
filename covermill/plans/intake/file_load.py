"""Load claim extract files, storing valid rows and quarantining invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import CLAIM_KEY, KNOWN_FORMS, has_form_type
from covermill.functions.dates import month_id
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.sources.delimited import CORRUPT_RECORD_COLUMN, stream_extracts
from covermill.sources.published import output_table
from covermill.sources.schemas import SCHEMAS, create_empty_df
from covermill.sources.scratch import cached, resolve_output_dir
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import append_batch

ACCEPTED_TABLE = "loaded_claims"
QUARANTINE_TABLE = "quarantined_claims"
ACCEPTED = "accepted"


def validation_result() -> Column:
    """Return the first validation rule that a claim row fails, or ``accepted`` if all pass."""
    rules = {
        "unreadable": F.isnull(CORRUPT_RECORD_COLUMN),
        "missing_key": all_not_null(*CLAIM_KEY),
        "unknown_form": has_form_type(*KNOWN_FORMS),
        "bad_month": F.col("incurred_from_month_id") == month_id("incurred_from_date"),
    }
    failures = [
        F.when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    ]
    return F.coalesce(*failures, F.lit(ACCEPTED))


def summarize_load(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compute control totals per source and validation result to reconcile with the sender's."""
    return (
        union_by_name(accepted.withColumn("verdict", F.lit(ACCEPTED)), quarantined)
        .groupBy("source_description", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("total_paid_charge").cast("double").alias("paid_amount"),
            F.count("remark").alias("remark_rows"),
            sum_or_zero(F.length("remark")).alias("remark_chars"),
        )
    )


def run_claims_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the claim extract files under ``data_dir`` and return control totals.

    Processed files are tracked in the output directory, so reruns load only new files.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    schema = SCHEMAS["claims"]
    validated = stream_extracts(spark, data_dir, schema).withColumn(
        "verdict", validation_result()
    )
    accepted = output_table(
        spark, output_dir, ACCEPTED_TABLE, create_empty_df(spark, schema)
    )
    quarantine = output_table(
        spark, output_dir, QUARANTINE_TABLE, create_empty_df(spark, validated.schema)
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_accepted = F.col("verdict") == ACCEPTED
        with cached(batch_df):
            append_batch(
                accepted, batch_df.where(is_accepted).select(schema.names), batch_id
            )
            append_batch(quarantine, batch_df.where(~is_accepted), batch_id)

    process_stream(validated, write_batch, accepted)
    return summarize_load(accepted.read(), quarantine.read())
