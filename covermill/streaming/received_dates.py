"""Streaming backfill of license received dates while legacy records are still being extracted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators.upserts import UpsertTable
from covermill.plans.licensing.backfill import class_licenses, earliest_class_dates
from covermill.plans.licensing.numbers import NumberLinks, Registry
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.published import output_table
from covermill.sources.schemas import DATE, LONG, TEXT, create_empty_df, build_schema
from covermill.sources.tables import stream_table
from covermill.streaming.runner import process_stream

RECEIVED_DATES_SCHEMA = build_schema(
    license_id=LONG, legacy_table=TEXT, received_date=DATE
)


def run_stream_received_date_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the earliest valid received date for each open license from its legacy table.

    A stored date is replaced only by an earlier one, so arrival order does not matter.
    Malformed dates are skipped.
    """
    registry = Registry.read(spark, data_dir)
    links = NumberLinks(class_licenses(registry, settings.state_code), registry)
    empty_dates = create_empty_df(spark, RECEIVED_DATES_SCHEMA)
    dates_table = UpsertTable(
        output_table(spark, output_dir, "received_dates", initial=empty_dates),
        ["license_id"],
        rank=[-F.unix_date("received_date")],
    )

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        dates_table.upsert(earliest_class_dates(links, batch_df))

    stream = stream_table(spark, data_dir, "legacy_records")
    process_stream(stream, process_batch, dates_table.table, poll_seconds)
    return dates_table.read()
