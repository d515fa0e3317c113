"""Stable surrogate keys for the legacy registry numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.license_codes import AGENT_TABLE
from covermill.operators.ranking import assign_surrogate_keys
from covermill.sources.published import PublishedTable, output_table
from covermill.sources.schemas import INT, LONG, TEXT, create_empty_df, build_schema
from covermill.sources.tables import read_table

NUMBER_KEYS_SCHEMA = build_schema(pridno=TEXT, number_id=LONG, load_number=INT)


def open_number_key_table(
    spark: SparkSession, output_dir: str | None
) -> PublishedTable:
    """Open the surrogate key table, which is empty until the first load."""
    initial_df = create_empty_df(spark, NUMBER_KEYS_SCHEMA)
    return output_table(spark, output_dir, "legacy_number_keys", initial_df)


def assign_number_keys(
    key_table: PublishedTable, legacy_records: DataFrame, load_number: int
) -> None:
    """Append new legacy numbers with surrogate keys above the existing maximum.

    Earlier loads are never rewritten, so keys are stable.
    """
    existing_keys = key_table.read()
    numbers = legacy_records.where(F.isnotnull("pridno")).select("pridno").distinct()
    new_numbers = numbers.join(existing_keys, "pridno", "left_anti")
    new_keys = assign_surrogate_keys(
        new_numbers, existing_keys, "number_id", order=["pridno"]
    )
    key_table.append(new_keys.withColumn("load_number", F.lit(load_number)))


def run_legacy_number_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys in two loads: the agents' legacy numbers first, then all others."""
    records = read_table(spark, data_dir, "legacy_records")
    key_table = open_number_key_table(spark, output_dir)
    for batch in (records.where(F.col("legacy_table") == AGENT_TABLE), records):
        assign_number_keys(key_table, batch, load_number=key_table.version + 1)
    return key_table.read()
