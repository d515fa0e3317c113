"""Backfill diagnostics: conflicting received dates and licenses that cannot be backfilled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.license_codes import ADJUSTER_CLASS
from covermill.functions.numbers import bit_mask, sum_if
from covermill.plans.licensing.backfill import (
    adjuster_numbers,
    class_licenses,
    class_records,
    current_registry,
)
from covermill.plans.licensing.numbers import (
    ENTITY,
    NumberLinks,
    Registry,
    undated_licenses,
)
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.tables import read_table

# Backfill outcomes for a linked number that has adjuster records, ranked from best to worst.
_NUMBER_OUTCOMES = ["has_candidate", "no_date", "has_agent_record"]


def find_received_date_conflicts(
    registry: Registry, legacy_records: DataFrame, state_code: str
) -> DataFrame:
    """Find open licenses with multiple distinct valid dates in their class's legacy table.

    Dates are encoded as bitmasks in 64-day blocks, so a shared number's join fan-out per license
    is bounded by its date range, regardless of record count. Each number also has a summary row
    with a null block, which is used to count numbers.
    """
    epoch_day = F.unix_date("date")
    date_bitmasks = (
        class_records(legacy_records)
        .where(F.isnotnull("date"))
        .withColumn(
            "block", F.explode(F.array(F.shiftright(epoch_day, 6), F.lit(None)))
        )
        .groupBy("legacy_table", "number", "block")
        .agg(
            F.bit_or(bit_mask(epoch_day)).alias("days"),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
            F.lit(1).alias("numbers"),
        )
    )
    aggregations = {
        "days": F.bit_or,
        "earliest": F.min,
        "latest": F.max,
        "numbers": F.sum,
    }
    return (
        NumberLinks(class_licenses(registry, state_code), registry)
        .gather(date_bitmasks, aggregations, by=["block"])
        .groupBy("license_id", "license_class_desc")
        .agg(
            sum_if(F.isnotnull("block"), F.bit_count("days")).alias("date_count"),
            sum_if(F.isnull("block"), "numbers").alias("number_count"),
            F.min("earliest").alias("earliest_date"),
            F.max("latest").alias("latest_date"),
        )
        .where(F.col("date_count") > 1)
        .withColumn("spread_days", F.datediff("latest_date", "earliest_date"))
    )


def summarize_received_date_gap_reasons(
    registry: Registry, legacy_records: DataFrame, state_code: str
) -> DataFrame:
    """Count the state's undated licenses by class and first failed adjuster backfill check.

    Licenses that can be backfilled get ``has_candidate``. With multiple numbers, the best-ranked
    outcome is used.
    """
    has_raw_date = F.isnotnull("received_date") | F.col("has_malformed")
    rank = F.when(F.col("is_agent"), 2).when(~has_raw_date, 1).otherwise(0)
    links = NumberLinks(undated_licenses(registry, state_code), registry)
    ranks = links.gather(
        adjuster_numbers(legacy_records).withColumn("best", rank), {"best": F.min}
    )
    outcome = (
        F.when(~F.col("is_open").eqNullSafe(True), "other_status")
        .when(~F.col("license_class_desc").eqNullSafe(ADJUSTER_CLASS), "other_class")
        .when(F.isnull("has_agent"), "no_agent")
        .when(F.isnull(ENTITY) & F.isnull("number"), "no_number")
        .when(F.isnull("best"), "no_adjuster_record")
        .otherwise(F.lit(_NUMBER_OUTCOMES)[F.col("best")])
    )
    return (
        links.holders.join(ranks.select("license_id", "best"), "license_id", "left")
        .groupBy("license_class_desc", outcome.alias("outcome"))
        .agg(F.count("*").alias("license_count"))
    )


def run_received_date_conflicts(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Find licenses whose legacy records have conflicting received dates.

    If ``output_dir`` points to a backfill's output, its published licenses are used.
    """
    registry, _ = current_registry(spark, data_dir, output_dir)
    records = read_table(spark, data_dir, "legacy_records")
    return find_received_date_conflicts(registry, records, settings.state_code)


def run_received_date_gap_reasons(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the state's undated licenses by backfill outcome.

    If ``output_dir`` points to a backfill's output, its published licenses are used.
    """
    registry, _ = current_registry(spark, data_dir, output_dir)
    records = read_table(spark, data_dir, "legacy_records")
    return summarize_received_date_gap_reasons(registry, records, settings.state_code)
