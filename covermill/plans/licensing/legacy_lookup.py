"""Row-level reports of the legacy records matching each undated license, for manual review.

The reports list every combination of alias and records, including duplicates. The backfill does
not depend on them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.license_codes import (
    ADJUSTER_CLASS,
    ADJUSTER_TABLE,
    AGENT_TABLE,
    LEGACY_DATE_COLUMNS,
    LEGACY_TABLES,
    is_date_populated,
)
from covermill.operators.expansion import expanding_join, repeat_rows
from covermill.operators.joins import lookup_join
from covermill.plans.licensing.backfill import MalformedDateError
from covermill.plans.licensing.numbers import (
    ENTITY,
    Registry,
    numbered_records,
    open_licenses,
)
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table


def _join_aliases(licenses: DataFrame, registry: Registry) -> DataFrame:
    """Join each license to its agent's distinct aliases, adding ``number`` and ``alias_rows``."""
    agents = registry.agents.where(F.isnotnull(ENTITY)).select(
        "agent_id", ENTITY, "npn", "oin"
    )
    agent_licenses = materialize(
        lookup_join(licenses, agents, on=["agent_id"], how="inner")
    )
    aliases = registry.identity_aliases.groupBy(ENTITY, "scn").agg(
        F.count("*").alias("alias_rows")
    )
    lookup_number = F.coalesce("scn", "oin").alias("number")
    joined = expanding_join(agent_licenses, aliases, on=[ENTITY], how="inner")
    return materialize(
        joined.select(
            "license_id",
            "npn",
            "scn",
            lookup_number,
            "license_class_desc",
            "alias_rows",
        )
    )


def join_licenses_to_legacy_records(
    registry: Registry, legacy_records: DataFrame, state_code: str
) -> DataFrame:
    """Join each open license and alias to every combination of its records in the legacy tables.

    Duplicate aliases and records are pre-aggregated into counts for the joins, then expanded again.
    """
    records = numbered_records(legacy_records)
    record_counts = [
        records.where(F.col("legacy_table") == table)
        .groupBy("number", F.col("recddt").alias(column))
        .agg(F.count("*").alias(table))
        for table, column in LEGACY_DATE_COLUMNS.items()
    ]
    license_aliases = _join_aliases(open_licenses(registry, state_code), registry)
    joined = expanding_join(license_aliases, *record_counts, on=["number"])
    fanout = math.prod(F.coalesce(table, F.lit(1)) for table in LEGACY_TABLES)
    return repeat_rows(joined, F.col("alias_rows") * fanout).select(
        "license_id",
        "npn",
        "scn",
        F.col("number").alias("lookup_number"),
        "license_class_desc",
        *LEGACY_DATE_COLUMNS.values(),
        F.isnotnull(AGENT_TABLE).alias("has_agent_record"),
    )


def find_received_date_candidates(
    registry: Registry, legacy_records: DataFrame, state_code: str
) -> DataFrame:
    """Return the :func:`join_licenses_to_legacy_records` rows that supply adjuster backfill dates.

    The other legacy tables only fan out these rows, so they are counted instead of joined.

    Raises:
        MalformedDateError: If a candidate's date string cannot be parsed.
    """
    records = numbered_records(legacy_records)
    without_agent_record = (
        records.groupBy("number")
        .agg(
            *[
                F.count_if(F.col("legacy_table") == table).alias(table)
                for table in LEGACY_TABLES
            ]
        )
        .where((F.col(AGENT_TABLE) == 0) & (F.col(ADJUSTER_TABLE) > 0))
    )
    adjuster_dates = (
        records.where(
            (F.col("legacy_table") == ADJUSTER_TABLE) & is_date_populated("recddt")
        )
        .groupBy("number", "recddt", "date")
        .count()
    )
    adjuster_licenses = open_licenses(registry, state_code).where(
        F.col("license_class_desc") == ADJUSTER_CLASS
    )
    license_aliases = _join_aliases(adjuster_licenses, registry)
    matched = materialize(
        expanding_join(
            license_aliases,
            without_agent_record,
            adjuster_dates,
            on=["number"],
            how="inner",
        )
    )
    if malformed_row := matched.where(F.isnull("date")).first():
        raise MalformedDateError(malformed_row.license_id, malformed_row.recddt)
    other_counts = [
        F.greatest(table, F.lit(1))
        for table in LEGACY_TABLES
        if table != ADJUSTER_TABLE
    ]
    fanout = F.col("alias_rows") * F.col("count") * math.prod(other_counts)
    return repeat_rows(matched, fanout).select(
        "license_id",
        "npn",
        "scn",
        F.col("license_class_desc").alias("license_class"),
        F.col("recddt").alias("st_raw_date"),
        F.col("date").alias("st_received_date"),
        F.lit(None).cast("date").alias("stbs_received_date"),
    )


def run_license_legacy_lookup(
    spark: SparkSession, data_dir: str, settings: MigrationSettings = DEMO_MIGRATION
) -> DataFrame:
    """Join the state's undated licenses to their records in all five legacy tables."""
    records = read_table(spark, data_dir, "legacy_records")
    return join_licenses_to_legacy_records(
        Registry.read(spark, data_dir), records, settings.state_code
    )


def run_received_date_candidates(
    spark: SparkSession, data_dir: str, settings: MigrationSettings = DEMO_MIGRATION
) -> DataFrame:
    """List the candidate legacy dates for the adjuster backfill."""
    records = read_table(spark, data_dir, "legacy_records")
    return find_received_date_candidates(
        Registry.read(spark, data_dir), records, settings.state_code
    )
