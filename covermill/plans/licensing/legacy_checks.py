"""Data quality checks for the backfill inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.dates import date_from_text
from covermill.functions.license_codes import ZERO_DATE, is_date_populated
from covermill.functions.numbers import sum_or_zero
from covermill.functions.text import ascii_upper, empty_to_null
from covermill.operators.changes import union_by_name
from covermill.plans.licensing.numbers import ENTITY, Registry
from covermill.sources.tables import read_table, read_tables

# Check name -> ((referencing table, column), (referenced table, column)).
FOREIGN_KEYS = {
    "license_agent": (("licenses", "agent_id"), ("agents", "agent_id")),
    "license_class": (
        ("licenses", "license_class_id"),
        ("license_classes", "license_class_id"),
    ),
    "license_jurisdiction": (
        ("licenses", "jurisdiction_id"),
        ("jurisdictions", "state_id"),
    ),
    "agent_alias": (("agents", ENTITY), ("identity_aliases", ENTITY)),
    "alias_agent": (("identity_aliases", ENTITY), ("agents", ENTITY)),
}


def legacy_date_quality(legacy_records: DataFrame) -> DataFrame:
    """Count missing, zero, valid and malformed dates, and date conflicts, per legacy table."""
    metric_conditions = {
        "row_count": F.lit(True),
        "missing_rows": empty_to_null("recddt").isNull(),
        "zero_rows": F.col("recddt") == ZERO_DATE,
        "valid_rows": F.isnotnull("date"),
        "malformed_rows": is_date_populated("recddt") & F.isnull("date"),
    }
    per_number = (
        legacy_records.withColumn("date", date_from_text("recddt"))
        .groupBy("legacy_table", "pridno")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ],
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )
    has_conflict = F.isnotnull("pridno") & (F.col("earliest") < F.col("latest"))
    return per_number.groupBy("legacy_table").agg(
        *[F.sum(name).alias(name) for name in metric_conditions],
        F.min("earliest").alias("earliest_date"),
        F.max("latest").alias("latest_date"),
        F.count_if(has_conflict).alias("conflicting_numbers"),
    )


def legacy_unmatched_records(
    legacy_records: DataFrame, identity_aliases: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return legacy numbers that match no alias or organization, with a suggested match if any.

    Suggestions are matched on the trimmed, uppercased number.
    """
    cleaned_number = ascii_upper(F.trim("pridno")).alias("cleaned_number")
    known_numbers = (
        identity_aliases.select(F.col("scn").alias("pridno"))
        .union(agents.select("oin"))
        .where(F.isnotnull("pridno"))
    )
    suggestions = known_numbers.groupBy(cleaned_number).agg(
        F.min("pridno").alias("suggested_number")
    )
    return (
        legacy_records.where(F.isnotnull("pridno"))
        .groupBy("legacy_table", "pridno")
        .agg(F.count("*").alias("record_count"))
        .join(known_numbers.distinct(), "pridno", "left_anti")
        .select("*", cleaned_number)
        .join(suggestions, "cleaned_number", "left")
        .select(
            "legacy_table",
            "pridno",
            "record_count",
            "cleaned_number",
            "suggested_number",
        )
    )


def licensing_integrity_check(registry: Registry) -> DataFrame:
    """Count the null and orphaned rows for each foreign key between the licensing tables.

    All foreign keys are checked in a single aggregation over their values, avoiding joins.
    """
    # Seed a placeholder row per check so it appears in the result even when its tables are empty.
    check_names = F.lit(list(FOREIGN_KEYS))
    key_dfs = [
        registry.licenses.sparkSession.tvf.explode(check_names).toDF("check_name")
    ]
    for check_name, foreign_key in FOREIGN_KEYS.items():
        for (table, column), is_referencing in zip(foreign_key, (True, False)):
            key_dfs.append(
                getattr(registry, table).select(
                    F.lit(check_name).alias("check_name"),
                    F.col(column).alias("value"),
                    F.lit(is_referencing).alias("refers"),
                )
            )
    key_counts = (
        union_by_name(*key_dfs)
        .groupBy("check_name", "value")
        .agg(
            F.count_if("refers").alias("rows"), F.bool_and("refers").alias("is_unknown")
        )
    )
    row_count = F.col("rows")
    is_orphaned = F.isnotnull("value") & F.col("is_unknown")
    return key_counts.groupBy("check_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(F.when(F.isnull("value"), row_count)).alias("null_rows"),
        sum_or_zero(F.when(is_orphaned, row_count)).alias("unmatched_rows"),
        F.count_if(is_orphaned).alias("unmatched_values"),
    )


def run_legacy_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date strings in each legacy table."""
    return legacy_date_quality(read_table(spark, data_dir, "legacy_records"))


def run_legacy_unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the legacy numbers that match no licensee, with a suggested match if any."""
    inputs = read_tables(
        spark, data_dir, "legacy_records", "identity_aliases", "agents"
    )
    return legacy_unmatched_records(*inputs)


def run_licensing_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations that would silently drop licenses from the backfill."""
    return licensing_integrity_check(Registry.read(spark, data_dir))
