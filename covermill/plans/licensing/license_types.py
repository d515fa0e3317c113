"""Map legacy license types to license classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.license_codes import (
    LICENSE_TYPE_DOMAIN,
    extract_class_description,
    map_license_class,
)
from covermill.functions.text import trim_to_null
from covermill.plans.licensing.states import find_state, require_state
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.tables import read_tables

CLASS_INPUTS = ("legacy_codes", "license_classes", "jurisdictions")


def filter_license_types(legacy_codes: DataFrame) -> DataFrame:
    """Filter the legacy code table to license type rows."""
    return legacy_codes.where(F.col("cddmn_name") == LICENSE_TYPE_DOMAIN)


def recode_license_types(legacy_codes: DataFrame) -> DataFrame:
    """Return one row per class, description and active flag, with its overall date range.

    Unmapped codes get a null class. Periods are pre-aggregated before string cleanup, so the
    cleanup runs once per distinct raw value instead of once per row.
    """
    date_range_aggs = [
        F.min("beg_dte").alias("beg_dte"),
        F.max("end_dte").alias("end_dte"),
    ]
    is_active = F.when(F.col("end_dte").isNull(), "Y").otherwise("N")
    return (
        filter_license_types(legacy_codes)
        .groupBy("ddval_cd", "long_dscr", is_active.alias("isactive"))
        .agg(*date_range_aggs)
        .groupBy(
            map_license_class("ddval_cd").alias("license_class"),
            extract_class_description("long_dscr").alias("license_class_desc"),
            "isactive",
        )
        .agg(*date_range_aggs)
        .withColumnsRenamed({"beg_dte": "eff_date", "end_dte": "term_date"})
    )


def _get_state_classes(license_classes: DataFrame, state_id: int | None) -> DataFrame:
    state_classes = license_classes.where(F.col("jurisdiction_id") == F.lit(state_id))
    return state_classes.select("license_class").distinct()


def find_license_class_candidates(
    legacy_codes: DataFrame, license_classes: DataFrame, state_id: int
) -> DataFrame:
    """Return the recoded classes missing from a state. Null classes always count as missing."""
    missing = recode_license_types(legacy_codes).join(
        _get_state_classes(license_classes, state_id), "license_class", "left_anti"
    )
    return missing.select(
        "license_class",
        "license_class_desc",
        F.lit(None).cast("int").alias("expiration_month"),
        F.lit(None).cast("string").alias("odd_even"),
        "isactive",
        "eff_date",
        "term_date",
    )


def license_code_coverage(
    legacy_codes: DataFrame, license_classes: DataFrame, state_id: int | None
) -> DataFrame:
    """Return each legacy code's class and state coverage: ``unmapped``, ``present`` or ``missing``."""
    codes = (
        filter_license_types(legacy_codes)
        .groupBy(trim_to_null("ddval_cd").alias("legacy_code"))
        .agg(
            F.count("*").alias("code_rows"),
            F.count_if(F.isnull("end_dte")).alias("open_rows"),
            F.min("beg_dte").alias("first_begin"),
        )
        .withColumn("license_class", map_license_class("legacy_code"))
    )
    state_classes = _get_state_classes(license_classes, state_id).withColumn(
        "is_present", F.lit(True)
    )
    coverage = (
        F.when(F.isnull("license_class"), "unmapped")
        .when(F.col("is_present"), "present")
        .otherwise("missing")
    )
    return codes.join(state_classes, "license_class", "left").select(
        "legacy_code",
        "license_class",
        coverage.alias("coverage"),
        "code_rows",
        "open_rows",
        "first_begin",
    )


def run_license_class_candidates(
    spark: SparkSession, data_dir: str, settings: MigrationSettings = DEMO_MIGRATION
) -> DataFrame:
    """List the classes that the migration would add to the state."""
    legacy_codes, classes, jurisdictions = read_tables(spark, data_dir, *CLASS_INPUTS)
    state_id = require_state(jurisdictions, settings.state_code)
    return find_license_class_candidates(legacy_codes, classes, state_id)


def run_license_code_coverage(
    spark: SparkSession, data_dir: str, settings: MigrationSettings = DEMO_MIGRATION
) -> DataFrame:
    """Show which legacy codes map to a class, and whether the state has that class."""
    legacy_codes, classes, jurisdictions = read_tables(spark, data_dir, *CLASS_INPUTS)
    state_id = find_state(jurisdictions, settings.state_code)
    return license_code_coverage(legacy_codes, classes, state_id)
