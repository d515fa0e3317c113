"""Idempotent sync that inserts the missing license classes for every jurisdiction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.license_codes import CODE_TO_CLASS, map_license_class
from covermill.operators.changes import diff_rows
from covermill.plans.licensing.class_migration import (
    CLASS_COLUMNS,
    CLASS_ID,
    CLASS_TABLE,
    to_class_dimension_rows,
    apply_class_migration,
    assign_class_ids,
)
from covermill.plans.licensing.license_types import (
    CLASS_INPUTS,
    filter_license_types,
    recode_license_types,
)
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.published import PublishedTable, output_table
from covermill.sources.scratch import materialize, resolve_output_dir
from covermill.sources.tables import read_tables

UNMAPPED_TYPES_TABLE = "unmapped_license_types"


def find_missing_classes(
    recoded: DataFrame, classes: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Return the recoded rows for the mapped classes missing from each jurisdiction."""
    expected = jurisdictions.select(
        F.col("state_id").alias("jurisdiction_id"),
        F.explode(F.lit(sorted(set(CODE_TO_CLASS.values())))).alias("license_class"),
    )
    missing = expected.join(classes, expected.columns, "left_anti")
    return to_class_dimension_rows(missing.join(recoded, "license_class"))


def sync_classes(
    classes: PublishedTable,
    recoded: DataFrame,
    jurisdictions: DataFrame,
    settings: MigrationSettings,
) -> bool:
    """Publish the missing classes for all jurisdictions. Return True if the table changed."""
    before = classes.read()
    new_classes = find_missing_classes(recoded, before, jurisdictions)
    in_scope = F.col("jurisdiction_id").isin(jurisdictions.select("state_id"))
    planned = apply_class_migration(before, new_classes, in_scope, settings)
    if diff_rows(before, planned, CLASS_ID).isEmpty():
        return False
    classes.publish(
        apply_class_migration(
            before, assign_class_ids(new_classes, before), in_scope, settings
        )
    )
    return True


def run_license_class_sync_all_states(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert the missing classes for every jurisdiction and quarantine unmapped legacy types.

    A second pass verifies idempotency. Returns the published classes, with ``is_new`` flagging
    those not in the input table.
    """
    legacy_codes, input_classes, jurisdictions = read_tables(
        spark, data_dir, *CLASS_INPUTS
    )
    output_dir = resolve_output_dir(spark, output_dir)
    unmapped = filter_license_types(legacy_codes).where(
        map_license_class("ddval_cd").isNull()
    )
    output_table(spark, output_dir, UNMAPPED_TYPES_TABLE).publish(unmapped)

    classes = output_table(spark, output_dir, CLASS_TABLE, initial=input_classes)
    recoded = materialize(recode_license_types(legacy_codes))
    sync_classes(classes, recoded, jurisdictions, settings)
    if sync_classes(classes, recoded, jurisdictions, settings):
        raise RuntimeError("a second pass still changed the license classes")

    existing_ids = input_classes.select(CLASS_ID, F.lit(True).alias("is_old"))
    return (
        classes.read()
        .join(existing_ids, CLASS_ID, "left")
        .select(
            CLASS_ID,
            "jurisdiction_id",
            *CLASS_COLUMNS,
            F.isnull("is_old").alias("is_new"),
        )
    )
