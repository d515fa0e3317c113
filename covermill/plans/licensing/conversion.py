"""End-to-end licensing conversion, with output tables exposed to SQL users as catalog views."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.plans.licensing.backfill import (
    LICENSE_TABLE,
    adjuster_dates,
    with_received_dates,
)
from covermill.plans.licensing.backfill_reports import (
    summarize_received_date_gap_reasons,
)
from covermill.plans.licensing.class_migration import CLASS_TABLE, migrate_classes
from covermill.plans.licensing.migration_log import LOG_SCHEMA, MIGRATION_LOG_TABLE
from covermill.plans.licensing.numbers import Registry
from covermill.plans.licensing.states import require_state
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.published import PublishedTable, output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import read_tables


def compute_control_counts(
    registry: Registry,
    log: DataFrame,
    legacy_records: DataFrame,
    state_code: str,
    count_column: str,
) -> DataFrame:
    """Compute reconciliation counts by ``subject`` and ``detail``, stored in ``count_column``.

    The subjects are the state's ``classes`` by code, all ``dated_licenses`` by the process that
    last updated them, the state's ``gaps`` by outcome, and ``log`` events by activity.
    """
    in_state = F.col("jurisdiction_id") == require_state(
        registry.jurisdictions, state_code
    )
    dated_licenses = registry.licenses.where(F.isnotnull("received_date"))
    gaps = summarize_received_date_gap_reasons(registry, legacy_records, state_code)
    counts_by_subject = {
        "classes": registry.license_classes.where(in_state)
        .groupBy("license_class")
        .count(),
        "dated_licenses": dated_licenses.groupBy("process_type").count(),
        "gaps": gaps.groupBy("outcome").sum("license_count"),
        "log": log.groupBy("activity").count(),
    }
    return union_by_name(
        *[
            counts.toDF("detail", count_column).withColumn("subject", F.lit(subject))
            for subject, counts in counts_by_subject.items()
        ]
    )


def run_licensing_conversion(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
    class_view: str = "converted_license_classes",
    license_view: str = "converted_licenses",
    log_view: str = "conversion_log",
) -> DataFrame:
    """Migrate the classes, backfill received dates, and reconcile the result with the originals.

    The three tables are registered as catalog views with the given names. Each starts with the
    original data and is updated atomically. New classes never reuse an id that a license references,
    so orphaned foreign keys stay orphaned. Returns the counts from :func:`compute_control_counts`
    before and after the conversion.
    """
    original = Registry.read(spark, data_dir)
    legacy_codes, records = read_tables(
        spark, data_dir, "legacy_codes", "legacy_records"
    )
    state_code = settings.state_code
    empty_log = create_empty_df(spark, LOG_SCHEMA)
    state_id = require_state(original.jurisdictions, state_code)
    output_dir = resolve_output_dir(spark, output_dir)

    def get_or_create_table(
        name: str, view: str, initial_df: DataFrame
    ) -> PublishedTable:
        table = output_table(spark, output_dir, name, view=view)
        return table if table.version else table.publish(initial_df)

    def read_published_registry() -> Registry:
        return replace(
            original,
            license_classes=spark.table(class_view),
            licenses=spark.table(license_view),
        )

    classes = get_or_create_table(CLASS_TABLE, class_view, original.license_classes)
    licenses = get_or_create_table(LICENSE_TABLE, license_view, original.licenses)
    log = get_or_create_table(MIGRATION_LOG_TABLE, log_view, empty_log)
    migrate_classes(
        legacy_codes, classes, log, state_id, settings, references=licenses.read()
    )
    dates = adjuster_dates(read_published_registry(), records, state_code)
    licenses.publish(with_received_dates(licenses.read(), dates, settings))

    counts = union_by_name(
        compute_control_counts(
            original, empty_log, records, state_code, "count_before"
        ),
        compute_control_counts(
            read_published_registry(),
            spark.table(log_view),
            records,
            state_code,
            "count_after",
        ),
    )
    return counts.groupBy("subject", "detail").agg(
        *[sum_or_zero(name).alias(name) for name in ("count_before", "count_after")]
    )
