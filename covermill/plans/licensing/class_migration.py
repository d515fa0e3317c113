"""Migrate a state's legacy license types into the license class dimension."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.operators.changes import (
    append_with_defaults,
    diff_rows,
    union_by_name,
    update_where,
)
from covermill.operators.ranking import assign_surrogate_keys
from covermill.plans.licensing.license_types import (
    CLASS_INPUTS,
    find_license_class_candidates,
)
from covermill.plans.licensing.migration_log import (
    END,
    MIGRATION_LOG_TABLE,
    START,
    get_last_event_id,
    log_event,
    format_log_line,
)
from covermill.plans.licensing.states import require_state
from covermill.settings import DEMO_MIGRATION, MigrationSettings
from covermill.sources.published import PublishedTable, output_table
from covermill.sources.scratch import new_scratch_dir, resolve_output_dir
from covermill.sources.tables import read_table, read_tables

CLASS_TABLE = "license_classes"
CLASS_ID = "license_class_id"
CLASS_COLUMNS = [
    "license_class",
    "license_class_desc",
    "isactive",
    "effective_date",
    "termination_date",
]

# Class code and fixed description for temporary producers.
TEMPORARY_CLASS = "TMP"
TEMPORARY_DESCRIPTION = "Temp Prod"

# Default column values for new classes. Unlisted columns default to null.
NEW_CLASS_DEFAULTS = {
    "entity_type_ind": "A",
    "isdrlprequired": "N",
    "appt_allowed": "N",
    "appt_level": "LI",
    "branch_office_ind": "N",
    "dhs_ind": "N",
    "iscerequired": "N",
    "targets_by_loa": "N",
    "report_gen_flag": "Y",
    "version_ol": 0,
    "allow_filings": "N",
}

DEMO_DRY_RUN = replace(
    DEMO_MIGRATION, as_of=datetime(2001, 2, 13, 17, 4, 9, 250_000, tzinfo=UTC)
)


class MigrationRejected(RuntimeError):
    """Raised when the approval callback rejects the migrated table, leaving it unpublished."""


def to_class_dimension_rows(candidates: DataFrame) -> DataFrame:
    """Map recoded classes to the dimension's column names. Requires ``jurisdiction_id``."""
    column_mapping = {"eff_date": "effective_date", "term_date": "termination_date"}
    return candidates.withColumnsRenamed(column_mapping).select(
        "jurisdiction_id", *CLASS_COLUMNS
    )


def assign_class_ids(new_classes: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign surrogate keys to new classes, starting above the existing maximum.

    Keys are assigned in order of jurisdiction, class, description and active flag.
    """
    return assign_surrogate_keys(
        new_classes, classes, CLASS_ID, order=new_classes.columns
    )


def apply_class_migration(
    classes: DataFrame,
    new_classes: DataFrame,
    in_scope: Column,
    settings: MigrationSettings,
) -> DataFrame:
    """Append the new classes to the dimension and update the temporary class description.

    The update applies to existing and new rows that match ``in_scope``, and does not modify their
    audit columns.
    """
    audit = {
        "user_created": settings.user,
        "date_created": settings.as_of,
        **settings.signature(),
    }
    return update_where(
        append_with_defaults(classes, new_classes, {**NEW_CLASS_DEFAULTS, **audit}),
        in_scope & (F.col("license_class") == TEMPORARY_CLASS),
        {"license_class_desc": TEMPORARY_DESCRIPTION},
    )


def _preview_migration(
    before: DataFrame, after: DataFrame, settings: MigrationSettings
) -> DataFrame:
    changes = diff_rows(before, after, CLASS_ID).select(
        "change_type",
        *[f"new.{name}" for name in CLASS_COLUMNS],
        F.col("old.license_class_desc").alias("old_desc"),
    )
    log_lines = F.lit(
        [format_log_line(activity, settings) for activity in (START, END)]
    )
    log = before.sparkSession.tvf.explode(log_lines).select(
        F.lit("log").alias("change_type"), F.col("col").alias("message")
    )
    return union_by_name(changes, log)


def _build_new_classes(
    legacy_codes: DataFrame, classes: DataFrame, state_id: int, drop_unmapped: bool
) -> DataFrame:
    candidates = find_license_class_candidates(legacy_codes, classes, state_id)
    if drop_unmapped:
        candidates = candidates.where(F.col("license_class").isNotNull())
    return to_class_dimension_rows(
        candidates.withColumn("jurisdiction_id", F.lit(state_id))
    )


def migrate_classes(
    legacy_codes: DataFrame,
    classes: PublishedTable,
    log: PublishedTable,
    state_id: int,
    settings: MigrationSettings,
    *,
    drop_unmapped: bool = False,
    references: DataFrame | None = None,
    approve: Callable[[DataFrame], bool] | None = None,
) -> None:
    """Log START, publish all of the state's changes as one version, and log END.

    The class table's metadata stores each state's START event id. If that is still the state's
    latest event, the previous run stopped between publishing and logging END, so only END is logged.

    Args:
        references: Additional rows whose ``license_class_id`` must not be assigned to a new class.
    """
    state_key = f"state-{state_id}"
    start_event_id = classes.note(state_key).get("start_event")
    if start_event_id is None or start_event_id != get_last_event_id(log, state_id):
        log_event(log, START, classes, state_id, settings)
        before = classes.read()
        reserved = (
            before
            if references is None
            else union_by_name(before, references.select(CLASS_ID))
        )
        inserts = assign_class_ids(
            _build_new_classes(legacy_codes, before, state_id, drop_unmapped), reserved
        )
        after = apply_class_migration(
            before, inserts, F.col("jurisdiction_id") == state_id, settings
        )
        if approve and not approve(after):
            raise MigrationRejected(
                f"the migration of {settings.state_code} was not approved"
            )
        classes.publish(after, state_key, start_event=log.version)
    log_event(log, END, classes, state_id, settings)


def run_license_class_migration(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_MIGRATION,
    output_dir: str | None = None,
    *,
    dry_run: bool = False,
    drop_unmapped: bool = False,
    approve: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Migrate the state's legacy license types and return the published class table.

    Reads the class table from the output directory, falling back to the input table if none has
    been published. Logs START, publishes all changes as one version, then logs END.

    Args:
        dry_run: Return the planned changes and log lines without writing anything.
        drop_unmapped: Exclude legacy types with no class mapping. By default they are inserted with
            a null class and reinserted on every run, because nulls never match in the anti join.
        approve: Callback that validates the migrated table before it is published. If it returns
            False, the run raises :class:`MigrationRejected`.
    """
    legacy_codes, input_classes, jurisdictions = read_tables(
        spark, data_dir, *CLASS_INPUTS
    )
    state_id = require_state(jurisdictions, settings.state_code)
    output_dir = resolve_output_dir(spark, output_dir)
    classes = output_table(spark, output_dir, CLASS_TABLE, initial=input_classes)
    if dry_run:
        before = classes.read()
        in_state = F.col("jurisdiction_id") == state_id
        inserts = _build_new_classes(legacy_codes, before, state_id, drop_unmapped)
        return _preview_migration(
            before, apply_class_migration(before, inserts, in_state, settings), settings
        )
    log = output_table(spark, output_dir, MIGRATION_LOG_TABLE)
    migrate_classes(
        legacy_codes,
        classes,
        log,
        state_id,
        settings,
        drop_unmapped=drop_unmapped,
        approve=approve,
    )
    return classes.read()


def run_license_class_migration_dry_run(
    spark: SparkSession,
    data_dir: str,
    settings: MigrationSettings = DEMO_DRY_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview the class migration's inserts, updates and log lines without writing anything."""
    return run_license_class_migration(
        spark, data_dir, settings, output_dir, dry_run=True
    )


def run_license_class_migration_restart(
    spark: SparkSession, data_dir: str, settings: MigrationSettings = DEMO_MIGRATION
) -> DataFrame:
    """Simulate recovery from a failed migration on a scratch copy and return the migration log.

    The first attempt is rejected just before publishing. The retry, timestamped an hour later,
    succeeds. The log records the class table's row count at each event.
    """
    scratch_dir = new_scratch_dir(spark, "rehearsal")
    output_table(spark, scratch_dir, CLASS_TABLE).publish(
        read_table(spark, data_dir, CLASS_TABLE)
    )
    with suppress(MigrationRejected):
        run_license_class_migration(
            spark, data_dir, settings, scratch_dir, approve=lambda _: False
        )
    retry_settings = replace(settings, as_of=settings.as_of + timedelta(hours=1))
    run_license_class_migration(spark, data_dir, retry_settings, scratch_dir)
    return output_table(spark, scratch_dir, MIGRATION_LOG_TABLE).read()
