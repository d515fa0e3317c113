"""The append-only log of migration runs."""

from __future__ import annotations

from datetime import UTC

from pyspark.sql import functions as F

from covermill.operators.changes import append_with_defaults
from covermill.settings import MigrationSettings
from covermill.sources.published import PublishedTable
from covermill.sources.schemas import (
    LONG,
    TEXT,
    TIMESTAMP,
    create_empty_df,
    build_schema,
)

MIGRATION_LOG_TABLE = "migration_log"
START = "START"
END = "END"

LOG_SCHEMA = build_schema(
    migration_log_id=LONG,
    jurisdiction_id=LONG,
    script_name=TEXT,
    script_timestamp=TIMESTAMP,
    activity=TEXT,
    process_type=TEXT,
    version_ol=LONG,
    class_rows=LONG,
)


def log_event(
    log: PublishedTable,
    activity: str,
    classes: PublishedTable,
    state_id: int,
    settings: MigrationSettings,
) -> None:
    """Append an event with the current row count of the class table.

    The log is a separate table, so the event persists even if the run fails. The event id is the
    log version that adds it, which makes it unique.
    """
    event_fields = {
        "migration_log_id": log.version + 1,
        "jurisdiction_id": state_id,
        "script_name": settings.script,
        "script_timestamp": settings.as_of,
        "activity": activity,
        "version_ol": 0,
    }
    count_df = classes.read().agg(F.count("*").alias("class_rows"))
    log.append(
        append_with_defaults(
            create_empty_df(log.spark, LOG_SCHEMA), count_df, event_fields
        )
    )


def get_last_event_id(log: PublishedTable, state_id: int) -> int | None:
    """Return the id of the given state's latest event, or None if it has no events."""
    if log.version == 0:
        return None
    state_events = log.read().where(F.col("jurisdiction_id") == state_id)
    return state_events.agg(F.max("migration_log_id")).first()[0]


def format_log_line(activity: str, settings: MigrationSettings) -> str:
    """An event as a dry run shows it, such as ``START >> 02/13/01 17:04:09.250`` (UTC)."""
    timestamp = settings.as_of.astimezone(UTC)
    return f"{activity} >> {timestamp:%m/%d/%y %H:%M:%S}.{timestamp.microsecond // 1000:03d}"
