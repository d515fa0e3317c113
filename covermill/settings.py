"""Typed job settings, validated before any data is read."""

from __future__ import annotations

import logging
import tomllib
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

logger = logging.getLogger(__name__)


class SettingsError(ValueError):
    """Raised when a setting is missing, has the wrong type or conflicts with another."""


def _now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True, kw_only=True)
class ReportSettings:
    """Settings that define the scope of a claims reporting run.

    Attributes:
        population_id: The population to report on, or None for all populations in one pass.
        sources: Claim sources whose claims are matched to enrollment and service lines.
        enrollment_sources: Claim sources included in the payer member counts.
        excluded_plans: Plans whose enrollment is excluded.
        begin: First day of the first reporting month.
        end: First day of the last reporting month.
        paid_through: Payment cutoff date; later payments are excluded from the period.
        claim_statuses: Claim statuses in scope; claims with a null status are always included.
        as_of: Run timestamp, written to the output and used to anchor the trailing windows.
        client_schema: Client label, copied into the metric tables.
        platform: Label of the producing system, copied into the payer table.
    """

    population_id: str | None
    sources: tuple[str, ...]
    enrollment_sources: tuple[str, ...]
    excluded_plans: tuple[str, ...] = ()
    begin: date
    end: date
    paid_through: date
    claim_statuses: tuple[str, ...] = ("A",)
    as_of: datetime = field(default_factory=_now)
    client_schema: str
    platform: str = "spark"

    def __post_init__(self) -> None:
        if self.population_id is not None:
            _require_text(self, "population_id")
        _require_text(self, "client_schema", "platform")
        _require_codes(
            self, "sources", "enrollment_sources", "excluded_plans", "claim_statuses"
        )
        _require_aware_datetime(self.as_of)
        for name in ("begin", "end", "paid_through"):
            _require(type(getattr(self, name)) is date, f"{name} must be a date")
        for name in ("sources", "enrollment_sources"):
            _require(
                len(getattr(self, name)) > 0, f"{name} must name at least one source"
            )
        _require(self.begin.day == 1, "begin must be the first day of a month")
        _require(self.begin <= self.end, "begin must not be after end")

    @property
    def run_date(self) -> date:
        """The UTC date of the run timestamp."""
        return self.as_of.astimezone(UTC).date()


@dataclass(frozen=True, kw_only=True)
class MigrationSettings:
    """Target jurisdiction and audit metadata for a licensing migration.

    Attributes:
        state_code: Code of the state in the jurisdictions table.
        user: Written to the user audit columns of changed rows.
        process: Written to ``process_type`` of changed rows.
        script: Name that identifies the run in the migration log.
        as_of: Run timestamp, written to the audit timestamp columns and the log.
    """

    state_code: str
    user: str
    process: str
    script: str
    as_of: datetime = field(default_factory=_now)

    def __post_init__(self) -> None:
        _require_text(self, "state_code", "user", "process", "script")
        _require_aware_datetime(self.as_of)

    def signature(self) -> dict[str, object]:
        """Return the audit column values for rows modified by this run."""
        if (self.user, self.process) == (DEMO_MIGRATION.user, DEMO_MIGRATION.process):
            logger.warning(
                "signing rows as the demonstration client; pass settings for a real run"
            )
        return {
            "user_last_modified": self.user,
            "date_last_modified": self.as_of,
            "process_type": self.process,
        }


_SECTIONS = {ReportSettings: "report", MigrationSettings: "migration"}


def read_settings(path: str, settings_cls: type) -> ReportSettings | MigrationSettings:
    """Load ``settings_cls`` from the ``[report]`` or ``[migration]`` table of a TOML file."""
    section = _SECTIONS[settings_cls]
    try:
        with open(path, "rb") as file:
            values = tomllib.load(file).get(section, {})
        return settings_cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )
    except (tomllib.TOMLDecodeError, TypeError) as error:
        raise SettingsError(f"[{section}] in {path}: {error}") from error


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_text(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        _require(
            isinstance(value, str) and value != "", f"{name} must be non-empty text"
        )


def _require_codes(settings: object, *field_names: str) -> None:
    # A single null in an exclusion list would make SQL's NOT IN reject every row.
    for name in field_names:
        codes = getattr(settings, name)
        is_valid = isinstance(codes, tuple) and all(
            isinstance(code, str) for code in codes
        )
        _require(is_valid, f"{name} must be a tuple of text values")


def _require_aware_datetime(as_of: object) -> None:
    is_valid = isinstance(as_of, datetime) and as_of.tzinfo is not None
    _require(is_valid, "as_of must be a datetime with a time zone")


# Demo client settings, used by default when a job is given no settings.
DEMO_REPORT = ReportSettings(
    population_id="POP1",
    sources=("SRC0", "SRC1"),
    enrollment_sources=("SRC0", "SRC1", "SRC2"),
    excluded_plans=("PLAN_X",),
    begin=date(1999, 2, 1),
    end=date(2000, 11, 1),
    paid_through=date(2000, 11, 30),
    as_of=datetime(2001, 1, 1, tzinfo=UTC),
    client_schema="demo",
)
DEMO_MIGRATION = MigrationSettings(
    state_code="ST",
    user="tester",
    process="TEST_RUN",
    script="test_script",
    as_of=datetime(2001, 1, 1, tzinfo=UTC),
)
