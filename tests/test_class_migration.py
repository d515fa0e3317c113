"""Tests for the license class migration, including logging and failure recovery."""

import os
from dataclasses import replace
from datetime import date

import pytest

from covermill.plans.licensing import class_migration
from covermill.plans.licensing.class_migration import (
    MigrationRejected,
    run_license_class_migration,
    run_license_class_migration_dry_run,
    run_license_class_migration_restart,
)
from covermill.plans.licensing.class_sync import run_license_class_sync_all_states
from covermill.plans.licensing.license_types import run_license_class_candidates
from covermill.plans.licensing.migration_log import END, log_event
from covermill.plans.licensing.number_keys import (
    assign_number_keys,
    open_number_key_table,
)
from covermill.settings import DEMO_MIGRATION
from covermill.sources.published import output_table
from covermill.sources.tables import read_table
from tests.builders import STATE, legacy_code, license_class, record, sorted_rows

OTHER_STATE = {"state_id": 8, "state_code": "XX"}


@pytest.fixture
def tables(warehouse):
    return warehouse(
        jurisdictions=[STATE, OTHER_STATE],
        license_classes=[
            license_class(3, "PRO", "Prod"),
            license_class(9, "TMP", "Elsewhere", jurisdiction_id=8),
        ],
        legacy_codes=[legacy_code(code) for code in ("TRPRDCR", "BA", "RPRDCR", "ZZZ")],
    )


def read_migration_log(spark, output_dir):
    log = output_table(spark, output_dir, "migration_log").read()
    return [
        row[1:]
        for row in sorted_rows(log, "migration_log_id", "activity", "class_rows")
    ]


def test_strips_first_word_and_individual_from_descriptions(spark, warehouse):
    expected = {
        "Solo": None,
        "Res Producer Individual": "Producer",
        "Res Individual": "Individual",
        " Ind Adjust - Designate ": "Adjust",
        "Res\tTabbed": "\tTabbed",
    }
    codes = [
        legacy_code("BA", text, beg_dte=date(y, 1, 1))
        for y, text in enumerate(expected, 1990)
    ]
    data_dir = warehouse(jurisdictions=[STATE], legacy_codes=codes)
    candidates = run_license_class_candidates(spark, data_dir)
    descriptions = [
        text for _, text in sorted_rows(candidates, "eff_date", "license_class_desc")
    ]
    assert descriptions == list(expected.values())


def test_active_and_terminated_periods_produce_separate_rows(spark, warehouse):
    codes = [
        legacy_code(" BANR "),
        legacy_code("BA", beg_dte=date(1980, 1, 1), end_dte=date(1981, 1, 1)),
        legacy_code("BA", beg_dte=date(1985, 1, 1), end_dte=date(1986, 1, 1)),
    ]
    data_dir = warehouse(jurisdictions=[STATE], legacy_codes=codes)
    candidates = run_license_class_candidates(spark, data_dir)
    assert sorted_rows(
        candidates, "license_class", "isactive", "eff_date", "term_date"
    ) == [
        ("BB", "N", date(1980, 1, 1), date(1986, 1, 1)),
        ("BB", "Y", date(1990, 1, 1), None),
    ]


def test_new_classes_get_sequential_ids_and_audit_user(spark, tables, output_dir):
    classes = run_license_class_migration(spark, tables, output_dir=output_dir)
    columns = (
        "license_class_id",
        "license_class",
        "license_class_desc",
        "user_last_modified",
    )
    assert sorted_rows(classes, *columns) == [
        (3, "PRO", "Prod", "someone"),
        (9, "TMP", "Elsewhere", "someone"),
        (10, None, "Agent", "tester"),
        (11, "BB", "Agent", "tester"),
        (12, "TMP", "Temp Prod", "tester"),
    ]
    assert read_migration_log(spark, output_dir) == [("START", 2), ("END", 5)]


@pytest.mark.parametrize(("drop_unmapped", "null_classes"), [(False, 2), (True, 0)])
def test_unmapped_codes_are_inserted_by_every_run_unless_dropped(
    spark, tables, output_dir, drop_unmapped, null_classes
):
    for _ in range(2):
        classes = run_license_class_migration(
            spark, tables, output_dir=output_dir, drop_unmapped=drop_unmapped
        )
    codes = [code for (code,) in sorted_rows(classes, "license_class")]
    assert codes == [None] * null_classes + ["BB", "PRO", "TMP", "TMP"]


def test_dry_run_previews_changes_without_writing(spark, warehouse, output_dir):
    data_dir = warehouse(
        jurisdictions=[STATE],
        license_classes=[
            license_class(1, "TMP", None),
            license_class(2, "TMP", "Temp Prod"),
        ],
        legacy_codes=[legacy_code("MGA")],
    )
    preview = run_license_class_migration_dry_run(
        spark, data_dir, output_dir=output_dir
    )
    assert sorted_rows(preview, "change_type", "license_class_desc", "message") == [
        ("insert", "Agent", None),
        ("log", None, "END >> 02/13/01 17:04:09.250"),
        ("log", None, "START >> 02/13/01 17:04:09.250"),
        ("update", "Temp Prod", None),
    ]
    assert os.listdir(output_dir) == []


def test_failed_run_logs_start_event_without_publishing(spark, tables, output_dir):
    with pytest.raises(MigrationRejected):
        run_license_class_migration(
            spark,
            tables,
            output_dir=output_dir,
            approve=lambda classes: classes.count() < 5,
        )
    assert read_migration_log(spark, output_dir) == [("START", 2)]
    assert output_table(spark, output_dir, "license_classes").version == 0


@pytest.mark.parametrize(
    ("states", "later_events"),
    [(["ST"], [("END", 5)]), (["XX", "ST"], [("START", 5), ("END", 8), ("END", 8)])],
)
def test_recovers_from_failure_after_publish_without_reapplying_changes(
    spark, tables, output_dir, monkeypatch, states, later_events
):
    def fail_on_end_event(log, activity, *args):
        if activity == END:
            raise OSError("the log is unreachable")
        log_event(log, activity, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(class_migration, "log_event", fail_on_end_event)
        run_license_class_migration(spark, tables, output_dir=output_dir)
    for state_code in states:
        settings = replace(DEMO_MIGRATION, state_code=state_code)
        run_license_class_migration(spark, tables, settings, output_dir)
    assert read_migration_log(spark, output_dir) == [("START", 2), *later_events]


def test_restart_logs_failed_attempt_and_inserts_classes_once(spark, tables):
    log = run_license_class_migration_restart(spark, tables)
    events = sorted_rows(log, "migration_log_id", "activity", "class_rows")
    assert events == [(1, "START", 2), (2, "START", 2), (3, "END", 5)]


def test_sync_quarantines_unmapped_types_and_publishes_once(spark, tables, output_dir):
    classes = run_license_class_sync_all_states(spark, tables, output_dir=output_dir)
    assert sorted_rows(
        classes, "jurisdiction_id", "license_class", "license_class_desc", "is_new"
    ) == [
        (7, "BB", "Agent", True),
        (7, "PRO", "Prod", False),
        (7, "TMP", "Temp Prod", True),
        (8, "BB", "Agent", True),
        (8, "PRO", "Agent", True),
        (8, "TMP", "Temp Prod", False),
    ]
    assert output_table(spark, output_dir, "license_classes").version == 1
    unmapped_types = output_table(spark, output_dir, "unmapped_license_types").read()
    assert sorted_rows(unmapped_types, "ddval_cd") == [("ZZZ",)]


def test_surrogate_keys_are_stable_across_loads_and_reruns(
    spark, warehouse, output_dir
):
    for load_id, numbers in (
        (1, ["K2", "K2", None]),
        (2, ["k2", "K1", "K2"]),
        (2, ["K1"]),
    ):
        data_dir = warehouse(
            legacy_records=[record("ag002", number, None) for number in numbers]
        )
        key_table = open_number_key_table(spark, output_dir)
        assign_number_keys(
            key_table, read_table(spark, data_dir, "legacy_records"), load_id
        )
    assert sorted_rows(key_table.read()) == [("K1", 2, 2), ("K2", 1, 1), ("k2", 3, 2)]
