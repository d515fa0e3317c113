"""Tests for the received-date backfill with hand-computed expected results."""

import os
from dataclasses import replace
from datetime import date

import pytest
from covermill.plans.licensing.backfill_reports import (
    run_received_date_conflicts,
    run_received_date_gap_reasons,
)
from covermill.plans.licensing.conversion import run_licensing_conversion
from covermill.plans.licensing.legacy_lookup import (
    run_license_legacy_lookup,
    run_received_date_candidates,
)
from tests.builders import (
    STATE,
    agent,
    alias,
    legacy_code,
    license_class,
    license_row,
    record,
    sorted_rows,
)

PRODUCER, SURPLUS_LINES, ADJUSTER = 1, 2, 3


@pytest.fixture
def registry(warehouse):
    """Return a function that builds the licensing tables with the given legacy records.

    By default, agent n has license n of class n, alias Kn and organization number ORG.
    """

    def build_tables(*records, **table_overrides):
        tables = {
            "jurisdictions": [STATE],
            "license_classes": [
                license_class(PRODUCER, "PRO", "Prod"),
                license_class(SURPLUS_LINES, "SLB", "S Lines"),
                license_class(ADJUSTER, "ADJ", "Adjust"),
            ],
            "licenses": [license_row(n, n, n) for n in (1, 2, 3)],
            "agents": [agent(n, oin="ORG") for n in (1, 2, 3)],
            "identity_aliases": [alias(n, f"K{n}") for n in (1, 2, 3)],
        }
        return warehouse(legacy_records=list(records), **{**tables, **table_overrides})

    return build_tables


def get_received_dates(licenses_df):
    return [day for _, day in sorted_rows(licenses_df, "license_id", "received_date")]


def test_number_shared_by_alias_and_organization_is_counted_once(spark, registry):
    data_dir = registry(
        record("pa002", "ORG", "19950101"),
        record("pa002", "ORG", "19950111"),
        record("pa002", "K3", "19950111"),
        identity_aliases=[alias(3, "K3"), alias(3, "ORG"), alias(3, None)],
    )
    conflicts_df = run_received_date_conflicts(spark, data_dir)
    assert sorted_rows(conflicts_df, "date_count", "number_count", "spread_days") == [
        (2, 2, 10)
    ]


def test_lookup_returns_all_alias_and_record_combinations(spark, registry):
    data_dir = registry(
        *[record("pa002", "ORG", "19930101")] * 2,
        record("ag002", "ORG", None),
        record("ag002", "ORG", "19900101"),
        identity_aliases=[alias(3, None), alias(3, "K3")],
    )
    lookup_df = run_license_legacy_lookup(spark, data_dir)
    assert sorted_rows(
        lookup_df, "license_id", "scn", "lookup_number", "has_agent_record"
    ) == [
        *[(3, None, "ORG", True)] * 4,
        (3, "K3", "K3", False),
    ]


def test_conversion_reconciles_and_leaves_dangling_foreign_keys_unmatched(
    spark, registry, output_dir
):
    data_dir = registry(
        record("pa002", "K3", "19930101"),
        licenses=[license_row(3, 3, ADJUSTER), license_row(4, 3, ADJUSTER + 1)],
        legacy_codes=[legacy_code("RPAJ", "Public Adjust")],
    )
    views = {
        "class_view": "classes_now",
        "license_view": "licenses_now",
        "log_view": "log_now",
    }
    assert sorted_rows(
        run_licensing_conversion(spark, data_dir, output_dir=output_dir, **views)
    ) == [
        ("classes", "ADJ", 1, 1),
        ("classes", "PAD", 0, 1),
        ("classes", "PRO", 1, 1),
        ("classes", "SLB", 1, 1),
        ("dated_licenses", "TEST_RUN", 0, 1),
        ("gaps", "has_candidate", 1, 0),
        ("gaps", "other_class", 1, 1),
        ("log", "END", 0, 1),
        ("log", "START", 0, 1),
    ]
    matched_licenses_sql = (
        "SELECT license_id FROM licenses_now JOIN classes_now USING (license_class_id)"
    )
    assert sorted_rows(spark.sql(matched_licenses_sql)) == [(3,)]
