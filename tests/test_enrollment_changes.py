"""Tests for retroactive enrollment changes, using hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from covermill.plans.claims import refresh
from covermill.plans.claims.refresh import run_claim_metrics_enrollment_refresh
from covermill.plans.claims.retroactive import run_retroactive_coverage_claims
from covermill.sources.published import output_table
from tests.builders import (
    enrollment_change_row,
    claim,
    append_parquet_file,
    enrollment,
    sorted_rows,
)

JANUARY = date(2000, 1, 5)
FEBRUARY = date(2000, 2, 5)
SECOND_LOAD_TIME = datetime(2001, 2, 1, tzinfo=UTC)


def get_enrollment_rows(metrics):
    snapshot_month = F.date_format("snapshot_dt_tm", "yyyy-MM")
    return sorted_rows(
        metrics.select("month_date_id", "member_enrolled_ind", snapshot_month)
    )


def test_applies_highest_change_id_and_refreshes_all_affected_months(
    spark, warehouse, output_dir
):
    tables = warehouse(
        claims=[claim(1, JANUARY), claim(2, FEBRUARY), claim(3)],
        member_months=[enrollment(day=FEBRUARY), enrollment()],
        enrollment_changes=[
            enrollment_change_row(1, "upsert", day=JANUARY),
            enrollment_change_row(
                2, "delete", day=FEBRUARY, loaded_at=SECOND_LOAD_TIME
            ),
            enrollment_change_row(9, "upsert", plan_name=None),
            enrollment_change_row(3, "upsert", loaded_at=None),
            enrollment_change_row(4, "DELETE", day=JANUARY),
            enrollment_change_row(
                5, "delete", day=JANUARY, benefit_type=None, loaded_at=None
            ),
        ],
    )
    for _ in range(2):
        metrics = run_claim_metrics_enrollment_refresh(
            spark, tables, output_dir=output_dir
        )
        assert get_enrollment_rows(metrics) == [
            (20000101, 1, "2001-01"),
            (20000201, 0, "2001-04"),
            (20000301, 0, "2002-01"),
        ]
        assert output_table(spark, output_dir, "claim_metrics").version == 3
        quarantine = output_table(
            spark, output_dir, "invalid_enrollment_changes"
        ).read()
        assert sorted_rows(quarantine, "change_id") == [(4,), (5,)]


def test_backdated_change_applies_after_failed_refresh(
    spark, warehouse, output_dir, monkeypatch
):
    tables = warehouse(claims=[claim()], member_months=[enrollment()])
    run_claim_metrics_enrollment_refresh(spark, tables, output_dir=output_dir)
    append_parquet_file(
        tables, "enrollment_changes", [enrollment_change_row(1, "delete")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "publish_population", lambda *_, **__: 1 / 0)
        run_claim_metrics_enrollment_refresh(spark, tables, output_dir=output_dir)
    metrics = run_claim_metrics_enrollment_refresh(spark, tables, output_dir=output_dir)
    assert sorted_rows(metrics, "member_enrolled_ind") == [(0,)]


def test_returns_only_claims_with_coverage_changed_since_paid_date(spark, warehouse):
    paid_at = datetime(2000, 3, 15, tzinfo=UTC)
    changes = [
        enrollment_change_row(1, "delete", 1, loaded_at=paid_at),
        enrollment_change_row(
            2, "delete", 2, loaded_at=paid_at - timedelta(microseconds=1)
        ),
        enrollment_change_row(3, "delete", 3),
        enrollment_change_row(4, "upsert", 3, loaded_at=SECOND_LOAD_TIME),
        enrollment_change_row(6, "upsert", 4),
        enrollment_change_row(5, "delete", 4, loaded_at=SECOND_LOAD_TIME),
        enrollment_change_row(7, "delete", 5),
        enrollment_change_row(8, "upsert", 6, loaded_at=None),
    ]
    second_feed = enrollment(5, enrollment_source_description=None)
    tables = warehouse(
        claims=[
            *[claim(empi_id=n) for n in (1, 1, 2, 3, 4, 5, 6)],
            claim(form_type="Rx"),
        ],
        member_months=[*[enrollment(n) for n in range(1, 6)], second_feed],
        enrollment_changes=changes,
    )
    result = run_retroactive_coverage_claims(spark, tables)
    assert sorted_rows(result, "empi_id", "coverage_change") == [
        (1, "lost"),
        (1, "lost"),
        (6, "gained"),
    ]
