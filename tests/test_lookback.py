"""Tests for the pharmacy lookback, using hand-calculated results."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from covermill.plans.pharmacy.lookback import (
    run_rx_last_professional_visit,
    run_rx_lookback_by_claim,
    run_rx_lookback_gaps,
    run_rx_lookback_quality,
)
from covermill.plans.pharmacy.timeline import run_trailing_claims
from covermill.settings import DEMO_REPORT
from tests.builders import SERVICE_DAY, claim, sorted_rows, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write three Rx claims: one with prior visits, one with only a later visit, one with none."""
    visit_offsets = [(1, 0), (1, 365), (1, 365), (1, 366), (2, -1)]
    visits = [
        claim(10 + n, SERVICE_DAY - timedelta(days_before), empi_id=empi_id)
        for n, (empi_id, days_before) in enumerate(visit_offsets)
    ]
    fills = [claim(empi_id, form_type="Rx", empi_id=empi_id) for empi_id in (1, 2, 3)]
    return write_tables(
        tmp_path_factory.mktemp("lookback"), claims=(visits + fills) * 2
    )


def test_quality_report_counts_claim_once_per_prior_visit_date(spark, tables):
    assert sorted_rows(run_rx_lookback_quality(spark, tables)) == [
        ("SRC0", "POP1", 0.5, 0.25, 0.25, 4)
    ]


def test_gap_details_match_quality_report_counts(spark, tables):
    gaps = sorted_rows(
        run_rx_lookback_gaps(spark, tables), "rx_claim", "date_diff", "p_claim_count"
    )
    assert gaps == [("U1", 0, 1), ("U1", 365, 2), ("U1", 366, 1), ("U3", None, 0)]


def test_lookback_by_claim_ignores_visits_after_fill(spark, tables):
    report = sorted_rows(run_rx_lookback_by_claim(spark, tables))
    assert report == [("SRC0", "POP1", 3, 1, 0, 2, 0.33, 0.0, 0.67)]


def test_same_day_visit_counts_as_last_visit(spark, tables):
    columns = ("rx_claim", "last_visit_uid", "days_since_visit", "visit_days_in_year")
    assert sorted_rows(run_rx_last_professional_visit(spark, tables), *columns) == [
        ("U1", "U10", 0, 2),
        ("U2", None, None, 0),
        ("U3", None, None, 0),
    ]


def test_trailing_windows_handle_leap_day_as_of_date(spark, warehouse):
    days = [date(year, 2, day) for year in (1997, 1998) for day in (27, 28)]
    days += [date(2000, 2, 29), date(2000, 3, 1)]
    data_dir = warehouse(
        claims=[claim(1, day, form_type=f) for day in days for f in ("P", "Rx")]
    )
    leap_day_settings = replace(
        DEMO_REPORT, as_of=datetime(2000, 2, 29, 23, tzinfo=UTC)
    )
    trailing_claims = run_trailing_claims(spark, data_dir, leap_day_settings)
    actual = sorted_rows(trailing_claims, "form_type", "incurred_from_date")
    assert actual == [("P", day) for day in days[1:5]] + [
        ("Rx", day) for day in days[3:5]
    ]
