"""Tests for the enrollment, cost and quality reports against hand-computed values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    LOAD_TIME,
    agent,
    alias,
    claim,
    enrollment,
    legacy_code,
    license_row,
    line,
    sorted_rows,
)


def month(number):
    """Return the first day of the given month number, where 1 is January 2000."""
    year_offset, month_index = divmod(number - 1, 12)
    return date(2000 + year_offset, month_index + 1, 1)


def test_enrollment_span_crosses_year_boundary_and_ends_at_gap(run):
    enrollments = [enrollment(1, month(number)) for number in (0, 1, 1, 4)]
    spans_df = run("enrollment_spans", member_months=enrollments)
    assert sorted_rows(
        spans_df, "start_month", "end_month", "months", "gap_months_before"
    ) == [
        (month(0), month(1), 2, None),
        (month(4), month(4), 1, 2),
    ]


def test_payer_switch_counts_as_disenrollment_and_new_enrollment(run):
    records = [(1, 1, "A"), (1, 2, "B"), (1, 3, "B"), (2, 1, "A"), (2, 3, "B")]
    enrollments = [
        enrollment(empi_id, month(n), payer_name=payer) for empi_id, n, payer in records
    ]
    assert sorted_rows(
        run("enrollment_churn", member_months=enrollments).drop("population_id")
    ) == [
        ("A", month(1), 2, 0, 2, 0),
        ("A", month(2), 0, 0, 0, 2),
        ("B", month(2), 1, 0, 1, 0),
        ("B", month(3), 2, 1, 1, 0),
    ]
    assert sorted_rows(run("payer_switches", member_months=enrollments)) == [
        ("POP1", month(2), "A", "B", 1)
    ]


def test_recent_months_use_development_factors_from_older_months(run):
    # Cumulative paid amounts grow by 50% from lag 0 to 1, and by 10% from lag 1 to 2.
    payments = [
        (9, 9, 100),
        (9, 10, 50),
        (9, 11, 15),
        (10, 10, 200),
        (10, 11, 100),
        (11, 11, 40),
    ]
    claims = [
        claim(1, month(incurred), amount, paid_date=month(paid))
        for incurred, paid, amount in payments
    ]
    estimates_df = run("claim_completion_factors", claims=claims)
    assert sorted_rows(
        estimates_df, "age_months", "development_factor", "estimated_final_paid"
    ) == [
        pytest.approx((0, 1.65, 66)),
        pytest.approx((1, 1.1, 330)),
        pytest.approx((2, 1.0, 165)),
    ]


def test_rolling_pmpm_window_spans_twelve_calendar_months_not_rows(run):
    months = [month(number) for number in (1, 12, 13)]
    rolling_df = run(
        "rolling_pmpm",
        claims=[claim(1, months[0], paid=90), claim(2, month(6), paid=999)],
        member_months=[enrollment(1, month_start) for month_start in months],
    )
    actual = sorted_rows(rolling_df, "month", "months_present", "pmpm_12m")
    assert actual == [(months[0], 1, 90), (months[1], 2, 45), (months[2], 2, 0)]


def test_utilization_and_price_effects_sum_to_pmpm_change(run):
    breakdown_df = run(
        "pmpm_change_breakdown",
        claims=[
            claim(1, month(0), paid=100),
            *[claim(n, month(1), paid=150) for n in (2, 3)],
        ],
        member_months=[enrollment(1, month(0)), enrollment(1, month(1))],
    )
    actual = sorted_rows(
        breakdown_df, "prior_pmpm", "utilization_effect", "price_effect", "pmpm"
    )
    assert actual == [(100, 125, 75, 300)]


def test_cost_concentration_rounds_member_counts_up(run):
    claims = [
        claim(paid=paid, empi_id=n) for n, paid in enumerate([60, 10, 10, 10, 10])
    ]
    shares_df = run("cost_concentration", claims=claims).where(
        "top_percent IN (1, 20, 50)"
    )
    actual = sorted_rows(shares_df, "top_percent", "people", "cost_share")
    assert actual == [(1, 1, 0.6), (20, 1, 0.6), (50, 3, 0.8)]


def test_final_action_drops_duplicates_old_versions_and_replaced_claims(run):
    claims = [
        claim(1, paid=100),
        claim(1, paid=100),
        claim(1, paid=80, loaded_at=LOAD_TIME + timedelta(1)),
        claim(2, paid=70, replaces_claim_id=1),
        claim(3, paid=60, replaces_claim_id=2, claim_status="D"),
    ]
    [totals] = sorted_rows(run("claim_final_action_totals", claims=claims))
    assert totals[3:] == (4, 350, 2, 150, 1, 70)


@pytest.mark.parametrize(
    "replaces",
    [
        pytest.param({1: 3, 2: 1, 3: 2}, id="loop"),
        pytest.param({1: None, 2: 1, 3: 1}, id="fork"),
        pytest.param({7: None, 0: 7, 3: 0}, id="through a denied claim"),
        pytest.param({2: 99, 3: 99}, id="from a missing claim"),
    ],
)
def test_final_action_counts_each_replacement_chain_once(run, replaces):
    claims = [
        claim(n, paid=n, replaces_claim_id=parent, claim_status="A" if n else "D")
        for n, parent in replaces.items()
    ]
    totals_df = run("claim_final_action_totals", claims=claims)
    assert sorted_rows(totals_df, "final_rows", "final_paid") == [(1, 3)]


def test_payer_name_variants_match_non_ascii_names(run):
    enrollments = [
        enrollment(payer_name=name) for name in ("Santé", "Santé", " SANTÉ", "Sante")
    ]
    variants_df = run("payer_name_variants", member_months=enrollments)
    assert sorted_rows(variants_df, "payer", "usual_spelling") == [(" SANTÉ", "Santé")]


def test_claims_with_null_ids_are_scored_individually(run):
    claims = [claim(None, paid=paid, claim_uid=None) for paid in (900_000, 10, 12)]
    scores = sorted_rows(
        run("claim_anomaly_scores", claims=claims), "review_rank", "paid_amount"
    )
    assert len(scores) == 3 and scores[0] == (1, 900_000)


def test_reconciliation_reports_only_unbalanced_claims(run):
    lines = [line(1), line(1), line(2), line(3, service_status="D"), line(4)]
    headers = [claim(n) for n in (1, 2, 3)]
    findings_df = run("header_line_reconciliation", claims=headers, claim_lines=lines)
    assert sorted_rows(findings_df, "claim_id", "finding", "difference") == [
        (2, "mismatch", 50),
        (3, "no_lines", 100),
        (4, "no_header", -50),
    ]


def test_duplicate_headers_do_not_fan_out_lines_in_denial_rates(run):
    claims = [
        claim(1),
        claim(1),
        claim(1, claim_status="D"),
        claim(2, claim_status="d"),
    ]
    rates_df = run(
        "denial_rates",
        claims=claims,
        claim_lines=[line(1), line(1, service_status="D")],
    )
    assert sorted_rows(
        rates_df, "claim_denial_rate", "line_rows", "line_denial_rate"
    ) == [(0.25, 2, 0.5)]


def test_overlaps_overstate_paid_amount_once_per_extra_enrollment_feed(run):
    enrollments = [enrollment(enrollment_source_description=feed) for feed in "AABC"]
    overlaps_df = run(
        "enrollment_overlaps", claims=[claim(1), claim(2)], member_months=enrollments
    )
    assert sorted_rows(
        overlaps_df, "enrollment_rows", "claim_rows", "overstated_paid"
    ) == [(3, 2, 400)]


def test_member_year_summary_aggregates_months_claims_and_lines(run):
    summary_df = run(
        "member_year_summary",
        claims=[
            claim(1),
            claim(1),
            claim(2, paid=7, form_type="Rx"),
            claim(3, claim_status="D"),
        ],
        claim_lines=[line(1, 1), line(1, 2), line(1, 2), line(3)],
        member_months=[enrollment(day=month(n)) for n in (1, 1, 12)],
    )
    columns = (
        "enrolled_months",
        "claim_rows",
        "service_lines",
        "medical_paid",
        "pharmacy_paid",
    )
    assert sorted_rows(summary_df, *columns) == [(2, 3, 2, 200, 7)]


def test_member_year_summary_handles_duplicate_ids_and_nulls(run):
    summary_df = run(
        "member_year_summary",
        claims=[
            claim(1),
            claim(1, paid=-30, form_type="Rx"),
            claim(1, date(2001, 3, 1), paid=None),
            claim(None),
            claim(2, source_description=None, form_type=None),
            claim(3, empi_id=None),
            claim(3, incurred_from_date=None),
        ],
        claim_lines=[
            *[line(1, line_number) for line_number in (1, 1, 65, None)],
            line(None),
            line(2, source_description=None),
            line(3),
        ],
        member_months=[enrollment(2), enrollment(None)],
    )
    assert sorted_rows(summary_df.drop("population_id")) == [
        (1, 2000, 0, 4, 2, 200, -30),
        (1, 2001, 0, 1, 2, 0, 0),
        (2, 2000, 1, 0, 0, 0, 0),
    ]


def test_member_year_summary_sums_max_amounts_without_precision_loss(run):
    max_amount = Decimal("9999999999999999.99")
    amounts = [*[max_amount] * 12, *[-max_amount] * 12, Decimal("0.07")]
    summary_df = run(
        "member_year_summary", claims=[claim(paid=amount) for amount in amounts]
    )
    assert sorted_rows(summary_df, "medical_paid", "service_lines") == [(0.07, 0)]


def test_orphan_lines_are_classified_by_first_matching_cause(run):
    lines = [
        line(1),
        line(1, empi_id=2),
        line(2),
        line(3),
        line(3),
        line(1, empi_id=None),
    ]
    headers = [claim(1), claim(2, empi_id=None)]
    orphans_df = run("orphan_claim_lines", claims=headers, claim_lines=lines)
    assert sorted_rows(orphans_df, "cause", "line_rows", "claim_count") == [
        ("null_key", 1, 1),
        ("other_person", 2, 2),
        ("unknown_claim", 2, 1),
    ]


def test_volume_outliers_flag_missing_and_doubled_months(run):
    volumes = [100, 110, 90, 100, 100, 100, 115, 0, 200]
    claims = [
        claim(1, month(n)) for n, volume in enumerate(volumes) for _ in range(volume)
    ]
    outliers = sorted_rows(
        run("feed_volume_outliers", claims=claims), "month", "finding"
    )
    assert outliers == [(month(7), "drop"), (month(8), "spike")]


def test_volume_outliers_flag_stopped_feed_and_ignore_out_of_range_dates(run):
    months = {"SRC0": range(1, 13), "SRC1": range(1, 10)}
    claims = [
        claim(1, month(n), source_description=feed)
        for feed in months
        for n in months[feed]
    ]
    out_of_range_claims = [claim(1, date(1990, 1, 1)), claim(1, date(2030, 1, 1))]
    outliers_df = run("feed_volume_outliers", claims=claims * 50 + out_of_range_claims)
    expected = [("SRC1", month(n), "drop") for n in (10, 11, 12)]
    assert (
        sorted_rows(outliers_df, "source_description", "month", "finding") == expected
    )


def test_full_year_coverage_requires_thirteen_consecutive_months(run):
    enrolled_months = {1: range(-11, 2), 2: range(-10, 2), 3: range(-20, 1)}
    report_df = run(
        "rx_lookback_by_coverage",
        claims=[claim(n, month(1), form_type="Rx", empi_id=n) for n in enrolled_months],
        member_months=[
            enrollment(empi_id, month(n))
            for empi_id, span in enrolled_months.items()
            for n in span
        ],
    )
    actual = sorted_rows(report_df, "coverage", "unsupported_claims")
    assert actual == [("full_year", 1), ("not_enrolled", 1), ("part_year", 1)]


def test_overlapping_or_adjacent_validity_periods_are_merged(run):
    periods = [(1, 10), (2, 3), (11, 12), (15, None), (14, 13)]
    codes = [
        legacy_code(
            "MGA", beg_dte=date(1990, 1, begin), end_dte=end and date(1990, 1, end)
        )
        for begin, end in periods
    ]
    assert sorted_rows(run("license_class_validity", legacy_codes=codes)) == [
        ("MGA", date(1990, 1, 1), date(1990, 1, 12), 3, None),
        ("MGA", date(1990, 1, 15), None, 1, 2),
    ]


def test_identity_clusters_link_transitively_only_through_agents(run):
    tables = {
        "agents": [agent(1, npn="N"), agent(2, npn="N"), agent(3), agent(4), agent(5)],
        "identity_aliases": [
            *[alias(entity_id, "A") for entity_id in (2, 3, 99)],
            *[alias(entity_id, "B") for entity_id in (99, 4)],
            *[alias(entity_id, None) for entity_id in (4, 5)],
        ],
        "licenses": [
            license_row(10 + licensee_id, licensee_id, 1) for licensee_id in (1, 3, 4)
        ],
    }
    clusters = sorted_rows(run("licensee_identity_clusters", **tables))
    assert clusters == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    duplicates_df = run("duplicate_licenses", **tables)
    assert sorted_rows(
        duplicates_df, "cluster_id", "first_license_id", "last_license_id"
    ) == [(1, 11, 13)]
