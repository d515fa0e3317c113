"""One hand-calculated test case for each of the smaller reports, independent of its SQL spec."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    SERVICE_DAY,
    STATE,
    agent,
    alias,
    claim,
    enrollment,
    legacy_code,
    license_class,
    license_row,
    record,
    sorted_rows,
    utilization_row,
)


def test_replacement_chains_are_classified_as_resolved_broken_or_cycle(run):
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6}
    claims = [
        claim(claim_id, replaces_claim_id=parent)
        for claim_id, parent in parents.items()
    ]
    chains_df = run("claim_replacement_chains", claims=claims)
    assert sorted_rows(chains_df, "claim_id", "outcome", "root_claim_id", "depth") == [
        (2, "resolved", 1, 1),
        (3, "resolved", 1, 2),
        (4, "broken", 4, 0),
        (5, "broken", 4, 1),
        (6, "cycle", None, None),
        (7, "cycle", None, None),
    ]


def test_lag_triangle_counts_calendar_months_up_to_paid_through_date(run):
    paid_dates = [
        date(2000, 3, 14),
        date(2000, 3, 31),
        date(2000, 4, 1),
        date(2000, 12, 1),
    ]
    triangle_df = run(
        "claim_lag_triangle", claims=[claim(paid_date=day) for day in paid_dates]
    )
    assert sorted_rows(triangle_df, "lag_months", "cumulative_paid") == [
        (0, 100),
        (1, 200),
    ]


def test_payment_speed_excludes_payments_before_service_date(run):
    claims = [
        claim(paid_date=SERVICE_DAY + timedelta(days)) for days in (-1, *range(9), 300)
    ]
    speed_df = run("claim_payment_speed", claims=claims)
    assert sorted_rows(
        speed_df, "claim_rows", "median_days", "p90_days", "p99_days"
    ) == [(10, 4, 8, 300)]


def test_rules_skip_rows_with_null_inputs(run):
    claims = [
        claim(paid=201),
        claim(paid=-200, claim_status="R"),
        claim(paid=None, form_type="RX"),
    ]
    violations_df = run("claim_rule_violations", claims=claims).where("broken_rows > 0")
    assert sorted_rows(violations_df, "rule", "checked_rows", "broken_rows") == [
        ("misspelled_form", 3, 1),
        ("paid_above_allowed", 2, 2),
        ("paid_above_billed", 2, 1),
    ]


def test_high_cost_members_breaks_ties_by_id(run):
    claims = [
        claim(empi_id=empi_id, paid=paid)
        for empi_id, paid in ((2, 25), (1, 25), (3, 50))
    ]
    ranked = sorted_rows(
        run("high_cost_members", claims=claims), "cost_rank", "empi_id", "cost_share"
    )
    assert ranked == [(1, 3, 0.5), (2, 1, 0.25), (3, 2, 0.25)]


def test_subtotals_sum_amounts_and_count_distinct_claimants(run):
    totals_df = run(
        "claim_cost_subtotals", claims=[claim(), claim(source_description=None)]
    )
    assert sorted_rows(totals_df, "detail_level", "claimants", "paid_amount") == [
        *[(level, 1, 200) for level in (0, 1)],
        *[(level, 1, 100) for level in (2, 2, 3, 3)],
    ]


def test_linear_trend_is_extrapolated_to_month_after_period(run):
    months = [date(1999, month_number, 1) for month_number in (2, 3, 4)]
    fit_df = run(
        "pmpm_trend_fit",
        claims=[claim(1, month, paid=20 + 4 * x) for x, month in enumerate(months)],
        member_months=[
            enrollment(empi_id, month) for empi_id in (1, 2) for month in months
        ],
    )
    assert sorted_rows(fit_df, "slope", "intercept", "next_month_pmpm") == [
        pytest.approx((2, 10, 54))
    ]


def test_pharmacy_member_months_exclude_pharm_only_benefit(run):
    benefits = [
        (1, "Medical and PHARMACY"),
        (1, "medical"),
        (2, "Pharm Only"),
        (None, "Medical"),
    ]
    enrollments = [
        enrollment(empi_id, benefit_type=benefit) for empi_id, benefit in benefits
    ]
    counts_df = run("member_month_counts", member_months=enrollments)
    assert sorted_rows(
        counts_df, "medical_member_months", "pharmacy_member_months"
    ) == [(1, 1)]


def test_monthly_control_totals_show_cost_duplicated_per_payer(run):
    enrollments = [enrollment(1), enrollment(2, payer_name="Second Payer")]
    claims = [claim(), claim(paid=7, empi_id=3)]
    totals_df = run("monthly_metrics", claims=claims, member_months=enrollments)
    actual = sorted_rows(
        totals_df, "table_name", "row_count", "snapshot_count", "medical_paid"
    )
    assert actual == [("claim_metrics", 2, 1, 107), ("payer_metrics", 2, 1, 200)]


def test_rates_per_thousand_deduplicate_members_across_payers(run):
    rates_df = run(
        "utilization_per_1000",
        member_months=[enrollment(1), enrollment(1, payer_name="Other"), enrollment(2)],
        utilization=[
            utilization_row("admission", acute_count=3, member_enrolled_ind=n)
            for n in (0, 1)
        ],
    )
    rate_columns = (
        "acute_admits_per_1000_mbr_yrs",
        "specialist_visits_per_1000_mbr_yrs",
    )
    assert sorted_rows(rates_df, *rate_columns) == [(18_000, None)]


def test_monthly_trend_lookback_includes_day_365_and_excludes_day_366(run):
    visits = [
        claim(1, SERVICE_DAY - timedelta(days), empi_id=days) for days in (365, 366)
    ]
    fills = [claim(2, form_type="Rx", empi_id=empi_id) for empi_id in (365, 366, 366)]
    trend_df = run("rx_lookback_monthly_trend", claims=visits + fills)
    assert sorted_rows(trend_df, "rx_claims", "unsupported_share") == [(2, 0.5)]


def test_month_completeness_requires_all_four_feeds(run):
    months_df = run(
        "feed_month_completeness",
        claims=[claim(), claim(1, date(2000, 4, 1))],
        member_months=[enrollment()],
        utilization=[utilization_row("admission"), utilization_row("encounter")],
    )
    assert months_df.count() == 22
    assert sorted_rows(months_df.where("is_complete"), "month_date_id") == [(20000301,)]


def test_duplicate_billing_ignores_repeated_rows_and_replacement_claims(run):
    claims = [claim(1), claim(1), claim(5), claim(9, replaces_claim_id=1)]
    duplicates_df = run("duplicate_billing", claims=claims + [claim(3, empi_id=2)] * 2)
    assert sorted_rows(
        duplicates_df, "claim_count", "first_claim_id", "last_claim_id"
    ) == [(2, 1, 5)]


def test_column_profile_distinguishes_null_from_empty_and_is_case_sensitive(run):
    claims = [claim(form_type=form) for form in ("P", "P", "p", "", None)]
    profile_df = run("claims_column_profile", claims=claims).where(
        "column_name = 'form_type'"
    )
    assert sorted_rows(profile_df) == [("SRC0", "form_type", 5, 1, 3, 2)]


def test_legacy_dates_are_classified_as_missing_zero_valid_or_malformed(run):
    raw_dates = [None, "", "00000000", "19930101", "19940228", "19940229", " 19930101"]
    quality_df = run(
        "legacy_date_quality",
        legacy_records=[record("pa002", "K", d) for d in raw_dates],
    )
    assert sorted_rows(quality_df) == [
        ("pa002", 7, 2, 1, 2, 2, date(1993, 1, 1), date(1994, 2, 28), 1)
    ]


def test_unmatched_records_suggest_match_on_normalized_number(run):
    unmatched_df = run(
        "legacy_unmatched_records",
        legacy_records=[
            record("pa002", number, None) for number in ("K1", " k1", "ORG", "K2")
        ],
        identity_aliases=[alias(1, "K1")],
        agents=[agent(1, oin="ORG")],
    )
    assert sorted_rows(unmatched_df, "pridno", "suggested_number") == [
        (" k1", "K1"),
        ("K2", None),
    ]


def test_integrity_check_distinguishes_null_from_orphaned_foreign_keys(run):
    licenses = [
        license_row(n, agent_id, None) for n, agent_id in enumerate((1, None, 9, 9))
    ]
    checks_df = run("licensing_integrity_check", licenses=licenses, agents=[agent(1)])
    assert checks_df.count() == 5 and ("license_agent", 4, 1, 2, 1) in sorted_rows(
        checks_df
    )


def test_license_codes_are_classified_as_present_missing_or_unmapped(run):
    coverage_df = run(
        "license_code_coverage",
        jurisdictions=[STATE],
        license_classes=[
            license_class(1, "BB", "Bail"),
            license_class(2, "mga", "Lower"),
        ],
        legacy_codes=[legacy_code(code) for code in ("BA", " BA ", "MGA", "ba")],
    )
    actual = sorted_rows(coverage_df, "legacy_code", "coverage", "code_rows")
    assert actual == [
        ("BA", "present", 2),
        ("MGA", "missing", 1),
        ("ba", "unmapped", 1),
    ]


def test_surrogate_keys_are_assigned_to_agent_numbers_first(run):
    records = [
        record("pa002", "A", None),
        record("ag002", "B", None),
        record("pa002", "B", None),
    ]
    assert sorted_rows(run("legacy_number_keys", legacy_records=records)) == [
        ("A", 2, 2),
        ("B", 1, 1),
    ]
