"""Tests for claim metrics and their maintenance jobs, using hand-calculated results."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from covermill.plans.claims.lines import run_claim_line_rollup
from covermill.plans.claims.matching import (
    run_claim_enrollment_match,
    run_unenrolled_claim_reasons,
)
from covermill.plans.claims.metrics import (
    run_claim_metrics,
    run_claim_metrics_all_populations,
    run_claim_metrics_scoped,
    run_claim_metrics_single_match,
)
from covermill.plans.claims.refresh import run_claim_metrics_incremental_refresh
from covermill.plans.claims.restatement import run_claim_metrics_restatement
from covermill.plans.claims.scope import EXCLUSION_INFO_TYPE, run_claims_in_scope
from covermill.plans.enrollment.eligibility import run_eligible_member_months
from covermill.settings import DEMO_REPORT
from covermill.sources.published import output_table
from tests.builders import claim, append_parquet_file, enrollment, line, sorted_rows

LATE_LOAD_TIME = datetime(2001, 6, 1, tzinfo=UTC)


def test_other_population_claim_is_unenrolled_unless_run_is_scoped(spark, warehouse):
    tables = warehouse(
        claims=[claim(population_id="POP2")],
        claim_lines=[line(population_id="POP2")],
        member_months=[enrollment(population_id="POP2")],
    )
    columns = (
        "population_id",
        "member_enrolled_ind",
        "hdr_ttl_paid",
        "service_line_count",
    )
    assert sorted_rows(run_claim_metrics(spark, tables), *columns) == [
        ("POP2", 0, 100, None)
    ]
    assert sorted_rows(run_claim_metrics_scoped(spark, tables)) == []

    other_client = replace(DEMO_REPORT, population_id="POP2", client_schema="other")
    metrics = run_claim_metrics(spark, tables, other_client)
    assert sorted_rows(metrics, "client_schema", *columns) == [
        ("other", "POP2", 1, 100, 1)
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (run_claim_metrics, (1, 200, 4, 200)),
        (run_claim_metrics_single_match, (1, 100, 2, 100)),
    ],
)
def test_second_feed_doubles_amounts_and_lines_but_not_claim_count(
    spark, warehouse, job, expected
):
    tables = warehouse(
        claims=[claim()],
        claim_lines=[line(line_number=1), line(line_number=2)],
        member_months=[
            enrollment(),
            enrollment(),
            enrollment(enrollment_source_description="B"),
        ],
    )
    columns = (
        "total_med_claim_count",
        "hdr_ttl_paid",
        "service_line_count",
        "svc_ttl_paid_med",
    )
    assert sorted_rows(job(spark, tables), *columns) == [expected]


def test_empty_measures_are_null_except_other_claim_type_counts(spark, warehouse):
    metrics = run_claim_metrics(spark, warehouse(claims=[claim()])).first()
    assert (metrics.total_med_claim_count, metrics.total_med_claim_line_count) == (
        1,
        None,
    )
    assert (metrics.total_rx_claim_count, metrics.total_rx_claim_line_count) == (0, 0)
    assert (metrics.hdr_ttl_paid_rx, metrics.service_paid_amount) == (None, None)


def test_claims_match_enrollment_by_benefit_type(spark, warehouse):
    tables = warehouse(
        claims=[
            claim(1, claim_status=None),
            claim(2, claim_status="D"),
            claim(3, form_type="Rx"),
            claim(4, form_type="X"),
            claim(5, form_type="Rx", empi_id=2),
            claim(6, empi_id=3),
            claim(7, empi_id=None),
        ],
        member_months=[
            enrollment(1),
            enrollment(2, benefit_type="Pharm Only"),
            enrollment(3, cms_exclusion_ind=None),
            enrollment(None),
        ],
    )
    matches = dict(
        sorted_rows(
            run_claim_enrollment_match(spark, tables), "claim_id", "matching_rows"
        )
    )
    assert matches == {1: 1, 3: 0, 4: 0, 5: 1, 6: 0, 7: 0}
    assert dict(
        sorted_rows(run_unenrolled_claim_reasons(spark, tables), "reason", "claim_rows")
    ) == {
        "enrolled": 2,
        "wrong_benefit": 1,
        "other_form": 1,
        "excluded_member": 1,
        "no_person": 1,
    }


@pytest.mark.parametrize(
    ("changes", "eligible"),
    [
        ({}, [1]),
        ({"excluded_plans": ()}, [1, 2]),
        ({"excluded_plans": ("Basic",)}, [2]),
        ({"sources": ("SRC7",)}, [4]),
        ({"begin": date(2000, 12, 1), "end": date(2000, 12, 1)}, [5]),
    ],
)
def test_settings_control_enrollment_eligibility(spark, warehouse, changes, eligible):
    enrollments = [
        enrollment(1),
        enrollment(2, plan_name="PLAN_X"),
        enrollment(3, plan_name=None),
        enrollment(4, claim_source_description="SRC7"),
        enrollment(5, date(2000, 12, 1)),
    ]
    settings = replace(DEMO_REPORT, **changes)
    result = run_eligible_member_months(
        spark, warehouse(member_months=enrollments), settings
    )
    assert [empi_id for (empi_id,) in sorted_rows(result, "empi_id")] == eligible


def test_rollup_counts_distinct_lines_and_sums_duplicates_exactly(spark, warehouse):
    line_numbers = [1, 1, 65, -63, 0, None, 2**31 - 1]
    lines = [line(line_number=number, paid="0.10") for number in line_numbers]
    tables = warehouse(claim_lines=[*lines, line(line_number=9, service_status="D")])
    rollup = run_claim_line_rollup(spark, tables)
    assert sorted_rows(rollup, "service_line_count", "service_paid_amount") == [
        (5, 0.7)
    ]


def test_offsetting_max_amounts_preserve_cent_precision(spark, warehouse):
    amounts = ["9999999999999999.99", "0.01", "-9999999999999999.99"]
    tables = warehouse(claim_lines=[line(paid=amount) for amount in amounts])
    assert sorted_rows(run_claim_line_rollup(spark, tables), "service_paid_amount") == [
        (0.01,)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_beyond_int64_cents_do_not_overflow(spark, warehouse, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    max_amount = "9999999999999999.99"
    headers = [claim(paid=f"-{max_amount}")] * 10
    lines = [line(paid=max_amount)] * 10
    tables = warehouse(claims=headers, claim_lines=lines)
    assert sorted_rows(run_claim_line_rollup(spark, tables), "service_paid_amount") == [
        (1e17,)
    ]
    metrics = run_claim_metrics(spark, tables)
    assert sorted_rows(metrics, "hdr_ttl_paid", "service_paid_amount") == [
        (-1e17, 1e18)
    ]


def test_exclusion_applies_only_when_starting_on_first_of_claim_month(spark, warehouse):
    exclusions = [
        {
            "empi_id": empi_id,
            "cms_member_info_type": EXCLUSION_INFO_TYPE,
            "effective_period_start_dt_id": start_date_id,
        }
        for empi_id, start_date_id in ((1, 20000301), (2, 20000315), (3, 20000201))
    ]
    tables = warehouse(
        claims=[claim(empi_id=n) for n in (1, 2, 3)], member_info=exclusions
    )
    assert sorted_rows(run_claims_in_scope(spark, tables), "empi_id") == [(2,), (3,)]


def test_population_partition_can_be_read_and_rebuilt_independently(
    spark, warehouse, output_dir
):
    tables = warehouse(claims=[claim(), claim(population_id="POP2")])
    run_claim_metrics_all_populations(spark, tables, output_dir=output_dir)
    before = output_table(spark, output_dir, "claim_metrics_by_population").read(
        ["POP1"]
    )

    append_parquet_file(tables, "claims", [claim(2), claim(2, population_id="POP2")])
    metrics = run_claim_metrics_all_populations(
        spark, tables, output_dir=output_dir, only_population="POP2"
    )
    assert sorted_rows(metrics, "population_id", "hdr_ttl_paid") == [
        ("POP1", 100),
        ("POP2", 200),
    ]
    assert sorted_rows(before, "population_id") == [("POP1",)]
    assert set(before.inputFiles()) < set(metrics.inputFiles())


def test_refresh_updates_only_affected_months_and_is_idempotent(
    spark, warehouse, output_dir
):
    tables = warehouse(
        claims=[
            claim(1, date(2000, 1, 5), loaded_at=None),
            claim(2, date(2000, 2, 5)),
            claim(3, date(2000, 3, 5)),
            claim(3, date(2000, 3, 5), loaded_at=LATE_LOAD_TIME),
            claim(4, date(2000, 4, 5), loaded_at=LATE_LOAD_TIME),
        ],
        claim_lines=[line(2, loaded_at=LATE_LOAD_TIME)],
    )
    columns = (
        "month_date_id",
        "stamp",
        "total_med_claim_count",
        "hdr_ttl_paid",
        "svc_ttl_paid_med",
    )
    for _ in range(2):
        metrics = run_claim_metrics_incremental_refresh(
            spark, tables, output_dir=output_dir
        )
        assert sorted_rows(
            metrics.withColumn("stamp", F.year("snapshot_dt_tm")), *columns
        ) == [
            (20000101, 2001, 1, 100, None),
            (20000201, 2002, 1, 100, 50),
            (20000301, 2002, 1, 200, None),
            (20000401, 2002, 1, 100, None),
        ]
        assert output_table(spark, output_dir, "claim_metrics").version == 2

    append_parquet_file(
        tables, "claim_lines", [line(1, loaded_at=LATE_LOAD_TIME.replace(year=2002))]
    )
    metrics = run_claim_metrics_incremental_refresh(
        spark,
        tables,
        output_dir=output_dir,
        refreshed_at=LATE_LOAD_TIME.replace(year=2003),
    )
    snapshot_years = sorted_rows(
        metrics.select("month_date_id", F.year("snapshot_dt_tm"))
    )
    assert [year for _, year in snapshot_years] == [2003, 2002, 2002, 2002]


def test_refresh_detects_file_changes_regardless_of_load_time(
    spark, warehouse, output_dir
):
    def refresh(year):
        metrics = run_claim_metrics_incremental_refresh(
            spark,
            tables,
            output_dir=output_dir,
            refreshed_at=LATE_LOAD_TIME.replace(year=year),
        )
        return sorted_rows(
            metrics.select("month_date_id", F.year("snapshot_dt_tm"), "hdr_ttl_paid")
        )

    january = date(2000, 1, 5)
    tables = warehouse(claims=[claim(1, january, loaded_at=LATE_LOAD_TIME), claim(2)])
    assert refresh(2002) == [(20000101, 2002, 100), (20000301, 2001, 100)]
    late_file = append_parquet_file(
        tables, "claims", [claim(3, january), claim(4, january, loaded_at=None)]
    )
    assert (
        refresh(2003) == refresh(2004) == [(20000101, 2003, 300), (20000301, 2001, 100)]
    )
    late_file.unlink()
    assert refresh(2005) == [(20000101, 2005, 100), (20000301, 2001, 100)]
    append_parquet_file(tables, "member_months", [enrollment()])
    assert refresh(2006) == [(20000101, 2005, 100), (20000301, 2006, 100)]


def test_restatement_compares_snapshots_as_originally_reported(
    spark, warehouse, output_dir
):
    tables = warehouse(
        claims=[claim(1), claim(2, paid="0.10", paid_date=date(2000, 9, 1))]
    )
    expected = [("POP1", "SRC0", 20000301, "restated", 1, 2, 100, 100.1, 0.1)]
    assert (
        sorted_rows(run_claim_metrics_restatement(spark, tables, output_dir))
        == expected
    )
    append_parquet_file(tables, "claims", [claim(3)])
    assert (
        sorted_rows(run_claim_metrics_restatement(spark, tables, output_dir))
        == expected
    )
