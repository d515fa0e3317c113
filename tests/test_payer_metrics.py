"""Tests for payer metrics against hand-computed values, and for monthly run failure recovery."""

import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covermill.plans.payer import monthly_run
from covermill.plans.payer.monthly_run import publish_monthly_metrics, run_payer_metrics
from covermill.plans.payer.pmpm import run_payer_attributed_pmpm
from covermill.plans.payer.updates import (
    run_payer_admissions,
    run_payer_uncovered_claims,
    run_payer_visits,
)
from covermill.settings import DEMO_REPORT
from covermill.sources.published import output_table
from covermill.sources.schemas import SchemaError
from tests.builders import (
    claim,
    enrollment,
    line,
    sorted_rows,
    utilization_row,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write one month of data for three sources. Only SRC0 and SRC1 are report claim sources."""
    in_src1 = {"source_description": "SRC1"}
    in_src2 = {"source_description": "SRC2"}
    return write_tables(
        tmp_path_factory.mktemp("payers"),
        claims=[
            claim(1, paid=300),
            claim(2, paid=40, form_type="Rx"),
            claim(3, paid=29, **in_src1),
            *[claim(n, empi_id=99) for n in (4, 5)],
            *[claim(n, empi_id=99, population_id="POP2") for n in range(6, 11)],
            claim(11, **in_src2),
        ],
        claim_lines=[line(4, line_number, empi_id=99) for line_number in range(3)],
        member_months=[
            enrollment(1, payer_name="One"),
            enrollment(1, payer_name="One", benefit_type="Pharm Only"),
            *[enrollment(empi_id, payer_name="Two") for empi_id in (2, 3)],
            *[
                enrollment(n, payer_name="Big", claim_source_description="SRC1")
                for n in range(200)
            ],
            enrollment(1, payer_name="Unlisted", claim_source_description="SRC2"),
        ],
        utilization=[
            utilization_row(
                "admission", acute_count=1, acute_days_total=10, acute_days_avg=10
            ),
            utilization_row(
                "admission", acute_count=9, acute_days_total=18, acute_days_avg=2
            ),
            utilization_row("admission", acute_count=70, member_enrolled_ind=0),
            utilization_row("admission", acute_count=5, **in_src2),
            utilization_row("encounter", specialist_visit_count=4),
            utilization_row("encounter", specialist_visit_count=6, **in_src2),
        ],
    )


@pytest.fixture(scope="module")
def payers(spark, tables):
    return {row.payer: row for row in run_payer_metrics(spark, tables).collect()}


def get_table_versions(spark, output_dir):
    table_names = ("claim_metrics", "payer_metrics")
    return [output_table(spark, output_dir, name).version for name in table_names]


def test_pmpm_divides_total_source_cost_by_payer_member_months(payers):
    costs = [
        (payers[n].medical_total_paid_amount, payers[n].medical_paid_pmpm)
        for n in payers
    ]
    assert {(300, 300), (300, 150)} < set(costs)


def test_attributed_costs_are_additive_across_payers(spark, tables):
    costs = dict(
        sorted_rows(run_payer_attributed_pmpm(spark, tables), "payer", "paid_amount")
    )
    assert (costs["One"], costs["Two"]) == (300, 0)


def test_pmpm_rounds_half_up(payers):
    assert (payers["Big"].medical_member_months, payers["Big"].medical_paid_pmpm) == (
        200,
        0.15,
    )


def test_benefit_can_cover_pharmacy_claims_without_adding_member_months(payers):
    payer = payers["One"]
    assert (payer.pharmacy_total_paid_amount, payer.pharmacy_member_months) == (40, 0)
    assert payer.pharmacy_paid_pmpm is None


def test_length_of_stay_is_mean_of_means_and_null_overwrites_zero(payers):
    payer = payers["Two"]
    assert (payer.acute_admit_count, payer.acute_days, payer.acute_avg_los) == (
        10,
        28,
        6.0,
    )
    assert (payer.er_admit_count, payers["Big"].er_admit_count) == (None, 0)


def test_uncovered_claim_counts_exclude_other_populations(payers):
    assert payers["One"].claim_count_for_persons_with_no_coverage == 2
    assert payers["One"].claim_line_count_for_persons_with_no_coverage == 3


def test_unlisted_source_receives_only_admissions_update(payers):
    unlisted = payers["Unlisted"]
    assert (unlisted.acute_admit_count, unlisted.medical_total_paid_amount) == (5, None)
    assert (unlisted.specialist_visit_count, payers["One"].specialist_visit_count) == (
        0,
        4,
    )
    assert unlisted.claim_count_for_persons_with_no_coverage == 0


def test_per_1000_rates_remain_zero(payers):
    rates = [
        value for name, value in payers["One"].asDict().items() if "per_1000" in name
    ]
    assert rates == [0.0] * 6


def test_out_of_order_and_repeated_updates_match_full_run(
    spark, tables, payers, output_dir
):
    for job in (run_payer_visits, run_payer_uncovered_claims, run_payer_admissions):
        job(spark, tables, output_dir=output_dir)
    run_payer_visits(spark, tables, output_dir=output_dir)
    published_df = output_table(spark, output_dir, "payer_metrics").read()
    assert {row.payer: row for row in published_df.collect()} == payers


def test_failed_run_resumes_without_rebuilding_published_tables(
    spark, tables, output_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        failing_df = spark.range(1).select(
            F.raise_error("the disk is full").cast("int")
        )
        patch.setattr(monthly_run, "payer_metrics", lambda *_: failing_df)
        with pytest.raises(PySparkException, match="the disk is full"):
            publish_monthly_metrics(spark, tables, output_dir, DEMO_REPORT)
    assert get_table_versions(spark, output_dir) == [1, 0]

    for _ in range(2):
        publish_monthly_metrics(spark, tables, output_dir, DEMO_REPORT)
        assert get_table_versions(spark, output_dir) == [1, 1]

    next_month_report = replace(DEMO_REPORT, as_of=datetime(2001, 2, 1, tzinfo=UTC))
    publish_monthly_metrics(
        spark, tables, output_dir, next_month_report, stop_after_claims=True
    )
    assert get_table_versions(spark, output_dir) == [2, 1]


def test_invalid_payer_metrics_input_schema_fails_before_any_write(
    spark, warehouse, output_dir
):
    data_dir = warehouse(claims=[claim()])
    spark.range(1).write.mode("overwrite").parquet(f"{data_dir}/utilization.parquet")
    with pytest.raises(SchemaError, match="utilization: kind is missing"):
        publish_monthly_metrics(spark, data_dir, output_dir, DEMO_REPORT)
    assert os.listdir(output_dir) == []
