"""Tests for metrics tables shared by multiple populations."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from covermill.plans.payer.monthly_run import run_payer_metrics
from covermill.plans.payer.shared_tables import (
    run_population_metrics,
    run_shared_metrics_tables,
)
from covermill.plans.payer.updates import run_payer_visits
from covermill.settings import DEMO_REPORT
from covermill.sources.published import output_table
from covermill.specs import load_spec_sql
from tests.builders import claim, enrollment, sorted_rows
from tests.compare import assert_same_rows, fetch, query


@pytest.fixture
def tables(warehouse):
    return warehouse(
        claims=[claim(paid=1), claim(paid=2, population_id="POP2")],
        member_months=[enrollment(), enrollment(population_id="POP2")],
    )


def run_populations_separately(data_dir):
    """Compute the expected payer rows for each population, using the rerun settings for POP1."""
    rerun_dates = {
        "1999-02-01": "1999-03-01",
        "2000-11-01": "2000-12-01",
        "2001-01-01 00:00": "2001-02-01 00:00",
    }
    populations_sql = (
        "SELECT DISTINCT population_id FROM member_months WHERE population_id NOTNULL"
    )
    results = []
    for (population_id,) in fetch(data_dir, populations_sql):
        sql = load_spec_sql("payer_metrics")
        for old, new in (
            rerun_dates if population_id == "POP1" else {"POP1": population_id}
        ).items():
            sql = sql.replace(old, new)
        results.append(query(data_dir, sql))
    return pa.concat_tables(results)


@pytest.mark.parametrize(
    "job", [run_payer_metrics, run_payer_visits, run_population_metrics]
)
def test_run_preserves_rows_and_files_of_other_populations(
    spark, tables, output_dir, job
):
    def get_table(name):
        return output_table(spark, output_dir, name)

    job(spark, tables, DEMO_REPORT, output_dir)
    files = {
        n: get_table(n).read(["POP1"]).inputFiles()
        for n in ("claim_metrics", "payer_metrics")
    }
    job(spark, tables, replace(DEMO_REPORT, population_id="POP2"), output_dir)
    assert all(
        get_table(name).read(["POP1"]).inputFiles() == paths != []
        for name, paths in files.items()
    )
    payers_df = get_table("payer_metrics").read()
    claims_df = get_table("claim_metrics").read()
    assert sorted_rows(payers_df, "population_id", "medical_paid_pmpm") == [
        ("POP1", 1),
        ("POP2", 2),
    ]
    assert sorted_rows(claims_df, "population_id", "member_enrolled_ind") == [
        ("POP1", 1),
        ("POP2", 1),
    ]


def test_empty_rerun_removes_stale_rows(spark, tables, output_dir):
    empty_report = replace(DEMO_REPORT, end=date(1999, 2, 1))
    run_shared_metrics_tables(
        spark, tables, DEMO_REPORT, empty_report, output_dir, "costs", "payers"
    )
    assert sorted_rows(spark.sql("SELECT population_id FROM payers")) == [("POP2",)]
    enrollment_flags_df = spark.sql(
        "SELECT population_id, member_enrolled_ind FROM costs"
    )
    assert sorted_rows(enrollment_flags_df) == [("POP1", 0), ("POP2", 1)]


def test_single_pass_matches_separate_population_runs(spark, messy_dir):
    shared_df = run_shared_metrics_tables(spark, messy_dir)
    assert_same_rows(shared_df.toArrow(), run_populations_separately(messy_dir))


def test_string_ids_and_double_amounts_produce_same_rows(spark, sample_dir, tmp_path):
    def build_cast_sql(table, amount_col):
        id_casts = "'C-' || claim_id AS claim_id, empi_id::TEXT AS empi_id"
        return f"SELECT * REPLACE ({id_casts}, {amount_col}::DOUBLE AS {amount_col}) FROM {table}"

    sql_by_table = {
        "claims": build_cast_sql("claims", "total_paid_charge"),
        "claim_lines": build_cast_sql("claim_lines", "paid_amount"),
        "member_months": "FROM member_months",
        "utilization": "FROM utilization",
    }
    for table, sql in sql_by_table.items():
        pq.write_table(query(sample_dir, sql), tmp_path / f"{table}.parquet")
    shared_df = run_shared_metrics_tables(spark, str(tmp_path))
    assert_same_rows(shared_df.toArrow(), run_populations_separately(sample_dir))
