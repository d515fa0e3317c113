"""Regression tests that check physical plans will scale on a cluster."""

import re

import pytest

from covermill.jobs import all_jobs
from tests.background import submit_for_each_name
from tests.builders import STATE, write_tables
from tests.recording import assert_valid_plans, recorded_runs

JOBS = all_jobs()


@pytest.fixture(scope="module")
def plans_of(spark):
    """Yield a helper that runs a job in its own session and returns its write and result plans."""

    def get_plans(name, data_dir, broadcast_limit="10m"):
        return run(
            name, data_dir, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ).plans

    with recorded_runs(spark) as run:
        yield get_plans


@pytest.mark.parametrize("name", JOBS)
class TestEveryJobOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(request, plans_of, tmp_path_factory):
        default_dir = write_tables(
            tmp_path_factory.mktemp("empty"), jurisdictions=[STATE]
        )
        input_dirs = {"claims_file_load": str(tmp_path_factory.mktemp("no_extracts"))}
        yield from submit_for_each_name(
            request, lambda name: plans_of(name, input_dirs.get(name, default_dir))
        )

    def test_runs_with_valid_plans(self, runs, name):
        assert_valid_plans(name, runs[name].result())


def test_claim_metrics_pushes_down_filters(plans_of, sample_dir):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plans_of("claim_metrics", sample_dir))
    )
    for predicate in (
        "EqualTo(population_id,POP1)",
        "In(claim_source_description, [SRC0,SRC1])",
        "GreaterThanOrEqual(month,1999-02-01)",
        "Not(EqualTo(claim_status,D))",
        "Not(EqualTo(service_status,D))",
    ):
        assert predicate in pushed_filters


def test_incremental_refresh_pushes_down_month_filters(plans_of, sample_dir):
    plans = plans_of("claim_metrics_incremental_refresh", sample_dir)
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plans))
    assert (
        "In(incurred_from_month_id, [" in pushed_filters
        and "In(month_date_id, [" in pushed_filters
    )


def test_partitioned_inputs_are_pruned(spark, plans_of, sample_dir, tmp_path):
    claims = spark.read.parquet(f"{sample_dir}/claims.parquet")
    claims.write.partitionBy("population_id").format("parquet").save(
        f"{tmp_path}/claims.parquet"
    )
    plan = plans_of("rx_lookback_quality", str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*population_id#\d+ = POP1", plan)


def test_lookback_report_scans_claims_once_without_joins(plans_of, sample_dir):
    plan = plans_of("rx_lookback_quality", sample_dir)
    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and "SortAggregate" not in plan
    )


def test_member_year_summary_does_not_shuffle_amounts_by_claim(plans_of, sample_dir):
    plan = plans_of("member_year_summary", sample_dir, broadcast_limit="-1")
    claim_aggregates = re.findall(r"HashAggregate\(keys=\[claim_id.*", plan)
    assert claim_aggregates and not any(
        "total_paid_charge" in node for node in claim_aggregates
    )
    assert plan.count("Exchange") == 5 and "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", ["high_cost_members", "claim_audit_sample"])
def test_top_n_jobs_apply_partial_limit_before_shuffle(plans_of, sample_dir, name):
    assert re.search("WindowGroupLimit .*Partial", plans_of(name, sample_dir))


@pytest.mark.parametrize("name", ["payer_metrics", "legacy_number_keys"])
def test_jobs_respect_session_broadcast_threshold(plans_of, sample_dir, name):
    assert "Broadcast" not in plans_of(name, sample_dir, broadcast_limit="-1")
