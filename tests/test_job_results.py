"""Tests that each job with a SQL spec returns exactly the same rows as its spec."""

import pytest

from covermill.jobs import all_jobs
from covermill.operators import joins
from covermill.specs import has_spec, load_spec_sql
from tests.background import submit_for_each_name
from tests.compare import assert_same_rows, query
from tests.recording import assert_valid_plans, recorded_runs

JOBS = all_jobs()

pytestmark = pytest.mark.parametrize("name", [name for name in JOBS if has_spec(name)])


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, sample_dir):
        yield from submit_for_each_name(
            request, lambda name: JOBS[name](spark, sample_dir).toArrow()
        )

    def test_result_matches_sql_spec(self, results, sample_dir, name):
        assert_same_rows(results[name].result(), query(sample_dir, load_spec_sql(name)))


class TestOnMessyTablesWithSaltedJoinsInAnotherTimeZone:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, messy_dir):
        spark_conf = {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with pytest.MonkeyPatch.context() as patch, recorded_runs(spark) as run:
            # Sample every row: a small fraction of this dataset would not detect any hot keys.
            patch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
            yield from submit_for_each_name(
                request, lambda name: run(name, messy_dir, spark_conf)
            )

    def test_result_matches_sql_spec(self, results, messy_dir, name):
        assert_same_rows(
            results[name].result().rows, query(messy_dir, load_spec_sql(name))
        )

    def test_query_plans_are_valid_for_large_tables(self, results, name):
        assert_valid_plans(name, results[name].result().plans)
