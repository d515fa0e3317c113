"""Helpers to run a job and capture the physical plans of its writes and its result."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from covermill.jobs import all_jobs

# Only these jobs need the free-text remark column, which accounts for most of a claim's size.
WHOLE_ROW_JOBS = {"claims_latest_upsert", "claims_file_load", "stream_claim_dedup"}

# Only this job may use a collect_* aggregate; its arrays hold at most one value per day.
LISTING_JOBS = {"retroactive_coverage_claims"}


class Run(NamedTuple):
    rows: pa.Table
    plans: str


@contextmanager
def recorded_runs(spark: SparkSession) -> Iterator[Callable[..., Run]]:
    """Yield a function that runs a job by name in a new session with the given options."""
    jobs = all_jobs()
    write_plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        write_plans[writer._df.sparkSession.conf.get("tests.run")].append(
            _get_executed_plan(writer._df)
        )
        original_write(writer, path)

    def run_job(name: str, data_dir: str, options: Mapping[str, str]) -> Run:
        session = spark.newSession()
        run_id = uuid.uuid4().hex
        base_options = {
            "tests.run": run_id,
            "spark.sql.maxMetadataStringLength": "10000",
        }
        for key, value in {**base_options, **options}.items():
            session.conf.set(key, value)
        result_df = jobs[name](session, data_dir)
        plans = "\n".join([*write_plans.pop(run_id, []), _get_executed_plan(result_df)])
        return Run(result_df.toArrow(), plans)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield run_job


def assert_valid_plans(name: str, plans: str) -> None:
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plans)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plans)
    assert name in LISTING_JOBS or "collect_" not in plans
    assert name in WHOLE_ROW_JOBS or not re.search("ReadSchema: .*remark", plans)


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
