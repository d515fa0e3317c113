"""Exact member counts, updated incrementally as rosters arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import has_benefit_type
from covermill.plans.payer.members import (
    MEMBER_COUNT_KEY,
    MEMBER_COUNTS,
    get_payer_roster,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.tables import stream_table
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import add_to_totals


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch times are equal.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _count_new_members(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy(*MEMBER_COUNT_KEY).agg(
        *[F.count_if(F.col("counts_in") == name).alias(name) for name in MEMBER_COUNTS]
    )


def run_stream_member_month_counts(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Count distinct members per payer and month as rosters arrive.

    The state store holds one small row per counted person, payer and month.
    """
    has_person_id = F.isnotnull("empi_id")
    metric_names = F.array_compact(
        F.array(
            *[
                F.when(has_person_id & has_benefit_type(benefit_type), name)
                for name, benefit_type in MEMBER_COUNTS.items()
            ]
        )
    )
    # Keep rows that match no metric, so that their payer and month appear with zero counts.
    memberships = get_payer_roster(
        stream_table(spark, data_dir, "member_months"), settings
    ).select(
        *MEMBER_COUNT_KEY, "empi_id", F.explode_outer(metric_names).alias("counts_in")
    )
    empty_counts = _count_new_members(create_empty_df(spark, memberships.schema))
    counts_table = output_table(
        spark, output_dir, "live_member_counts", initial=empty_counts
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        add_to_totals(
            counts_table, _count_new_members(batch_df), MEMBER_COUNT_KEY, batch_name
        )

    process_stream(
        deduplicate_stream(memberships), process_batch, counts_table, poll_seconds
    )
    return counts_table.read()
