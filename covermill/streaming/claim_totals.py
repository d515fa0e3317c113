"""Monthly claim header totals, updated incrementally as claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_MONTH_KEY, MED, PERSON_MONTH_KEY, RX
from covermill.functions.numbers import cast_to_doubles, sum_if
from covermill.plans.claims.matching import (
    prepare_non_denied_claims,
    enrolled_flag,
    aggregate_monthly_coverage,
    with_enrollment_match_count,
)
from covermill.plans.claims.metrics import (
    HEADER_AMOUNTS,
    METRICS_KEY,
    claim_multiplicity,
)
from covermill.plans.enrollment.eligibility import get_eligible_roster
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.scratch import cached
from covermill.sources.tables import read_table, stream_table
from covermill.streaming.runner import process_stream
from covermill.streaming.sinks import add_to_totals


def aggregate_header_totals(
    non_denied_claims: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Aggregate the claim metrics that are additive across batches, keeping amounts as decimals."""
    amounts = {
        name: F.col(column) * claim_multiplicity()
        for name, column in HEADER_AMOUNTS.items()
    }
    paid = amounts["paid"]
    return (
        with_enrollment_match_count(non_denied_claims, coverage)
        .groupBy(*FEED_MONTH_KEY, enrolled_flag())
        .agg(
            F.count("*").alias("claim_rows"),
            *[
                F.sum(amount).alias(f"hdr_ttl_{name}")
                for name, amount in amounts.items()
            ],
            *[
                sum_if(F.col("benefit_group") == group, paid).alias(
                    f"hdr_ttl_paid_{group}"
                )
                for group in (MED, RX)
            ],
        )
    )


def run_stream_claim_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Add incoming claims to the stored monthly totals by enrollment flag.

    Claims are joined to enrollment as of job start. The join runs per batch, where skewed person
    keys can be salted; a join inside a stateful stream could not adapt to the skew.
    """
    claims = prepare_non_denied_claims(stream_table(spark, data_dir, "claims")).select(
        *PERSON_MONTH_KEY, "benefit_group", *HEADER_AMOUNTS.values()
    )
    member_months = read_table(spark, data_dir, "member_months")
    coverage = aggregate_monthly_coverage(
        get_eligible_roster(member_months, settings, settings.sources)
    )
    empty_totals = aggregate_header_totals(
        create_empty_df(spark, claims.schema), coverage
    )
    totals_table = output_table(
        spark, output_dir, "live_claim_totals", initial=empty_totals
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        add_to_totals(
            totals_table,
            aggregate_header_totals(batch_df, coverage),
            METRICS_KEY,
            batch_name,
        )

    with cached(coverage):
        process_stream(claims, process_batch, totals_table, poll_seconds)
    amount_columns = [name for name in empty_totals.columns if name.startswith("hdr_")]
    return totals_table.read().withColumns(cast_to_doubles(*amount_columns))
