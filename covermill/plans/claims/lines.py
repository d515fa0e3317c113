"""Claim-level aggregation of service lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import CLAIM_KEY, in_feeds, is_not_denied
from covermill.functions.numbers import (
    bit_mask,
    combine_money_parts,
    split_money,
    sum_or_zero,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table

# Maps each amount type to its service line column.
LINE_AMOUNTS = {
    "paid": "paid_amount",
    "billed": "billed_amount",
    "allowed": "service_allowed_amount",
}


def line_totals(claim_lines: DataFrame) -> DataFrame:
    """Aggregate non-denied lines per claim into ``service_line_count`` and ``line_AMOUNT`` parts.

    Duplicate lines are counted once, but all of their amounts are summed. Line numbers are tracked
    in 64-bit bitmaps, so a typical claim is shuffled as one row instead of one row per line.
    """
    line_number = F.col("line_number")
    amount_parts = {}
    for amount_type, column in LINE_AMOUNTS.items():
        amount_parts |= split_money(column, f"line_{amount_type}")
    block_totals = (
        claim_lines.where(is_not_denied("service_status"))
        .groupBy(*CLAIM_KEY, F.shiftright(F.zeroifnull(line_number), 6).alias("block"))
        .agg(
            F.bit_count(F.bit_or(bit_mask(line_number))).alias("lines"),
            *[F.sum(part).alias(name) for name, part in amount_parts.items()],
        )
    )
    return block_totals.groupBy(*CLAIM_KEY).agg(
        sum_or_zero("lines").alias("service_line_count"),
        *[F.sum(name).alias(name) for name in amount_parts],
    )


def aggregate_claim_lines(
    claim_lines: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Total lines per claim for the configured population and sources, without requiring a header."""
    totals = line_totals(
        claim_lines.where(in_feeds(settings.population_id, settings.sources))
    )
    return totals.select(
        "population_id",
        "claim_id",
        "empi_id",
        "source_description",
        "service_line_count",
        *[
            combine_money_parts(f"line_{amount_type}")
            .cast("double")
            .alias(f"service_{amount_type}_amount")
            for amount_type in LINE_AMOUNTS
        ],
    )


def run_claim_line_rollup(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Aggregate the non-denied service lines of each claim."""
    return aggregate_claim_lines(read_table(spark, data_dir, "claim_lines"), settings)
