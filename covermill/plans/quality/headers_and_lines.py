"""Reconciliation checks between claim headers and their service lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    CLAIM_KEY,
    DENIED,
    FEED_KEY,
    FEED_MONTH_KEY,
    is_not_denied,
)
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import (
    combine_money_parts,
    ratio,
    split_money,
    sum_if,
    sum_or_zero,
)
from covermill.operators.changes import union_by_name
from covermill.sources.tables import read_tables


def _aggregate_headers_and_lines(
    claims: DataFrame, claim_lines: DataFrame
) -> DataFrame:
    """Return header and line row counts and paid amounts per claim key.

    The two tables are unioned and aggregated together to avoid a join.
    """

    def select_measures(df: DataFrame, prefix: str, paid_col: str) -> DataFrame:
        measures = {
            f"{prefix}_rows": F.lit(1),
            **split_money(paid_col, f"{prefix}_paid"),
        }
        return df.withColumns(measures).select(*CLAIM_KEY, *measures)

    headers = select_measures(claims, "header", "total_paid_charge")
    combined = union_by_name(
        headers, select_measures(claim_lines, "line", "paid_amount")
    )
    sum_exprs = [
        sum_or_zero(name).alias(name)
        for name in combined.columns
        if name not in CLAIM_KEY
    ]
    paid_amounts = {
        name: combine_money_parts(name) for name in ("header_paid", "line_paid")
    }
    return combined.groupBy(*CLAIM_KEY).agg(*sum_exprs).withColumns(paid_amounts)


def header_line_reconciliation(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Return claims with no lines, no header, or mismatched header and line paid amounts.

    Denied headers and lines are excluded, consistent with the metrics.
    """
    claim_totals = _aggregate_headers_and_lines(
        claims.where(is_not_denied()),
        claim_lines.where(is_not_denied("service_status")),
    )
    difference = F.col("header_paid") - F.col("line_paid")
    finding = (
        F.when(F.col("line_rows") == 0, "no_lines")
        .when(F.col("header_rows") == 0, "no_header")
        .when(difference != 0, "mismatch")
    )
    return claim_totals.where(all_not_null(*CLAIM_KEY) & finding.isNotNull()).select(
        *FEED_KEY,
        "empi_id",
        "claim_id",
        finding.alias("finding"),
        "header_rows",
        "line_rows",
        F.col("header_paid").cast("double"),
        F.col("line_paid").cast("double"),
        difference.cast("double").alias("difference"),
    )


def orphan_claim_lines(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Summarize lines with no matching header, by feed and cause.

    The cause is ``null_key`` if any of the line's key columns is null, ``other_person`` if the
    claim exists but not for the line's person, and ``unknown_claim`` otherwise.
    """
    has_full_key = all_not_null(*CLAIM_KEY)
    orphan_conditions = {
        "keyless": ~has_full_key,
        "headless": has_full_key & (F.col("header_rows") == 0),
    }
    by_claim_id = (
        _aggregate_headers_and_lines(claims, claim_lines)
        .groupBy(*FEED_KEY, "claim_id")
        .agg(
            F.bool_or(F.col("header_rows") > 0).alias("known"),
            *[
                F.struct(
                    sum_if(condition, "line_rows").alias("rows"),
                    sum_if(condition, "line_paid").alias("paid"),
                ).alias(name)
                for name, condition in orphan_conditions.items()
            ],
        )
    )
    totals_by_cause = F.create_map(
        F.lit("null_key"),
        "keyless",
        F.when(F.col("known"), "other_person").otherwise("unknown_claim"),
        "headless",
    )
    return (
        by_claim_id.where(F.coalesce("keyless.rows", "headless.rows").isNotNull())
        .select(
            *FEED_KEY, "claim_id", F.explode(totals_by_cause).alias("cause", "lines")
        )
        .where(F.col("lines.rows") > 0)
        .groupBy(*FEED_KEY, "cause")
        .agg(
            F.sum("lines.rows").alias("line_rows"),
            F.count("claim_id").alias("claim_count"),
            F.sum("lines.paid").cast("double").alias("paid_amount"),
        )
    )


def denial_rates(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Compute denial rates for claim rows and their lines, per feed and month.

    Both tables are aggregated to claim level first, so duplicate headers do not fan out the join.
    """
    header_counts = claims.groupBy(
        *CLAIM_KEY, F.col("incurred_from_month_id").alias("month_date_id")
    ).agg(
        F.count("*").alias("claim_rows"),
        F.count_if(F.col("claim_status") == DENIED).alias("denied_claim_rows"),
    )
    line_counts = claim_lines.groupBy(*CLAIM_KEY).agg(
        F.count("*").alias("line_rows"),
        F.count_if(F.col("service_status") == DENIED).alias("denied_line_rows"),
    )
    measures = []
    for level in ("claim", "line"):
        row_count = sum_or_zero(f"{level}_rows")
        denied_count = sum_or_zero(f"denied_{level}_rows")
        measures += [
            row_count.alias(f"{level}_rows"),
            denied_count.alias(f"denied_{level}_rows"),
            ratio(denied_count, row_count).alias(f"{level}_denial_rate"),
        ]
    return (
        header_counts.join(line_counts, CLAIM_KEY, "left")
        .groupBy(*FEED_MONTH_KEY)
        .agg(*measures)
    )


def run_header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims whose headers and lines do not reconcile."""
    return header_line_reconciliation(
        *read_tables(spark, data_dir, "claims", "claim_lines")
    )


def run_orphan_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service lines with no matching header, by cause."""
    return orphan_claim_lines(*read_tables(spark, data_dir, "claims", "claim_lines"))


def run_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly claim and line denial rates; denials are excluded from the metrics."""
    return denial_rates(*read_tables(spark, data_dir, "claims", "claim_lines"))
