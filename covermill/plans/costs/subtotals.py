"""Rollup of claim counts, claimant counts and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, is_not_denied
from covermill.functions.numbers import sum_or_zero
from covermill.sources.tables import read_table

_ROLLUP_COLUMNS = [*FEED_KEY, "service_year"]


def claim_cost_subtotals(claims: DataFrame) -> DataFrame:
    """Roll up claims by population, source and year, with subtotals and a grand total.

    ``detail_level`` is the number of active grouping columns, which distinguishes a subtotal from
    a group with a null key. Claims are pre-aggregated by member before the rollup expands the rows.
    """
    member_totals = (
        claims.where(is_not_denied())
        .groupBy(
            *FEED_KEY, F.year("incurred_from_date").alias("service_year"), "empi_id"
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("total_paid_charge").alias("paid"),
            F.sum("total_billed_charge").alias("billed"),
        )
    )
    totals = member_totals.rollup(*_ROLLUP_COLUMNS).agg(
        (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("detail_level"),
        F.sum("rows").alias("claim_rows"),
        F.count_distinct("empi_id").alias("claimants"),
        sum_or_zero("paid").cast("double").alias("paid_amount"),
        sum_or_zero("billed").cast("double").alias("billed_amount"),
    )
    return totals.select(
        "detail_level",
        *_ROLLUP_COLUMNS,
        "claim_rows",
        "claimants",
        "paid_amount",
        "billed_amount",
    )


def run_claim_cost_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total claims, claimants and cost by population, source and year, with subtotals."""
    return claim_cost_subtotals(read_table(spark, data_dir, "claims"))
