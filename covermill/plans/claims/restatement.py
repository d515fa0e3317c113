"""Snapshots of monthly claim totals by paid-through date, and the restatements between them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_MONTH_KEY
from covermill.functions.numbers import sum_or_zero
from covermill.plans.claims.matching import prepare_non_denied_claims
from covermill.settings import DEMO_REPORT, SettingsError
from covermill.sources.published import output_table
from covermill.sources.tables import read_table

DEMO_EARLIER_PAID_THROUGH = date(2000, 8, 31)


def build_paid_snapshot(claims: DataFrame, paid_through: date) -> DataFrame:
    """Compute distinct claim counts and exact paid totals per feed and month up to ``paid_through``."""
    return (
        prepare_non_denied_claims(claims)
        .where(F.col("paid_date") <= paid_through)
        .groupBy(*FEED_MONTH_KEY)
        .agg(
            F.count_distinct("claim_id").alias("claims"),
            sum_or_zero("total_paid_charge").alias("paid"),
        )
        .withColumn("paid_through", F.lit(paid_through))
    )


def find_restated_months(history: DataFrame, earlier: date, later: date) -> DataFrame:
    """Return the months that are new or have different totals in the later of two snapshots."""
    snapshot_filters = {
        "before": F.col("paid_through") == earlier,
        "after": F.col("paid_through") == later,
    }
    comparison = (
        history.where(snapshot_filters["before"] | snapshot_filters["after"])
        .groupBy(*FEED_MONTH_KEY)
        .agg(
            F.when(F.bool_or(snapshot_filters["before"]), "restated")
            .otherwise("new")
            .alias("change_type"),
            *[
                sum_or_zero(F.when(condition, F.col(measure))).alias(
                    f"{measure}_{suffix}"
                )
                for measure in ("claims", "paid")
                for suffix, condition in snapshot_filters.items()
            ],
        )
    )
    before = F.col("paid_before")
    after = F.col("paid_after")
    changed = comparison.where(
        (F.col("change_type") == "new")
        | (F.col("claims_before") != F.col("claims_after"))
        | (before != after)
    )
    amounts = {
        "paid_before": before,
        "paid_after": after,
        "paid_change": after - before,
    }
    return changed.withColumns(
        {name: value.cast("double") for name, value in amounts.items()}
    )


def run_claim_metrics_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier: date = DEMO_EARLIER_PAID_THROUGH,
    later: date = DEMO_REPORT.paid_through,
) -> DataFrame:
    """Report which months changed between the snapshots for two paid-through dates.

    Missing snapshots are added to the history. Existing snapshots record what was reported at the
    time and are not rebuilt.
    """
    if earlier >= later:
        raise SettingsError("earlier must be before later")
    claims = read_table(spark, data_dir, "claims")
    history = output_table(spark, output_dir, "claim_totals_history")
    for paid_through in (earlier, later):
        if paid_through.isoformat() not in history.parts:
            history.publish_part(
                build_paid_snapshot(claims, paid_through), paid_through.isoformat()
            )
    return find_restated_months(history.read(), earlier, later)
