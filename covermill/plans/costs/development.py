"""Claim lag triangles and chain-ladder estimates of final paid amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, is_not_denied
from covermill.functions.dates import month_from_number, month_number
from covermill.functions.numbers import cast_to_doubles, ratio, sum_or_zero
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table


def _aggregate_lag_triangle(claims: DataFrame, paid_through: date) -> DataFrame:
    """Aggregate row counts and exact paid amounts by feed, service month and lag in months."""
    incurred_date = F.col("incurred_from_date")
    paid_date = F.col("paid_date")
    return (
        claims.where(
            is_not_denied() & (incurred_date <= paid_date) & (paid_date <= paid_through)
        )
        .groupBy(
            *FEED_KEY,
            F.trunc(incurred_date, "month").alias("incurred_month"),
            (month_number(paid_date) - month_number(incurred_date)).alias("lag_months"),
        )
        .agg(
            F.count("*").alias("claim_rows"),
            sum_or_zero("total_paid_charge").alias("paid_amount"),
        )
    )


def claim_lag_triangle(claims: DataFrame, paid_through: date) -> DataFrame:
    """Return incremental and cumulative paid amounts per feed, service month and lag."""
    cumulative_window = Window.partitionBy(*FEED_KEY, "incurred_month").orderBy(
        "lag_months"
    )
    return (
        _aggregate_lag_triangle(claims, paid_through)
        .withColumn("cumulative_paid", F.sum("paid_amount").over(cumulative_window))
        .withColumns(cast_to_doubles("paid_amount", "cumulative_paid"))
    )


def claim_completion_factors(claims: DataFrame, paid_through: date) -> DataFrame:
    """Estimate the final paid amount per feed and service month with the chain-ladder method.

    The age-to-age factor for step k is the growth in cumulative payments from lag k to lag k + 1
    across months older than k. A month's estimate is its paid-to-date amount times the factors of
    all remaining steps.

    The triangle stays sparse. Each cell counts as ``growth`` in the step before its lag, is added
    to the factor's denominator at its lag (``enters``), and is subtracted at its month's age
    (``leaves``), so a running sum gives each denominator. Missing steps have a factor of 1.
    """
    latest = month_number(F.lit(paid_through))
    lag = F.col("lag_months")
    roles = {
        "growth": lag - 1,
        "enters": lag,
        "leaves": latest - month_number("incurred_month"),
    }

    def sum_paid_for_role(role: str) -> Column:
        return sum_or_zero(F.when(F.col("role") == role, F.col("paid_amount")))

    steps = (
        _aggregate_lag_triangle(claims, paid_through)
        .withColumns(roles)
        .unpivot([*FEED_KEY, "paid_amount"], list(roles), "role", "step")
        .groupBy(*FEED_KEY, "step")
        .agg(
            *[sum_paid_for_role(role).alias(role) for role in roles],
            F.bool_or(F.col("role") == "leaves").alias("is_month_age"),
        )
    )
    feed_window = Window.partitionBy(*FEED_KEY)
    base_paid = F.sum(F.col("enters") - F.col("leaves")).over(
        feed_window.orderBy("step")
    )
    factor = F.when(
        base_paid > 0, ratio(base_paid + F.col("growth"), base_paid)
    ).otherwise(1.0)
    paid_to_date = F.col("leaves").cast("double")
    return (
        steps.withColumn("factor", factor)
        .withColumn(
            "ahead", F.product("factor").over(feed_window.orderBy(F.desc("step")))
        )
        .where("is_month_age")
        .select(
            *FEED_KEY,
            month_from_number(latest - F.col("step")).alias("incurred_month"),
            F.col("step").alias("age_months"),
            paid_to_date.alias("paid_to_date"),
            F.col("ahead").alias("development_factor"),
            (paid_to_date * F.col("ahead")).alias("estimated_final_paid"),
        )
    )


def run_claim_lag_triangle(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Build the payment lag triangle up to the paid-through date."""
    return claim_lag_triangle(
        read_table(spark, data_dir, "claims"), settings.paid_through
    )


def run_claim_completion_factors(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Estimate the final cost of service months still incomplete at the paid-through date."""
    return claim_completion_factors(
        read_table(spark, data_dir, "claims"), settings.paid_through
    )
