"""Per member per month (PMPM) cost trends by population and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, PERSON_KEY, is_not_denied
from covermill.functions.dates import month_ids, month_number
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import cast_to_doubles, ratio
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_tables

MIN_TREND_MONTHS = 3


def aggregate_monthly_costs(claims: DataFrame, member_months: DataFrame) -> DataFrame:
    """Return the member count and exact paid amount for each feed and month with enrollment.

    Includes all members and all non-denied claims, regardless of plan or enrollment.
    """
    member_counts = (
        normalize_roster(member_months)
        .where(all_not_null(*PERSON_KEY, "month"))
        .groupBy(*FEED_KEY, F.trunc("month", "month").alias("month"))
        .agg(F.count_distinct("empi_id").alias("member_months"))
    )
    paid_totals = (
        claims.where(is_not_denied())
        .groupBy(*FEED_KEY, F.trunc("incurred_from_date", "month").alias("month"))
        .agg(F.sum("total_paid_charge").alias("paid_amount"))
    )
    monthly_costs = member_counts.join(paid_totals, [*FEED_KEY, "month"], "left")
    return monthly_costs.withColumn("paid_amount", F.zeroifnull("paid_amount"))


def rolling_pmpm(claims: DataFrame, member_months: DataFrame) -> DataFrame:
    """Return monthly member counts and costs with trailing 12-calendar-month totals and PMPM."""
    window_12m = (
        Window.partitionBy(*FEED_KEY)
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    rolling_metrics = {
        "months_present": F.count("*").over(window_12m),
        "member_months_12m": F.sum("member_months").over(window_12m),
        "paid_12m": F.sum("paid_amount").over(window_12m),
    }
    return (
        aggregate_monthly_costs(claims, member_months)
        .withColumns(rolling_metrics)
        .withColumns(cast_to_doubles("paid_amount", "paid_12m"))
        .withColumn("pmpm_12m", ratio("paid_12m", "member_months_12m"))
    )


def pmpm_trend_fit(
    claims: DataFrame, member_months: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Fit a least-squares line to each feed's monthly PMPM over the reporting period.

    The first reporting month is x = 0, and the projection is for the month after the period ends.
    """
    period = (settings.begin, F.last_day(F.lit(settings.end)))
    monthly_costs = aggregate_monthly_costs(
        claims.where(F.col("incurred_from_date").between(*period)),
        member_months.where(F.col("month").between(*period)),
    )
    x = month_number("month") - month_number(F.lit(settings.begin))
    y = ratio("paid_amount", "member_months")
    next_x = len(month_ids(settings.begin, settings.end))
    return (
        monthly_costs.groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("month_count"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
        )
        .where(F.col("month_count") >= MIN_TREND_MONTHS)
        .withColumn("next_month_pmpm", F.col("intercept") + F.col("slope") * next_x)
    )


def run_rolling_pmpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's trailing 12-month PMPM."""
    return rolling_pmpm(*read_tables(spark, data_dir, "claims", "member_months"))


def run_pmpm_trend_fit(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Fit each feed's cost trend and project it one month ahead."""
    return pmpm_trend_fit(
        *read_tables(spark, data_dir, "claims", "member_months"), settings
    )
