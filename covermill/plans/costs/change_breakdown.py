"""Decompose year-over-year change in per member per month (PMPM) cost into utilization and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    FEED_KEY,
    KNOWN_FORMS,
    PERSON_KEY,
    has_form_type,
    is_not_denied,
)
from covermill.functions.dates import month_bitmask
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import ratio, sum_or_zero
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.sources.tables import read_tables

_FEED_YEAR_KEY = [*FEED_KEY, "service_year"]


def pmpm_change_breakdown(claims: DataFrame, member_months: DataFrame) -> DataFrame:
    """Split the change in PMPM into utilization and price effects per feed, form type and year.

    PMPM is claims per member month times the amount paid per claim. The change in each factor is
    weighted by the two-year mean of the other, so the effects sum to the total change. A year is
    included only if both it and the prior year have members and claims of that form type.
    """
    exposure = (
        normalize_roster(member_months)
        .where(all_not_null(*PERSON_KEY, "month"))
        .groupBy(*PERSON_KEY, F.year("month").alias("service_year"))
        .agg(F.bit_count(month_bitmask("month")).alias("months"))
        .groupBy(*_FEED_YEAR_KEY)
        .agg(F.sum("months").alias("member_months"))
    )
    claim_totals = (
        claims.where(is_not_denied() & has_form_type(*KNOWN_FORMS))
        .groupBy(
            *FEED_KEY, F.year("incurred_from_date").alias("service_year"), "form_type"
        )
        .agg(
            F.count("*").alias("claim_rows"),
            sum_or_zero("total_paid_charge").alias("paid"),
        )
    )
    year_window = Window.partitionBy(*FEED_KEY, "form_type").orderBy("service_year")
    utilization = ratio("claim_rows", "member_months")
    price = ratio("paid", "claim_rows")
    prior_utilization, prior_price = (
        F.max(factor).over(year_window.rangeBetween(-1, -1))
        for factor in (utilization, price)
    )
    return (
        claim_totals.join(exposure, _FEED_YEAR_KEY)
        .select(
            *FEED_KEY,
            "form_type",
            "service_year",
            (prior_utilization * prior_price).alias("prior_pmpm"),
            ((utilization - prior_utilization) * (price + prior_price) / 2).alias(
                "utilization_effect"
            ),
            ((price - prior_price) * (utilization + prior_utilization) / 2).alias(
                "price_effect"
            ),
            (utilization * price).alias("pmpm"),
        )
        .where(F.isnotnull("prior_pmpm"))
    )


def run_pmpm_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's change in cost per member into utilization and price effects."""
    return pmpm_change_breakdown(
        *read_tables(spark, data_dir, "claims", "member_months")
    )
