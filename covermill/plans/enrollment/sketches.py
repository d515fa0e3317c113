"""Approximate distinct member counts for any period, from stored monthly sketches.

Distinct counts are not additive across months, but HyperLogLog sketches can be merged. The roster
is read once, and longer periods are estimated from a few kilobytes per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, PERSON_KEY
from covermill.functions.nulls import all_not_null
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.sources.published import output_table
from covermill.sources.tables import read_table

# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_monthly_member_sketches(member_months: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of member IDs per population, source and month."""
    return (
        normalize_roster(member_months)
        .where(all_not_null(*PERSON_KEY, "month"))
        .groupBy(*FEED_KEY, F.trunc("month", "month").alias("month"))
        .agg(F.hll_sketch_agg("empi_id", HLL_LG_CONFIG_K).alias("members"))
    )


def approx_member_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per feed for each month (``1999-02``), each year and ``all``."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy(*FEED_KEY, "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"))
    )


def run_approx_member_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly member sketches and estimate members per month, per year and overall."""
    sketches = build_monthly_member_sketches(
        read_table(spark, data_dir, "member_months")
    )
    sketch_table = output_table(spark, output_dir, "member_sketches").publish(sketches)
    return approx_member_counts(sketch_table.read())
