"""Check that each feed delivered every record type for every reporting month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, FEED_MONTH_KEY
from covermill.functions.dates import month_ids
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_tables

DATA_KINDS = ("claim", "enrollment", "admission", "encounter")


def feed_month_completeness(
    claims: DataFrame,
    member_months: DataFrame,
    utilization: DataFrame,
    settings: ReportSettings,
) -> DataFrame:
    """Count rows of each record type per feed and reporting month, including empty months."""

    def select_feed_records(
        df: DataFrame, kind: Column, month_col: str = "month_date_id"
    ) -> DataFrame:
        return df.select(
            *FEED_KEY, kind.alias("kind"), F.col(month_col).alias("delivered_for")
        )

    monthly_counts = (
        union_by_name(
            select_feed_records(claims, F.lit("claim"), "incurred_from_month_id"),
            select_feed_records(normalize_roster(member_months), F.lit("enrollment")),
            select_feed_records(
                utilization, F.when(F.col("kind").isin(*DATA_KINDS[2:]), F.col("kind"))
            ),
        )
        .where(all_not_null(*FEED_KEY))
        .groupBy(*FEED_KEY, "kind", "delivered_for")
        .count()
    )
    # A feed with any data, even outside the period, gets a row for every reporting month.
    month_spine = F.explode(F.lit(month_ids(settings.begin, settings.end)))
    is_same_month = F.col("delivered_for") == F.col("month_date_id")
    count_exprs = {
        f"{kind}_rows": sum_or_zero(
            F.when(is_same_month & (F.col("kind") == kind), F.col("count"))
        )
        for kind in DATA_KINDS
    }
    return (
        monthly_counts.withColumn("month_date_id", month_spine)
        .groupBy(*FEED_MONTH_KEY)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .withColumn("is_complete", F.least(*count_exprs) > 0)
    )


def run_feed_month_completeness(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Flag months in which a feed is missing a record type, ahead of the monthly run."""
    inputs = read_tables(spark, data_dir, "claims", "member_months", "utilization")
    return feed_month_completeness(*inputs, settings)
