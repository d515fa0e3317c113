"""Monthly member churn and retention by payer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.dates import month_from_number
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.plans.enrollment.spans import find_consecutive_month_spans
from covermill.sources.tables import read_table

_PAYER_KEY = ["population_id", "payer"]


def enrollment_churn(member_months: DataFrame) -> DataFrame:
    """Count enrolled, retained, new and departed members per population, payer and month.

    A member joins in the first month of a coverage span with the payer and departs the month after
    it ends. Departures after the latest roster month are excluded, as that data has not arrived.
    """
    roster = normalize_roster(member_months).where(
        all_not_null(*_PAYER_KEY, "empi_id", "month")
    )
    # Spans with the same start and end month contribute identically, so aggregate them as a cohort.
    cohorts = (
        find_consecutive_month_spans(roster, ["empi_id", *_PAYER_KEY])
        .groupBy(*_PAYER_KEY, "first", "last")
        .agg(F.count("*").alias("people"))
    )
    span_start = F.col("first")
    span_end = F.col("last")
    month_num = F.col("number")
    conditions = {
        "members": month_num <= span_end,
        "stayed": (month_num > span_start) & (month_num <= span_end),
        "joined": month_num == span_start,
        "departed": month_num > span_end,
    }
    return (
        cohorts.withColumn("number", F.explode(F.sequence(span_start, span_end + 1)))
        .groupBy(*_PAYER_KEY, month_from_number(month_num).alias("month"))
        .agg(
            *[
                sum_or_zero(F.when(cond, F.col("people"))).alias(n)
                for n, cond in conditions.items()
            ]
        )
        .where(F.col("month") <= roster.agg(F.max("month")).scalar())
    )


def run_enrollment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payer's new, retained and departed members by month."""
    return enrollment_churn(read_table(spark, data_dir, "member_months"))
