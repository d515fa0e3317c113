"""Spans of continuous coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, PERSON_KEY
from covermill.functions.dates import month_from_number, month_number, month_bitmask
from covermill.functions.nulls import all_not_null
from covermill.plans.enrollment.eligibility import normalize_roster
from covermill.sources.tables import read_table


def find_consecutive_month_spans(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find maximal spans of consecutive months per key, ignoring rows with a null key or month.

    ``first``, ``last`` and ``previous_last`` are month numbers. Each key is shuffled as one bitmask
    row per year, so its window size is bounded by its distinct months, regardless of row count.
    """
    month_num = F.col("number")
    window = Window.partitionBy(*keys).orderBy(month_num)
    distinct_months = (
        df.where(all_not_null(*keys, "month"))
        .groupBy(*keys, F.trunc("month", "year").alias("new_year"))
        .agg(month_bitmask("month").alias("listed"))
        .repartition(*keys)
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .where(F.getbit("listed", "month") == 1)
        .select(*keys, (month_number("new_year") + F.col("month") - 1).alias("number"))
    )
    # Gaps and islands: month number minus row number is constant within a span.
    with_span_ids = distinct_months.withColumns(
        {
            "run": month_num - F.row_number().over(window),
            "before": F.lag(month_num).over(window),
        }
    )
    return with_span_ids.groupBy(*keys, "run").agg(
        F.min(month_num).alias("first"),
        F.max(month_num).alias("last"),
        F.min_by("before", month_num).alias("previous_last"),
    )


def enrollment_spans(member_months: DataFrame) -> DataFrame:
    """Return one row per member, feed and continuous coverage span, with the preceding gap."""
    span_start = F.col("first")
    span_end = F.col("last")
    return find_consecutive_month_spans(
        normalize_roster(member_months), PERSON_KEY
    ).select(
        *FEED_KEY,
        "empi_id",
        month_from_number(span_start).alias("start_month"),
        month_from_number(span_end).alias("end_month"),
        (span_end - span_start + 1).alias("months"),
        (span_start - F.col("previous_last") - 1).alias("gap_months_before"),
    )


def run_enrollment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse monthly enrollment into spans of continuous coverage."""
    return enrollment_spans(read_table(spark, data_dir, "member_months"))
