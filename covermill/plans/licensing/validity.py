"""Effective date ranges for each license class."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.license_codes import map_license_class
from covermill.plans.licensing.license_types import filter_license_types
from covermill.sources.tables import read_table


def license_class_validity(legacy_codes: DataFrame) -> DataFrame:
    """Merge each mapped class's legacy periods into contiguous date ranges (gaps and islands).

    The migration assigns a class one range from its earliest begin date to its latest end date,
    hiding the gaps reported here. Overlapping or adjacent periods are merged. Open-ended ranges
    have a null ``end_date``. Periods whose begin date is null or after their end date are excluded.
    """
    begin, end = F.col("beg_dte"), F.col("end")
    # Pre-aggregate so each window partition is bounded by the number of distinct begin dates.
    periods = (
        filter_license_types(legacy_codes)
        .select(
            map_license_class("ddval_cd").alias("license_class"),
            begin,
            F.coalesce("end_dte", F.lit(date.max)).alias("end"),
        )
        .where(F.isnotnull("license_class") & (begin <= end))
        .groupBy("license_class", begin)
        .agg(F.max(end).alias("end"), F.count("*").alias("periods"))
    )
    class_window = Window.partitionBy("license_class").orderBy(begin)
    prev_max_end = F.max(end).over(
        class_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.col("gap")
    return (
        periods.withColumn("gap", F.datediff(begin, prev_max_end) - 1)
        .withColumn("span", F.count_if(gap_days > 0).over(class_window))
        .groupBy("license_class", "span")
        .agg(
            F.min(begin).alias("begin_date"),
            F.nullif(F.max(end), F.lit(date.max)).alias("end_date"),
            F.sum("periods").alias("legacy_periods"),
            F.max(F.when(gap_days > 0, gap_days)).alias("gap_days_before"),
        )
        .drop("span")
    )


def run_license_class_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy validity periods of each class and show the gaps between them."""
    return license_class_validity(read_table(spark, data_dir, "legacy_codes"))
