"""Profile the completeness and cardinality of claim columns by source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import sum_or_zero
from covermill.sources.tables import read_table

# The claim columns that the metrics depend on.
PROFILED_COLUMNS = (
    "claim_id",
    "claim_uid",
    "population_id",
    "empi_id",
    "form_type",
    "claim_status",
    "incurred_from_date",
    "paid_date",
    "total_paid_charge",
    "adjudicated_payer_allowed_amount",
)


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return row, null, exact distinct and top-value counts for each column, per ``group_col``.

    All columns are profiled in a single scan by unpivoting to a (column, value) frequency table.
    """
    frequencies = (
        df.select(group_col, *[F.col(name).cast("string") for name in columns])
        .unpivot(group_col, list(columns), "column_name", "value")
        .groupBy(group_col, "column_name", "value")
        .count()
    )
    is_null = F.col("value").isNull()
    frequency = F.col("count")
    return frequencies.groupBy(group_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(F.when(is_null, frequency)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_value_count"),
    )


def run_claims_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the claim columns that the metrics depend on, by source."""
    claims = read_table(spark, data_dir, "claims")
    return profile_columns(claims, "source_description", PROFILED_COLUMNS)
