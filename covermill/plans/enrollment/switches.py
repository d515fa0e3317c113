"""Member transitions between payers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import MEDICAL_BENEFIT, has_benefit_type
from covermill.functions.nulls import all_not_null
from covermill.sources.tables import read_table

_MEMBER_KEY = ["empi_id", "population_id"]


def payer_switches(member_months: DataFrame) -> DataFrame:
    """Count month-over-month medical payer switches per population, month and payer pair.

    A member with multiple payers in a month is attributed to the first by name, as in the
    attributed PMPM. Re-enrollment after a coverage gap does not count as a switch.
    """
    monthly_payers = (
        member_months.where(
            has_benefit_type(MEDICAL_BENEFIT)
            & all_not_null(*_MEMBER_KEY, "payer_name", "month")
        )
        .groupBy(*_MEMBER_KEY, F.trunc("month", "month").alias("month"))
        .agg(F.min("payer_name").alias("to_payer"))
    )
    window = Window.partitionBy(*_MEMBER_KEY).orderBy("month")
    is_adjacent = F.lag("month").over(window) == F.add_months("month", -1)
    return (
        monthly_payers.withColumn(
            "from_payer", F.when(is_adjacent, F.lag("to_payer").over(window))
        )
        .where(F.col("from_payer") != F.col("to_payer"))
        .groupBy("population_id", "month", "from_payer", "to_payer")
        .agg(F.count("*").alias("members"))
    )


def run_payer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who move from one payer to another, by month."""
    return payer_switches(read_table(spark, data_dir, "member_months"))
