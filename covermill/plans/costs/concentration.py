"""Cost concentration among each population's highest-cost members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.numbers import ratio
from covermill.operators.joins import lookup_join
from covermill.operators.ranking import add_row_numbers
from covermill.plans.costs.member_costs import YEAR_KEY, aggregate_member_year_costs
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table

TOP_PERCENTS = [1, 5, 10, 20, 50]


def cost_concentration(claims: DataFrame) -> DataFrame:
    """Return the cost of the top 1, 5, 10, 20 and 50 percent of claimants per population and year.

    Each tier is rounded up to a whole number of claimants, and ``lowest_paid`` is its minimum
    claimant cost. Ranks are exact without sorting a population in a single task: one distributed
    sort assigns global row numbers, and the rank is the offset from the group's first row number.
    """
    order_by = [*YEAR_KEY, F.desc("paid"), "empi_id"]
    member_costs = add_row_numbers(
        aggregate_member_year_costs(claims), order_by, "number"
    ).select(*YEAR_KEY, "paid", "number")
    group_stats = member_costs.groupBy(*YEAR_KEY).agg(
        F.min("number").alias("first_number"),
        F.count("*").alias("claimants"),
        F.sum("paid").alias("total_paid"),
    )
    zero_based_rank = F.col("number") - F.col("first_number")
    return (
        lookup_join(member_costs, materialize(group_stats), on=YEAR_KEY, how="inner")
        .withColumn("top_percent", F.explode(F.lit(TOP_PERCENTS)))
        .where(zero_based_rank * 100 < F.col("top_percent") * F.col("claimants"))
        .groupBy(*YEAR_KEY, "top_percent")
        .agg(
            F.count("*").alias("people"),
            F.min("paid").cast("double").alias("lowest_paid"),
            F.sum("paid").cast("double").alias("paid_amount"),
            ratio(F.sum("paid"), F.max("total_paid")).alias("cost_share"),
        )
    )


def run_cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of annual cost incurred by the top percentiles of claimants."""
    return cost_concentration(read_table(spark, data_dir, "claims"))
