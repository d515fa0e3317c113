"""Annual costs per member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    CLAIM_KEY,
    MED,
    RX,
    benefit_group,
    is_not_denied,
)
from covermill.functions.dates import month_bitmask
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_money_sql, ratio, split_money, sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.operators.joins import get_shuffle_partitions
from covermill.operators.ranking import top_n_per_group
from covermill.plans.claims.lines import line_totals
from covermill.sources.published import output_table
from covermill.sources.tables import read_table, read_tables

YEAR_KEY = ["population_id", "service_year"]
MEMBER_YEAR_KEY = ["population_id", "empi_id", "service_year"]


def _with_member_year(df: DataFrame, date_col: str) -> DataFrame:
    valid_rows = df.where(all_not_null("population_id", "empi_id", date_col))
    return valid_rows.withColumn("service_year", F.year(date_col))


def aggregate_member_year_costs(claims: DataFrame) -> DataFrame:
    """Total claim rows and exact paid amounts by population, member and year, across sources."""
    return (
        _with_member_year(claims.where(is_not_denied()), "incurred_from_date")
        .groupBy(*MEMBER_YEAR_KEY)
        .agg(
            F.count("*").alias("claim_rows"),
            sum_or_zero("total_paid_charge").alias("paid"),
        )
    )


def high_cost_members(claims: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-cost members per population and year, with their cost share."""
    costs = aggregate_member_year_costs(claims)
    totals = costs.groupBy(*YEAR_KEY).agg(F.sum("paid").alias("total_paid"))
    top_members = top_n_per_group(
        costs, YEAR_KEY, [F.desc("paid"), "empi_id"], top_n, "cost_rank"
    )
    return top_members.join(totals, YEAR_KEY).select(
        *YEAR_KEY,
        "cost_rank",
        "empi_id",
        "claim_rows",
        F.col("paid").cast("double").alias("paid_amount"),
        ratio("paid", "total_paid").alias("cost_share"),
    )


def member_year_summary(
    claims: DataFrame, claim_lines: DataFrame, member_months: DataFrame
) -> DataFrame:
    """Summarize enrolled months, claims, lines and cost by population, member and calendar year.

    Only the line counts need a claim-level join, so only claim keys are shuffled for it.
    Row counts and amounts are aggregated map-side by member and year.
    """
    headers = _with_member_year(claims.where(is_not_denied()), "incurred_from_date")
    costs = headers.select(
        *MEMBER_YEAR_KEY,
        F.lit(1).alias("claim_rows"),
        benefit_group().alias("benefit_group"),
        *[
            part.alias(name)
            for name, part in split_money("total_paid_charge", "paid").items()
        ],
    )
    # AQE coalesces partitions by byte size, which would put too many of these keys in one task.
    line_counts = (
        headers.select(*CLAIM_KEY, "service_year")
        .distinct()
        .repartition(get_shuffle_partitions(claims), *CLAIM_KEY)
        .join(line_totals(claim_lines), CLAIM_KEY)
        .select(*MEMBER_YEAR_KEY, "service_line_count")
    )
    enrolled_months = _with_member_year(member_months, "month").select(
        *MEMBER_YEAR_KEY, "month"
    )

    def sum_paid_for_benefit(group: str) -> Column:
        return F.zeroifnull(F.expr(sum_money_sql("paid", f"benefit_group = '{group}'")))

    return (
        union_by_name(costs, line_counts, enrolled_months)
        .groupBy(*MEMBER_YEAR_KEY)
        .agg(
            F.bit_count(month_bitmask("month")).cast("long").alias("enrolled_months"),
            sum_or_zero("claim_rows").alias("claim_rows"),
            sum_or_zero("service_line_count").alias("service_lines"),
            sum_paid_for_benefit(MED).alias("medical_paid"),
            sum_paid_for_benefit(RX).alias("pharmacy_paid"),
        )
    )


def run_high_cost_members(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """List the highest-cost members per population and year."""
    return high_cost_members(read_table(spark, data_dir, "claims"), size)


def run_member_year_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the member-year summary of enrollment, claims, lines and cost."""
    inputs = read_tables(spark, data_dir, "claims", "claim_lines", "member_months")
    table = output_table(spark, output_dir, "member_year_summary")
    return table.publish(member_year_summary(*inputs)).read()
