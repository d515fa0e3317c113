"""Claim payment lag percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import KNOWN_FORMS, has_form_type, is_not_denied
from covermill.operators.quantiles import exact_percentiles
from covermill.sources.tables import read_table

_PERCENTILES = {"median_days": 50, "p90_days": 90, "p99_days": 99, "longest_days": 100}


def claim_payment_speed(claims: DataFrame) -> DataFrame:
    """Compute exact percentiles of days from service to payment per source, form and service year.

    These show how much claims runout a service month needs before it is nearly complete.
    Denied claims and payments dated before the service are excluded.
    """
    days = F.datediff("paid_date", "incurred_from_date")
    paid = claims.where(
        is_not_denied() & has_form_type(*KNOWN_FORMS) & (days >= 0)
    ).withColumns({"service_year": F.year("incurred_from_date"), "days": days})
    group_keys = ["source_description", "form_type", "service_year"]
    lag_percentiles = exact_percentiles(paid, group_keys, "days", _PERCENTILES)
    return lag_percentiles.withColumnRenamed("value_count", "claim_rows")


def run_claim_payment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each source takes to pay its claims."""
    return claim_payment_speed(read_table(spark, data_dir, "claims"))
