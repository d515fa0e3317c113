"""Row-level consistency rules for claim columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import DENIED, KNOWN_FORMS, REVERSED
from covermill.functions.dates import month_id, utc_date
from covermill.functions.numbers import ratio
from covermill.functions.text import ascii_upper
from covermill.sources.tables import read_table


def _is_unnormalized_code(column: str, codes: list[str]) -> Column:
    """Check whether a value matches one of ``codes`` only after normalizing case and padding."""
    normalized = ascii_upper(F.trim(column))
    return ~F.col(column).isin(codes) & normalized.isin(
        [code.upper() for code in codes]
    )


def build_claim_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true on violation and null if undetermined."""
    service_date = F.col("incurred_from_date")
    paid_amount = F.col("total_paid_charge")
    return {
        "paid_before_service": F.col("paid_date") < service_date,
        "loaded_before_service": utc_date("loaded_at") < service_date,
        "paid_above_billed": F.abs(paid_amount) > F.abs("total_billed_charge"),
        "paid_above_allowed": F.abs(paid_amount)
        > F.abs("adjudicated_payer_allowed_amount"),
        "negative_but_not_reversed": (paid_amount < 0)
        & (F.col("claim_status") != REVERSED),
        "month_differs_from_date": F.col("incurred_from_month")
        != F.trunc(service_date, "month"),
        "month_id_differs_from_date": F.col("incurred_from_month_id")
        != month_id(service_date),
        # The metrics misclassify these as other form types and as non-denied claims, respectively.
        "misspelled_form": _is_unnormalized_code("form_type", KNOWN_FORMS),
        "misspelled_denial": _is_unnormalized_code("claim_status", [DENIED]),
    }


def claim_rule_violations(claims: DataFrame) -> DataFrame:
    """Count evaluated rows and violations per source and rule in a single scan."""
    count_exprs = [
        F.struct(
            F.count(is_violation).alias("checked_rows"),
            F.count_if(is_violation).alias("broken_rows"),
        ).alias(rule_name)
        for rule_name, is_violation in build_claim_rules().items()
    ]
    return (
        claims.groupBy("source_description")
        .agg(*count_exprs)
        .unpivot("source_description", None, "rule", "counts")
        .select("source_description", "rule", "counts.*")
        .withColumn("broken_share", ratio("broken_rows", "checked_rows"))
    )


def run_claim_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claim rows with inconsistent dates, amounts or codes, by source."""
    return claim_rule_violations(read_table(spark, data_dir, "claims"))
