"""Rank claims by anomaly score relative to peers with the same source and form type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import CLAIM_KEY, is_not_denied
from covermill.functions.numbers import combine_money_parts, ratio
from covermill.operators.joins import HotKeys, lookup_join
from covermill.operators.quantiles import exact_percentiles
from covermill.operators.ranking import add_row_numbers
from covermill.operators.upserts import deduplicate_by_rank
from covermill.plans.claims.lines import line_totals
from covermill.plans.intake.latest_versions import VERSION_ORDER_COLUMNS
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_tables

_CLAIM_IDENTITY = [*CLAIM_KEY, "claim_uid"]
ANOMALY_FEATURES = [
    "billed_amount",
    "paid_amount",
    "paid_share",
    "line_count",
    "line_gap",
    "lag_days",
]

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Lower bound on the spread: features such as line_gap are nearly constant and have a zero IQR.
_MIN_SPREAD = 0.15


def build_claim_features(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Build features for each claim's latest version, excluding the claim if that version is denied.

    Rows with neither a ``claim_id`` nor a ``claim_uid`` cannot be identified and skip deduplication.
    ``paid_share`` is the ratio of paid to billed amount. ``line_gap`` is the header paid amount
    minus the line total, divided by the larger absolute value. ``lag_days`` is the number of days
    from service to payment.
    """
    versions = claims.select(
        *_CLAIM_IDENTITY,
        *VERSION_ORDER_COLUMNS,
        "form_type",
        "total_billed_charge",
        "paid_date",
    )
    has_id = F.isnotnull("claim_id") | F.isnotnull("claim_uid")
    latest = deduplicate_by_rank(
        versions.where(has_id), _CLAIM_IDENTITY, VERSION_ORDER_COLUMNS
    )
    current = latest.unionByName(versions.where(~has_id)).where(is_not_denied())
    paid = F.col("total_paid_charge")
    billed = F.col("total_billed_charge")
    line_paid = combine_money_parts("line_paid")
    hot_keys = HotKeys(versions, CLAIM_KEY)
    return lookup_join(
        current, line_totals(claim_lines), on=CLAIM_KEY, hot=hot_keys
    ).select(
        *_CLAIM_IDENTITY,
        "form_type",
        billed.cast("double").alias("billed_amount"),
        paid.cast("double").alias("paid_amount"),
        ratio(paid, billed).alias("paid_share"),
        F.zeroifnull("service_line_count").alias("line_count"),
        ratio(paid - line_paid, F.greatest(F.abs(paid), F.abs(line_paid))).alias(
            "line_gap"
        ),
        F.datediff("paid_date", "incurred_from_date").alias("lag_days"),
    )


def _log_scale(feature: str) -> Column:
    """Apply a signed log transform to a feature, truncated to two decimal places.

    Amounts use their absolute value, so reversals are scored by magnitude.
    """
    value = F.abs(feature) if feature.endswith("_amount") else F.col(feature)
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * 100) / 100


def _peer_group_key() -> Column:
    # A struct makes the join key null-safe, so null sources and form types get peer groups too.
    return F.struct("source_description", "form_type").alias("peers")


def _compute_peer_stats(features: DataFrame) -> DataFrame:
    """Compute ``<feature>_median`` and ``<feature>_spread`` per peer group, on the log scale."""
    scaled = features.select(
        _peer_group_key(), *[_log_scale(name).alias(name) for name in ANOMALY_FEATURES]
    )
    quartiles = exact_percentiles(
        scaled.unpivot("peers", ANOMALY_FEATURES, "signal", "level"),
        ["peers", "signal"],
        "level",
        {"low": 25, "median": 50, "high": 75},
    )
    spread = F.greatest(
        (F.col("high") - F.col("low")) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD)
    )
    pivoted = quartiles.groupBy("peers").pivot("signal", ANOMALY_FEATURES)
    return pivoted.agg(F.max("median").alias("median"), F.max(spread).alias("spread"))


def claim_anomaly_scores(claims: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Compute ``anomaly_score``, ``main_signal`` and ``review_rank`` for each claim.

    Each feature gets a robust z-score based on the peer group's median and interquartile range, so
    outliers do not inflate the spread and go undetected. The anomaly score is the Euclidean norm of
    the z-scores, and rank 1 is the most anomalous claim.
    """
    features = materialize(build_claim_features(claims, claim_lines))
    peer_stats = materialize(_compute_peer_stats(features))
    z_scores = [
        F.zeroifnull(
            F.abs(_log_scale(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread")
        )
        for name in ANOMALY_FEATURES
    ]
    joined = lookup_join(
        features.select("*", _peer_group_key()), peer_stats, on=["peers"]
    )
    z = F.col("distances")
    scored = joined.withColumn("distances", F.array(z_scores)).select(
        *features.columns,
        F.sqrt(
            sum(z[index] * z[index] for index in range(len(ANOMALY_FEATURES)))
        ).alias("anomaly_score"),
        F.lit(ANOMALY_FEATURES)[F.array_position(z, F.array_max(z)) - 1].alias(
            "main_signal"
        ),
    )
    return add_row_numbers(
        scored, [F.desc("anomaly_score"), *_CLAIM_IDENTITY], "review_rank"
    )


def run_claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank claims for review by anomalies in their amounts, service lines and payment lag."""
    return claim_anomaly_scores(*read_tables(spark, data_dir, "claims", "claim_lines"))
