"""Paid totals after reducing claims to one final-action claim per service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import FEED_KEY, FEED_MONTH_KEY, is_not_denied
from covermill.functions.nulls import all_not_null
from covermill.functions.numbers import sum_or_zero
from covermill.operators.changes import union_by_name
from covermill.operators.graphs import connected_components
from covermill.operators.joins import lookup_join
from covermill.operators.upserts import deduplicate_by_rank
from covermill.plans.intake.latest_versions import VERSION_ORDER_COLUMNS
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_table

_CLAIM_ID_KEY = ["claim_id", *FEED_KEY]


def _claim_node(id_column: str) -> Column:
    return F.struct(F.col(id_column).alias("claim_id"), *FEED_KEY)


def find_superseded_claims(current_claims: DataFrame) -> DataFrame:
    """Return the keys of claims superseded by another claim for the same service.

    Claims connected by replacement links represent one service, even if the links branch, form a
    cycle, or pass through denied or missing claims. The final-action claim is chosen from the
    non-denied claims by these criteria, in order: not replaced by a non-denied claim, not replaced
    at all, is a correction, latest load time, highest claim ID.
    """
    keyed_claims = current_claims.where(all_not_null(*_CLAIM_ID_KEY))
    is_correction = (F.col("replaces_claim_id") != F.col("claim_id")).eqNullSafe(True)
    edges = keyed_claims.where(is_correction).select(
        _claim_node("claim_id").alias("a"),
        _claim_node("replaces_claim_id").alias("b"),
        is_not_denied().alias("stands"),
    )
    components = materialize(connected_components(edges))
    by_original = edges.groupBy(F.col("b").alias("node"))
    replaced = by_original.agg(F.bool_or("stands").alias("is_overruled"))
    non_denied = (
        keyed_claims.where(is_not_denied())
        .groupBy(_claim_node("claim_id").alias("node"))
        .agg(
            F.bool_or(is_correction).alias("corrects"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    is_overridden = F.col("is_overruled")
    priority = F.struct(
        ~is_overridden.eqNullSafe(True),
        is_overridden.isNull(),
        "corrects",
        "loaded_at",
        "node.claim_id",
    )
    ranked = materialize(
        components.join(non_denied, "node")
        .join(replaced, "node", "left")
        .select("node.*", "component", priority.alias("preference"))
    )
    final_ids = ranked.groupBy("component").agg(
        F.max("preference")["claim_id"].alias("final_id")
    )
    with_final_id = lookup_join(ranked.drop("preference"), final_ids, on=["component"])
    return with_final_id.where(F.col("claim_id") != F.col("final_id")).select(
        _CLAIM_ID_KEY
    )


def claim_final_action_totals(claims: DataFrame) -> DataFrame:
    """Aggregate non-denied row counts and paid amounts per feed and month at three stages.

    - ``delivered``: all rows, as summed by the claim metrics;
    - ``current``: the latest version of each claim, plus all rows with a null ``claim_uid``;
    - ``final``: one claim per replacement chain; see :func:`find_superseded_claims`.
    """
    month = F.col("incurred_from_month_id").alias("month_date_id")
    delivered = claims.select(
        "claim_uid", *VERSION_ORDER_COLUMNS, *_CLAIM_ID_KEY, month, "replaces_claim_id"
    )
    has_uid = F.isnotnull("claim_uid")
    latest = deduplicate_by_rank(
        delivered.where(has_uid), ["claim_uid"], VERSION_ORDER_COLUMNS
    )
    current = materialize(
        latest.unionByName(delivered.where(~has_uid)).drop("claim_uid")
    )
    superseded = materialize(find_superseded_claims(current)).withColumn(
        "is_superseded", F.lit(True)
    )
    flagged = lookup_join(current, superseded, on=_CLAIM_ID_KEY).withColumn(
        "is_current", F.lit(True)
    )

    stage_filters = {
        "delivered": F.isnull("is_current"),
        "current": F.col("is_current"),
        "final": F.col("is_current") & F.isnull("is_superseded"),
    }
    measures = []
    for stage, condition in stage_filters.items():
        paid = sum_or_zero(F.when(condition, F.col("total_paid_charge"))).cast("double")
        measures += [
            F.count_if(condition).alias(f"{stage}_rows"),
            paid.alias(f"{stage}_paid"),
        ]
    return (
        union_by_name(delivered, flagged)
        .where(is_not_denied())
        .groupBy(*FEED_MONTH_KEY)
        .agg(*measures)
    )


def run_claim_final_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicates, restated versions and corrections inflate monthly paid amounts."""
    return claim_final_action_totals(read_table(spark, data_dir, "claims"))
