"""Claims that retroactively lost or gained coverage after payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    MED,
    PERSON_MONTH_KEY,
    RX,
    covers_benefit_group,
)
from covermill.functions.dates import utc_date
from covermill.operators.joins import lookup_join, bloom_filter_by_keys
from covermill.plans.claims.matching import prepare_non_denied_claims
from covermill.plans.enrollment.changes import UPSERT, is_valid_change
from covermill.plans.enrollment.eligibility import (
    is_allowed_member,
    is_allowed_plan,
    normalize_roster,
)
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.scratch import materialize
from covermill.sources.tables import read_tables

_COVERAGE_KEY = [*PERSON_MONTH_KEY, "benefit_group"]
_ENROLLMENT_KEY = [*PERSON_MONTH_KEY, "enrollment_source_description", "benefit_type"]

# Sentinel load dates in epoch days: min for the base roster, max for changes with no load time.
_MIN_DAY_SENTINEL = -(2**31)
_MAX_DAY_SENTINEL = 2**31 - 1


def find_coverage_transitions(
    member_months: DataFrame, changes: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Find the load days on which coverage status changed, per person, month and benefit group.

    ``flip_days`` lists the days and ``ends_covered`` is the final status. Rows are aggregated by day
    before windowing, so partition size is bounded by the number of days rather than changes.
    """
    is_eligible = (is_allowed_plan(settings) & is_allowed_member()).eqNullSafe(True)
    valid_changes = normalize_roster(changes.where(is_valid_change()))
    change_events = valid_changes.select(
        *_ENROLLMENT_KEY,
        F.coalesce(F.unix_date(utc_date("loaded_at")), F.lit(_MAX_DAY_SENTINEL)).alias(
            "day"
        ),
        "change_id",
        ((F.col("action") == UPSERT) & is_eligible).alias("counts"),
    )
    base_roster = bloom_filter_by_keys(
        normalize_roster(member_months), valid_changes.select(PERSON_MONTH_KEY)
    ).select(
        *_ENROLLMENT_KEY,
        F.lit(_MIN_DAY_SENTINEL),
        F.lit(None).cast("long"),
        is_eligible,
    )

    # The highest change_id so far sets each enrollment's eligibility; the roster's null ID ranks lowest.
    enrollment_window = Window.partitionBy(*_ENROLLMENT_KEY).orderBy("day")
    eligibility_deltas = (
        change_events.union(base_roster)
        .where(covers_benefit_group(MED) | covers_benefit_group(RX))
        .groupBy(*_ENROLLMENT_KEY, "day")
        .agg(F.max(F.struct("change_id", "counts")).alias("latest"))
        .withColumn(
            "state", F.max("latest").over(enrollment_window)["counts"].cast("int")
        )
        .withColumn(
            "step", F.col("state") - F.lag("state", default=0).over(enrollment_window)
        )
    )

    benefit_groups = F.array_compact(
        F.array(*[F.when(covers_benefit_group(group), group) for group in (MED, RX)])
    )
    running_enrollment_count = F.sum("step").over(
        Window.partitionBy(*_COVERAGE_KEY).orderBy("day")
    )
    is_covered = F.col("slots") > 0
    was_covered = F.col("slots") - F.col("step") > 0
    return (
        eligibility_deltas.where(F.col("step") != 0)
        .withColumn("benefit_group", F.explode(benefit_groups))
        .groupBy(*_COVERAGE_KEY, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("slots", running_enrollment_count)
        .where((is_covered != was_covered) & (F.col("day") > _MIN_DAY_SENTINEL))
        .groupBy(*_COVERAGE_KEY)
        .agg(
            F.array_agg("day").alias("flip_days"),
            F.max_by(is_covered, "day").alias("ends_covered"),
        )
    )


def retroactive_coverage_claims(
    claims: DataFrame,
    member_months: DataFrame,
    changes: DataFrame,
    settings: ReportSettings,
) -> DataFrame:
    """Return paid claims whose final coverage status differs from the status known at payment.

    The statuses differ if there is an odd number of coverage transitions on or after the paid date.
    ``coverage_change`` is ``lost`` or ``gained``. All populations, sources and months are included.
    """
    output_columns = [
        "claim_id",
        "claim_uid",
        "population_id",
        "source_description",
        "empi_id",
        "incurred_from_month_id",
        "form_type",
        "paid_date",
        "total_paid_charge",
    ]
    transitions = materialize(
        find_coverage_transitions(member_months, changes, settings)
    )
    paid_claims = prepare_non_denied_claims(claims).where(F.isnotnull("paid_date"))
    candidate_claims = bloom_filter_by_keys(
        paid_claims.select(*output_columns, "month_date_id", "benefit_group"),
        transitions.select(_COVERAGE_KEY),
    )
    transitions_since_payment = F.filter(
        "flip_days", lambda day: day >= F.unix_date("paid_date")
    )
    coverage_change = F.when(F.col("ends_covered"), "gained").otherwise("lost")
    return (
        lookup_join(candidate_claims, transitions, on=_COVERAGE_KEY, how="inner")
        .where(F.size(transitions_since_payment) % 2 == 1)
        .select(*output_columns, coverage_change.alias("coverage_change"))
    )


def run_retroactive_coverage_claims(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """Find claims that lost or gained coverage after they were paid."""
    inputs = read_tables(
        spark, data_dir, "claims", "member_months", "enrollment_changes"
    )
    return retroactive_coverage_claims(*inputs, settings)
