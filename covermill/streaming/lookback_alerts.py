"""Streaming alerts for pharmacy claims with no supporting professional claim in the prior year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import PERSON_KEY
from covermill.operators.changes import union_by_name
from covermill.operators.joins import lookup_join
from covermill.operators.upserts import UpsertTable, deduplicate_by_rank
from covermill.plans.pharmacy.timeline import (
    SERVICE_DATE_COLUMN,
    LOOKBACK_DAYS,
    pharmacy_claims,
    filter_professional_visits,
)
from covermill.sources.published import output_table
from covermill.sources.schemas import create_empty_df
from covermill.sources.scratch import cached, resolve_output_dir
from covermill.sources.tables import stream_table
from covermill.streaming.runner import process_stream

ALERTS_TABLE = "lookback_alerts"
ALERT_KEY = [
    "population_id",
    "source_description",
    "claim_uid",
    "empi_id",
    SERVICE_DATE_COLUMN,
]

# Both tables are sorted by period and person, the columns that each batch filters on.
_PERIOD_KEY = ["period", *PERSON_KEY]
_BOUNDARY_VISIT_KEY = [*_PERIOD_KEY, "is_carried"]
_STORED_ALERT_KEY = [*_PERIOD_KEY, "claim_uid", SERVICE_DATE_COLUMN]


def _lookback_period(date_column: str) -> Column:
    return F.floor(F.unix_date(date_column) / (LOOKBACK_DAYS + 1))


def _boundary_visit_order() -> list[Column]:
    epoch_day = F.unix_date("visit_date")
    return [F.when(F.col("is_carried"), epoch_day).otherwise(-epoch_day)]


def select_boundary_visits(claims: DataFrame) -> DataFrame:
    """Select, per person and period, the period's first visit and the previous period's last.

    Dates are bucketed into periods as long as the lookback window. A pharmacy claim has a
    supporting visit if and only if one of these two visits supports it. So a person's history
    takes two rows per year, regardless of claim volume.
    """
    candidates = (
        filter_professional_visits(claims)
        .select(*PERSON_KEY, F.col(SERVICE_DATE_COLUMN).alias("visit_date"))
        .withColumn("is_carried", F.explode(F.lit([False, True])))
        .withColumn(
            "period", _lookback_period("visit_date") + F.col("is_carried").cast("int")
        )
    )
    return deduplicate_by_rank(candidates, _BOUNDARY_VISIT_KEY, _boundary_visit_order())


def flag_unsupported_claims(
    rx_claims: DataFrame, boundary_visits: DataFrame
) -> DataFrame:
    """Flag pharmacy claims as ``is_open`` if no boundary visit falls in their lookback window."""
    visits_by_period = boundary_visits.groupBy(*_PERIOD_KEY).agg(
        F.min("visit_date").alias("earlier"), F.max("visit_date").alias("later")
    )
    earlier_in_window, later_in_window = (
        F.datediff(SERVICE_DATE_COLUMN, v).between(0, LOOKBACK_DAYS)
        for v in ("earlier", "later")
    )
    claims_with_period = rx_claims.select(
        *ALERT_KEY, _lookback_period(SERVICE_DATE_COLUMN).alias("period")
    )
    return lookup_join(claims_with_period, visits_by_period, on=_PERIOD_KEY).select(
        *_STORED_ALERT_KEY,
        (~(earlier_in_window | later_in_window).eqNullSafe(True)).alias("is_open"),
    )


def run_stream_rx_lookback_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Open an alert for each unsupported pharmacy claim, and clear it when a late visit arrives.

    Cleared alerts stay in the stored table with ``is_open`` set to false. Returns the open alerts.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    claims = stream_table(spark, data_dir, "claims").select(*ALERT_KEY, "form_type")
    empty_claims = create_empty_df(spark, claims.schema)
    empty_visits = select_boundary_visits(empty_claims)
    visits_table = UpsertTable(
        output_table(spark, output_dir, "lookback_anchors", empty_visits),
        _BOUNDARY_VISIT_KEY,
        _boundary_visit_order(),
    )
    alerts_table = UpsertTable(
        output_table(
            spark,
            output_dir,
            ALERTS_TABLE,
            flag_unsupported_claims(empty_claims, empty_visits),
        ),
        _STORED_ALERT_KEY,
        rank=[~F.col("is_open")],
    )

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with cached(batch_df), cached(select_boundary_visits(batch_df)) as new_visits:
            visits_table.upsert(new_visits)
            rx_claims = pharmacy_claims(batch_df)
            candidate_visits = visits_table.read(
                rx_claims.select(
                    _lookback_period(SERVICE_DATE_COLUMN).alias("period"), "empi_id"
                )
            )
            opened_alerts = flag_unsupported_claims(rx_claims, candidate_visits).where(
                "is_open"
            )
            existing_alerts = alerts_table.read(new_visits.select("period", "empi_id"))
            cleared_alerts = flag_unsupported_claims(
                existing_alerts.where("is_open"), new_visits
            ).where("NOT is_open")
            alerts_table.upsert(union_by_name(opened_alerts, cleared_alerts))

    process_stream(claims, process_batch, alerts_table.table, poll_seconds)
    return alerts_table.read().where("is_open").select(ALERT_KEY)
