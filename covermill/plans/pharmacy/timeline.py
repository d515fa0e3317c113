"""Claim selection and per-person daily timelines for the look-back check.

Joining a person's pharmacy and professional claims is quadratic, and one placeholder person ID can
hold a large share of all claims. Claims are therefore pre-aggregated to one row per person and day.
This bounds each window by the number of days, and pairs are counted without being materialized.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    PERSON_KEY,
    PHARMACY,
    PROFESSIONAL,
    has_form_type,
    in_population,
)
from covermill.functions.dates import subtract_years
from covermill.functions.nulls import all_not_null
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.tables import read_table

# A visit supports pharmacy claims on the same day and up to this many days later.
LOOKBACK_DAYS = 365

# Years of claim history to read before the run date, by form type.
TRAILING_YEARS = {PHARMACY: 2, PROFESSIONAL: 3}

SERVICE_DATE_COLUMN = "incurred_from_date"
PERSON_DAY_KEY = [*PERSON_KEY, SERVICE_DATE_COLUMN]


def get_trailing_period(form_type: str, settings: ReportSettings) -> tuple[date, date]:
    """Return the inclusive start and end dates of a form type's trailing period."""
    return (
        subtract_years(settings.run_date, TRAILING_YEARS[form_type]),
        settings.run_date,
    )


def filter_recent_claims(claims: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter to the population's pharmacy and professional claims within their trailing periods.

    Claims of every status are included.
    """
    is_recent_pharmacy, is_recent_professional = (
        has_form_type(form_type)
        & F.col(SERVICE_DATE_COLUMN).between(*get_trailing_period(form_type, settings))
        for form_type in (PHARMACY, PROFESSIONAL)
    )
    return claims.where(
        in_population(settings.population_id)
        & (is_recent_pharmacy | is_recent_professional)
    ).select(
        "source_description",
        "population_id",
        "claim_uid",
        "form_type",
        "empi_id",
        SERVICE_DATE_COLUMN,
    )


def trailing_claims(claims: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return deduplicated recent pharmacy and professional claims."""
    return filter_recent_claims(claims, settings).distinct()


def pharmacy_claims(claims: DataFrame) -> DataFrame:
    """Return deduplicated pharmacy claims that have a service date."""
    dated_claims = claims.where(
        has_form_type(PHARMACY) & F.col(SERVICE_DATE_COLUMN).isNotNull()
    )
    return dated_claims.select(*PERSON_DAY_KEY, "claim_uid").distinct()


def filter_professional_visits(claims: DataFrame) -> DataFrame:
    """Return professional claims with the person and date needed to support a pharmacy claim."""
    visits = claims.where(has_form_type(PROFESSIONAL) & all_not_null(*PERSON_DAY_KEY))
    return visits.select(*PERSON_DAY_KEY, "claim_uid")


def build_pharmacy_timeline(claims: DataFrame) -> DataFrame:
    """Return one row per person and day with pharmacy claims, enriched with visit history.

    In addition to the key, the output columns are:

    - ``rx_claims``: number of distinct pharmacy claims on that day;
    - ``recent_visits`` and ``older_visits``: number of visit days up to that day, within and
      before the look-back window respectively;
    - ``all_visits``: total number of visit days, including later ones;
    - ``last_visit_date`` and ``last_visit_uid``: the latest visit date on or before that day, and
      its minimum claim UID.
    """
    is_rx = has_form_type(PHARMACY)
    claim_uid = F.col("claim_uid")
    is_visit = has_form_type(PROFESSIONAL) & all_not_null(*PERSON_KEY)
    person_days = (
        claims.where((is_rx | is_visit) & F.col(SERVICE_DATE_COLUMN).isNotNull())
        .groupBy(
            *PERSON_DAY_KEY,
            is_rx.alias("is_rx"),
            F.when(is_rx, claim_uid).alias("rx_claim"),
        )
        .agg(F.min(F.when(~is_rx, claim_uid)).alias("visit_uid"))
        .groupBy(*PERSON_DAY_KEY)
        .agg(
            F.count_if("is_rx").alias("rx_claims"),
            F.bool_or(~F.col("is_rx")).alias("visited"),
            F.min("visit_uid").alias("visit_uid"),
        )
    )

    # Two expanding frames run in linear time, whereas a sliding frame is recomputed for every row.
    person_window = Window.partitionBy(*PERSON_KEY).orderBy("day_number")
    running_window = person_window.rangeBetween(Window.unboundedPreceding, 0)
    pre_lookback_window = person_window.rangeBetween(
        Window.unboundedPreceding, -LOOKBACK_DAYS - 1
    )
    full_window = person_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    visit_days = F.count_if("visited")
    last_visit = F.last(
        F.when(F.col("visited"), F.struct("visit_uid")), ignorenulls=True
    )
    return (
        person_days.withColumn("day_number", F.unix_date(SERVICE_DATE_COLUMN))
        .select(
            *PERSON_DAY_KEY,
            "rx_claims",
            (
                visit_days.over(running_window) - visit_days.over(pre_lookback_window)
            ).alias("recent_visits"),
            visit_days.over(pre_lookback_window).alias("older_visits"),
            visit_days.over(full_window).alias("all_visits"),
            F.max(F.when(F.col("visited"), F.col(SERVICE_DATE_COLUMN)))
            .over(running_window)
            .alias("last_visit_date"),
            last_visit.over(running_window)["visit_uid"].alias("last_visit_uid"),
        )
        .where(F.col("rx_claims") > 0)
    )


def run_trailing_claims(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEMO_REPORT
) -> DataFrame:
    """List the population's last two years of pharmacy and three years of professional claims."""
    return trailing_claims(read_table(spark, data_dir, "claims"), settings)
