"""The claim metrics table: counts and amounts per population, source, month and enrollment flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import (
    CLAIM_KEY,
    FEED_MONTH_KEY,
    MED,
    PERSON_MONTH_KEY,
    RX,
    in_feeds,
)
from covermill.functions.numbers import money_part_names, sum_money_sql, split_money
from covermill.operators.changes import union_by_name
from covermill.operators.joins import HotKeys, lookup_join
from covermill.plans.claims.lines import line_totals
from covermill.plans.claims.matching import (
    prepare_non_denied_claims,
    enrolled_flag,
    aggregate_monthly_coverage,
    split_matchable,
    with_enrollment_match_count,
)
from covermill.plans.claims.scope import filter_claims_in_scope
from covermill.plans.enrollment.eligibility import get_eligible_roster
from covermill.plans.populations import publish_population
from covermill.settings import DEMO_REPORT, ReportSettings
from covermill.sources.published import output_table
from covermill.sources.tables import read_table, read_tables

CLAIM_METRICS_TABLE = "claim_metrics"
CLAIM_METRICS_INPUTS = ("claims", "claim_lines", "member_months")
METRICS_KEY = [*FEED_MONTH_KEY, "member_enrolled_ind"]

# Maps each amount type to its claim header column.
HEADER_AMOUNTS = {
    "paid": "total_paid_charge",
    "billed": "total_billed_charge",
    "allowed": "adjudicated_payer_allowed_amount",
}


def claim_metrics(
    claims: DataFrame,
    claim_lines: DataFrame,
    member_months: DataFrame,
    settings: ReportSettings,
    *,
    single_match: bool = False,
    all_populations: bool = False,
) -> DataFrame:
    """Compute monthly claim counts, header amounts and line amounts, with snapshot metadata.

    All non-denied claims are included. Enrollment and lines are limited to the configured
    population and sources, so claims from other feeds appear as unenrolled and without lines.

    Args:
        single_match: Count a claim's amounts and lines once. By default they count once for each
            enrollment row that covers the claim, so a second feed doubles them.
        all_populations: Use enrollment and lines from every population and source.
    """
    sources = None if all_populations else settings.sources
    is_reported = (
        F.lit(True) if all_populations else in_feeds(settings.population_id, sources)
    )
    coverage = aggregate_monthly_coverage(
        get_eligible_roster(member_months, settings, sources)
    )
    headers = prepare_non_denied_claims(claims).select(
        *CLAIM_KEY, "month_date_id", "benefit_group", *HEADER_AMOUNTS.values()
    )
    matchable, unmatchable = split_matchable(headers, is_reported)
    hot_keys = HotKeys(matchable, PERSON_MONTH_KEY, CLAIM_KEY)
    with_match_count = with_enrollment_match_count(matchable, coverage, hot_keys)
    matched = lookup_join(
        with_match_count,
        line_totals(claim_lines.where(is_reported)),
        on=CLAIM_KEY,
        hot=hot_keys,
    )

    # Distinct counts require a shuffle by claim ID, so only the base sums go through it. The final
    # aggregation expands them into the full set of measures and reduces each task to a few rows.
    header_parts, sum_columns = {}, ["service_line_count"]
    for amount_type, column in HEADER_AMOUNTS.items():
        header_parts |= split_money(column, f"header_{amount_type}")
        sum_columns += money_part_names(f"header_{amount_type}") + money_part_names(
            f"line_{amount_type}"
        )
    weight = F.lit(1) if single_match else claim_multiplicity()
    by_claim = (
        union_by_name(matched, unmatchable)
        .withColumns({**header_parts, "weight": weight})
        .groupBy("claim_id", *FEED_MONTH_KEY, enrolled_flag(), "benefit_group")
        .agg(*[F.expr(f"sum({name} * weight) AS {name}") for name in sum_columns])
    )
    return (
        by_claim.groupBy(*METRICS_KEY)
        .agg(*_measure_columns())
        .select(*snapshot_metadata_columns(settings), "*")
    )


def claim_multiplicity() -> Column:
    """Return a claim's weight: its number of matching enrollment rows, with a minimum of 1."""
    return F.greatest("matching_rows", F.lit(1))


def snapshot_metadata_columns(settings: ReportSettings) -> list[Column]:
    """Return the leading columns of a metrics table: snapshot timestamp and client schema."""
    return [
        F.lit(settings.as_of).alias("snapshot_dt_tm"),
        F.lit(settings.client_schema).alias("client_schema"),
    ]


def _measure_columns() -> list[Column]:
    """Build the table's aggregate expressions over the per-claim sums, in output column order."""
    group_filters = {group: f"benefit_group = '{group}'" for group in (MED, RX)}

    # Other form types contribute 0, so a line count is null only if all claims belong to the group
    # and none of them has lines.
    count_inputs = {
        "claim_count": "int(claim_id IS NOT NULL)",
        "claim_line_count": "service_line_count",
    }
    count_exprs = [
        f"sum(if({condition}, {value}, 0)) AS total_{group}_{name}"
        for group, condition in group_filters.items()
        for name, value in count_inputs.items()
    ]

    def build_total_sums(level: str, alias_template: str) -> list[str]:
        return [
            f"{sum_money_sql(f'{level}_{a}')} AS {alias_template.format(a)}"
            for a in HEADER_AMOUNTS
        ]

    def build_group_sums(level: str, prefix: str) -> list[str]:
        return [
            f"{sum_money_sql(f'{level}_{amount_type}', condition)} AS {prefix}_{amount_type}_{group}"
            for amount_type in HEADER_AMOUNTS
            for group, condition in group_filters.items()
        ]

    measures = [
        *count_exprs,
        *build_total_sums("header", "hdr_ttl_{}"),
        *build_group_sums("header", "hdr_ttl"),
        "sum(service_line_count) AS service_line_count",
        *build_total_sums("line", "service_{}_amount"),
        *build_group_sums("line", "svc_ttl"),
    ]
    return [F.expr(measure) for measure in measures]


def _publish_metrics(
    metrics: DataFrame, settings: ReportSettings, output_dir: str | None
) -> DataFrame:
    table = output_table(metrics.sparkSession, output_dir, CLAIM_METRICS_TABLE)
    return publish_population(table, metrics, settings.population_id).read()


def run_claim_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish the monthly claim metrics table.

    Other populations already published to the output directory by their own runs keep their rows.
    """
    metrics = claim_metrics(
        *read_tables(spark, data_dir, *CLAIM_METRICS_INPUTS), settings
    )
    return _publish_metrics(metrics, settings, output_dir)


def run_claim_metrics_scoped(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish claim metrics for only the claims in the reporting scope."""
    claims, claim_lines, member_months = read_tables(
        spark, data_dir, *CLAIM_METRICS_INPUTS
    )
    scoped_claims = filter_claims_in_scope(
        claims, read_table(spark, data_dir, "member_info"), settings
    )
    metrics = claim_metrics(scoped_claims, claim_lines, member_months, settings)
    return _publish_metrics(metrics, settings, output_dir)


def run_claim_metrics_single_match(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish claim metrics that count each claim once, regardless of how many feeds cover it."""
    inputs = read_tables(spark, data_dir, *CLAIM_METRICS_INPUTS)
    metrics = claim_metrics(*inputs, settings, single_match=True)
    return _publish_metrics(metrics, settings, output_dir)


def run_claim_metrics_all_populations(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    only_population: str | None = None,
) -> DataFrame:
    """Publish claim metrics for every population and source, partitioned by population.

    If ``only_population`` is set, rebuild only that partition and leave the other files untouched.
    """
    inputs = read_tables(spark, data_dir, *CLAIM_METRICS_INPUTS)
    table = output_table(spark, output_dir, "claim_metrics_by_population")
    if only_population is None:
        metrics = claim_metrics(*inputs, settings, all_populations=True)
        return table.publish_split(metrics, "population_id").read()
    inputs = [df.where(F.col("population_id") == only_population) for df in inputs]
    metrics = claim_metrics(*inputs, settings, all_populations=True)
    return table.publish_part(metrics, only_population).read()
