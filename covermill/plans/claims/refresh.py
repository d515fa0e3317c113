"""Incrementally refresh claim metrics with late-arriving claims, lines and enrollment changes.

The unit of refresh is a *feed-month*. Affected feed-months are recomputed from all their claims
because distinct counts are not additive. Other rows keep their values and snapshot timestamps.

Each metrics version has a checkpoint of its processed inputs: a manifest of input files and a count
of change batches. The checkpoint is published together with the rows, so a failed refresh can be
retried safely and row inclusion does not depend on a load-time watermark.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.claim_codes import CLAIM_KEY, FEED_KEY, FEED_MONTH_KEY
from covermill.operators.changes import union_by_name
from covermill.operators.joins import (
    build_pushdown_filter,
    lookup_join,
    filter_by_keys,
    bloom_filter_by_keys,
)
from covermill.plans.claims.metrics import (
    CLAIM_METRICS_INPUTS,
    CLAIM_METRICS_TABLE,
    claim_metrics,
)
from covermill.plans.claims.scope import SCOPE_COLUMNS
from covermill.plans.enrollment.changes import (
    ingest_changes,
    open_change_log,
    apply_roster_changes,
)
from covermill.plans.populations import get_population_metadata, publish_population
from covermill.settings import DEMO_REPORT, ReportSettings, SettingsError
from covermill.sources.deliveries import files_of, has_files, filter_by_source_files
from covermill.sources.published import output_table
from covermill.sources.scratch import materialize, resolve_output_dir
from covermill.sources.tables import read_tables

DEMO_INTERIM_TIME = datetime(2001, 4, 1, tzinfo=UTC)
DEMO_REFRESH_TIME = datetime(2002, 1, 1, tzinfo=UTC)

# Columns that identify a feed-month in the claims and in the roster.
_CLAIM_REFRESH_KEY = [*FEED_KEY, "incurred_from_month_id"]
_ROSTER_REFRESH_KEY = ["population_id", "claim_source_description", "month_date_id"]


class MetricsInputs(NamedTuple):
    claims: DataFrame
    claim_lines: DataFrame
    member_months: DataFrame

    def where(self, condition: Column) -> MetricsInputs:
        """Return a copy with claims and lines filtered by the condition."""
        return self._replace(
            claims=self.claims.where(condition),
            claim_lines=self.claim_lines.where(condition),
        )


class StoredClaimMetrics:
    """A population's stored claim metrics, with the output directory's roster changes applied."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: ReportSettings
    ) -> None:
        self.table = output_table(spark, output_dir, CLAIM_METRICS_TABLE)
        self._spark = spark
        self._output_dir = output_dir
        self._settings = settings

    @property
    def taken_in(self) -> dict:
        return get_population_metadata(self.table, self._settings.population_id)

    def rebuild(
        self, inputs: MetricsInputs, as_of: datetime, **checkpoint: object
    ) -> None:
        """Recompute all feed-months, preserving the snapshot timestamps of unchanged ones."""
        change_log = open_change_log(self._spark, self._output_dir)
        if change_log.version:
            inputs = inputs._replace(
                member_months=apply_roster_changes(
                    inputs.member_months, change_log.read()
                )
            )
        metrics = claim_metrics(*inputs, replace(self._settings, as_of=as_of))
        if self.table.version:
            metrics = _preserve_unchanged_rows(self.table.read(), materialize(metrics))
        self._publish(metrics, {"deliveries": len(change_log.parts), **checkpoint})

    def refresh(
        self,
        inputs: MetricsInputs,
        feed_months: DataFrame,
        as_of: datetime,
        **checkpoint: object,
    ) -> None:
        """Recompute the given feed-months, pruning reads to those months and their claims' lines."""
        feed_months = materialize(feed_months.toDF(*FEED_MONTH_KEY).distinct())
        claims = materialize(
            _filter_to_feed_months(
                inputs.claims.select(SCOPE_COLUMNS), feed_months, _CLAIM_REFRESH_KEY
            )
        )
        lines = bloom_filter_by_keys(inputs.claim_lines, claims.select(CLAIM_KEY))
        roster = _filter_to_feed_months(
            inputs.member_months, feed_months, _ROSTER_REFRESH_KEY
        )
        if (change_log := open_change_log(self._spark, self._output_dir)).version:
            roster = apply_roster_changes(
                roster,
                _filter_to_feed_months(
                    change_log.read(), feed_months, _ROSTER_REFRESH_KEY
                ),
            )
        rebuilt = claim_metrics(
            claims, lines, roster, replace(self._settings, as_of=as_of)
        )
        unaffected = filter_by_keys(self.table.read(), feed_months, "left_anti")
        self._publish(unaffected.unionByName(rebuilt), self.taken_in | checkpoint)

    def take_in_changes(self, inputs: MetricsInputs, as_of: datetime) -> None:
        """Refresh the feed-months affected by unprocessed batches in the enrollment change log."""
        change_log = open_change_log(self._spark, self._output_dir)
        processed_count = self.taken_in.get("deliveries")
        if processed_count is None:
            self.rebuild(inputs, as_of)
        elif pending_batches := change_log.parts[processed_count:]:
            feed_months = change_log.read(pending_batches).select(_ROSTER_REFRESH_KEY)
            self.refresh(inputs, feed_months, as_of, deliveries=len(change_log.parts))

    def take_in_files(self, inputs: MetricsInputs, as_of: datetime) -> None:
        """Refresh the feed-months affected by new claim, line or enrollment files.

        Falls back to a full rebuild if a file was modified or deleted (its previous contents are
        unknown), if the inputs are not file-based, or if the metrics have no input manifest.
        """
        manifest = self.store_listing(inputs)
        previous_manifest = self.taken_in.get("files")
        if not manifest or not previous_manifest:
            return self.rebuild(inputs, as_of, files=manifest)
        current_files = self._spark.read.parquet(f"{self.table.path}/{manifest}")
        previous_files = self._spark.read.parquet(
            f"{self.table.path}/{previous_manifest}"
        )
        if not previous_files.subtract(current_files).isEmpty():
            return self.rebuild(inputs, as_of, files=manifest)
        if not (new_files := current_files.subtract(previous_files)).isEmpty():
            claims, lines, roster = (
                filter_by_source_files(df, new_files) for df in inputs
            )
            feed_months = find_affected_feed_months(inputs.claims, claims, lines).union(
                roster.select(_ROSTER_REFRESH_KEY)
            )
            self.refresh(inputs, feed_months, as_of, files=manifest)

    def store_listing(self, inputs: MetricsInputs) -> str | None:
        """Write a manifest of the input files under the table path and return its relative path."""
        if not all(map(has_files, inputs)):
            return None
        manifest = f"inputs/{uuid.uuid4().hex}"
        union_by_name(*map(files_of, inputs)).write.parquet(
            f"{self.table.path}/{manifest}"
        )
        return manifest

    def _publish(self, metrics: DataFrame, checkpoint: dict) -> None:
        publish_population(
            self.table, metrics, self._settings.population_id, **checkpoint
        )


def find_affected_feed_months(
    claims: DataFrame, new_claims: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Return the feed-months of new claims and of the claim headers that new lines belong to."""
    affected_headers = lookup_join(
        bloom_filter_by_keys(
            claims.select(*CLAIM_KEY, _CLAIM_REFRESH_KEY[-1]),
            new_lines.select(CLAIM_KEY),
        ),
        new_lines.select(CLAIM_KEY).distinct(),
        on=CLAIM_KEY,
        how="inner",
    )
    return new_claims.select(_CLAIM_REFRESH_KEY).union(
        affected_headers.select(_CLAIM_REFRESH_KEY)
    )


def _preserve_unchanged_rows(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return rebuilt rows, keeping stored rows for feed-months where only the timestamp differs."""
    old = stored.drop("snapshot_dt_tm")
    new = rebuilt.drop("snapshot_dt_tm")
    changed_keys = materialize(
        old.subtract(new).union(new.subtract(old)).select(FEED_MONTH_KEY)
    )
    return filter_by_keys(stored, changed_keys, "left_anti").unionByName(
        filter_by_keys(rebuilt, changed_keys)
    )


def _filter_to_feed_months(
    df: DataFrame, feed_months: DataFrame, key_columns: list[str]
) -> DataFrame:
    feed_months = feed_months.toDF(*key_columns)
    # Feed-month keys can contain nulls, so join on a struct for null-safe equality.
    join_key = F.struct(*key_columns).alias("cell")
    prefiltered = df.where(build_pushdown_filter(feed_months)).select("*", join_key)
    return lookup_join(
        prefiltered, feed_months.select(join_key), on=["cell"], how="left_semi"
    ).drop("cell")


def run_claim_metrics_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    refreshed_at: datetime = DEMO_REFRESH_TIME,
) -> DataFrame:
    """Merge the claims and lines delivered since the last run into the stored claim metrics.

    If no metrics exist yet, an initial version is built from the rows loaded before
    ``settings.as_of``, and the rows loaded since then form the first incremental batch.
    """
    inputs = MetricsInputs(*read_tables(spark, data_dir, *CLAIM_METRICS_INPUTS))
    metrics = StoredClaimMetrics(spark, resolve_output_dir(spark, output_dir), settings)
    if metrics.table.version:
        metrics.take_in_files(inputs, refreshed_at)
        return metrics.table.read()
    is_new = F.col("loaded_at") >= settings.as_of
    metrics.rebuild(inputs.where(~is_new | F.isnull("loaded_at")), settings.as_of)
    new_inputs = inputs.where(is_new)
    feed_months = find_affected_feed_months(
        inputs.claims, new_inputs.claims, new_inputs.claim_lines
    )
    metrics.refresh(
        inputs, feed_months, refreshed_at, files=metrics.store_listing(inputs)
    )
    return metrics.table.read()


def run_claim_metrics_enrollment_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEMO_REPORT,
    output_dir: str | None = None,
    interim_at: datetime = DEMO_INTERIM_TIME,
    refreshed_at: datetime = DEMO_REFRESH_TIME,
) -> DataFrame:
    """Apply retroactive enrollment changes and refresh the affected months of claim metrics.

    Changes are processed in three batches, each with its own snapshot timestamp: those loaded
    before ``settings.as_of``, those loaded before ``interim_at``, and the rest at ``refreshed_at``.
    Previously ingested changes are skipped, and invalid changes are quarantined.
    """
    if not settings.as_of <= interim_at <= refreshed_at:
        raise SettingsError("interim_at must lie between the run time and refreshed_at")
    *tables, changes = read_tables(
        spark, data_dir, *CLAIM_METRICS_INPUTS, "enrollment_changes"
    )
    output_dir = resolve_output_dir(spark, output_dir)
    metrics = StoredClaimMetrics(spark, output_dir, settings)
    loaded_at = F.col("loaded_at")
    batches = [
        (loaded_at < settings.as_of, settings.as_of),
        ((loaded_at >= settings.as_of) & (loaded_at < interim_at), interim_at),
        ((loaded_at >= interim_at) | loaded_at.isNull(), refreshed_at),
    ]
    for batch_filter, as_of in batches:
        ingest_changes(changes.where(batch_filter), output_dir)
        metrics.take_in_changes(MetricsInputs(*tables), as_of)
    return metrics.table.read()
