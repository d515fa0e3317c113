"""Deduplication and upserts that keep the highest-ranked row per key.

These merges are idempotent and order-independent, so batches can be replayed safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName
from covermill.operators.joins import (
    estimate_size_bytes,
    build_pushdown_filter,
    can_broadcast,
    filter_by_keys,
    bloom_filter_by_keys,
)
from covermill.sources.published import PublishedTable


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest ``rank`` for each key, with nulls ranking lowest.

    The remaining columns break ties, so the result does not depend on row order. This uses an
    aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    ranked_row = F.struct(
        F.struct(*rank).alias("rank"), F.struct(*value_cols).alias("row")
    )
    deduplicated = df.groupBy(*keys).agg(F.max(ranked_row)["row"].alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(df.columns)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rank: Sequence[ColumnOrName],
) -> DataFrame:
    """Merge ``source`` into a table with one row per key, using null-safe key equality.

    If the source keys are small enough to broadcast, only the target rows that match them are
    shuffled.
    """
    source_keys = source.select(*keys)
    if not can_broadcast(source_keys):
        return deduplicate_by_rank(target.unionByName(source), keys, rank)
    merged = deduplicate_by_rank(
        filter_by_keys(target, source_keys).unionByName(source), keys, rank
    )
    return filter_by_keys(target, source_keys, "left_anti").unionByName(merged)


def append_missing(table: PublishedTable, df: DataFrame) -> None:
    """Append keyless rows that are not already in the table, using ``EXCEPT ALL`` semantics.

    Duplicates within a batch are preserved. Replayed rows add nothing, even if mixed with new rows.
    """
    existing = bloom_filter_by_keys(table.read(), df) if table.version else df.limit(0)
    table.append_if_any(df.exceptAll(existing))


class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    Each batch is written as a part, and :meth:`read` merges the parts. A part is compacted only
    with newer parts whose combined size is at least its own. Each row is therefore rewritten a
    logarithmic number of times, and the bulk of the table only after an equal volume has arrived.

    Parts are sorted by key, so reading a few keys skips most data pages.
    """

    MAX_PARTS = 16

    def __init__(
        self, table: PublishedTable, keys: Sequence[str], rank: Sequence[ColumnOrName]
    ) -> None:
        self.table = table
        self._keys = keys
        self._rank = rank

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all current rows or, given ``keys_df``, a superset of those matching its keys."""
        oldest = self.table.parts[:1]
        newer = self.table.parts[1:]
        dfs = [
            self.table.read(parts) for parts in ([oldest, newer] if newer else [oldest])
        ]
        if keys_df is not None:
            pushdown_filter = build_pushdown_filter(keys_df)
            dfs = [
                bloom_filter_by_keys(df.where(pushdown_filter), keys_df) for df in dfs
            ]
        return upsert(*dfs, self._keys, self._rank) if newer else dfs[0]

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing keys for which ``df`` has a higher-ranked row."""
        batch = deduplicate_by_rank(df, self._keys, self._rank).sortWithinPartitions(
            *self._keys
        )
        if self.table.append_if_any(batch) and len(parts := self._parts_to_merge()) > 1:
            merged = deduplicate_by_rank(self.table.read(parts), self._keys, self._rank)
            self.table.merge_parts(parts, merged.orderBy(*self._keys))

    def _parts_to_merge(self) -> list[str]:
        """Select parts to compact, starting at the oldest no larger than all newer parts combined.

        With at most ``MAX_PARTS`` parts, either all of them are selected or none.
        """
        parts = self.table.parts
        sizes = [estimate_size_bytes(self.table.read([part])) for part in parts]
        for start in range(len(parts) if len(parts) > self.MAX_PARTS else 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                return parts[start:]
        return []
