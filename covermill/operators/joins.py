"""Skew-resistant joins for data dominated by a few hot keys.

Most jobs avoid skew by aggregating both sides to the join key first. Use the lookup join when every
fact row is needed, and :mod:`covermill.operators.expansion` when every pair is needed. Adaptive
query execution does not help in these cases, because it does not split a skewed join when one side
comes directly from an aggregation on the join key, as lookups usually do.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from covermill.functions.arrays import constant_array
from covermill.functions.numbers import bit_mask
from covermill.sources.scratch import materialize

logger = logging.getLogger(__name__)

_SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS_PER_SLICE = 10
_SLICES_PER_PARTITION = 8

# Maximum number of 64-bit words in a Bloom filter, which caps the broadcast at about 30 MB.
_KEY_FILTER_WORDS = 1 << 20

_MAX_PUSHED_VALUES = 1000


class HotKeys:
    """Detects keys that would skew a shuffle partition, for one or more joins of a DataFrame.

    Detection runs lazily, in a single pass over a sample. Sampling affects only how rows are
    partitioned, never the join result.
    """

    def __init__(self, df: DataFrame, *join_key_sets: Sequence[str]) -> None:
        self._rows = df
        self._joins = [list(keys) for keys in join_key_sets]
        self._slices_in_all = get_shuffle_partitions(df) * _SLICES_PER_PARTITION

    def slices(self, keys: Sequence[str]) -> dict[int, int]:
        """Map each hot key's hash to its slice (salt bucket) count for the join on ``keys``."""
        join_index = self._joins.index(list(keys))
        counts = {
            row.key_hash: row["count"] for row in self._counts if row.join == join_index
        }
        sample_size = counts.pop(None, 0)
        slice_size = max(sample_size / self._slices_in_all, _MIN_SAMPLED_ROWS_PER_SLICE)
        return {
            key: math.ceil(n / slice_size)
            for key, n in counts.items()
            if n > slice_size
        }

    @cached_property
    def _counts(self) -> list[Row]:
        hashes = F.array(*[F.xxhash64(*keys) for keys in self._joins])
        # A hot key fills more than one slice, so a join has fewer hot keys than slices.
        max_rows = (self._slices_in_all + 1) * len(self._joins)
        return (
            self._rows.sample(_SAMPLE_FRACTION, seed=0)
            .select(F.posexplode(hashes).alias("join", "key_hash"))
            .groupingSets([["join", "key_hash"], ["join"]], "join", "key_hash")
            .count()
            .where(F.col("count") > _MIN_SAMPLED_ROWS_PER_SLICE)
            .orderBy(F.desc("count"))
            .take(max_rows)
        )


def lookup_join(
    facts: DataFrame,
    *lookups: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    store_facts: bool = False,
) -> DataFrame:
    """Equi-join ``facts`` to lookups that have one row, or a small bounded number, per key.

    Equivalent to ``facts.join(lookup, on, how)`` for each lookup in turn. Lookups within the
    session's broadcast threshold are left for Spark to broadcast. Otherwise hot keys are salted:
    their fact rows are split into slices, and only their lookup rows are replicated to every slice.
    If the facts are the small side, as in a micro-batch, their keys prefilter the lookups instead.

    Args:
        facts: Should contain only the columns needed downstream, since the salt hashes all of them.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        hot: Hot key detector to use instead of sampling ``facts``. Build it on a cheaper DataFrame
            with a similar key distribution, such as the facts before an earlier join.
        store_facts: Materialize the facts before detecting hot keys so they are computed only once.
            Use this when there is no cheaper DataFrame to sample.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be a {how} join")
    keys = list(on)
    if all(can_broadcast(lookup) for lookup in lookups):
        return _join_lookups(facts, lookups, keys, how)
    if can_broadcast(facts):
        fact_keys = facts.select(keys).distinct()
        filtered_lookups = [
            lookup.join(fact_keys, keys, "left_semi") for lookup in lookups
        ]
        return _join_lookups(facts, filtered_lookups, keys, how)

    if store_facts:
        facts = materialize(facts)
    hot_keys = (hot or HotKeys(facts, keys)).slices(keys)
    if not hot_keys:
        return _join_lookups(facts, lookups, keys, how)
    logger.info("salting %d hot keys of the join on %s", len(hot_keys), ", ".join(keys))
    num_slices = slice_count(facts, keys, hot_keys)
    salted_facts = facts.withColumn(_SALT, _salt_column(facts, num_slices))
    salt_values = F.explode(F.sequence(F.lit(0), num_slices - 1))
    salted_lookups = [lookup.withColumn(_SALT, salt_values) for lookup in lookups]
    return _join_lookups(salted_facts, salted_lookups, [*keys, _SALT], how).drop(_SALT)


def slice_count(
    facts: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int]
) -> Column:
    """Return the slice count for each row's key, given the result of :meth:`HotKeys.slices`."""
    if not hot_keys:
        return F.lit(1)
    # Hashes depend on the data type, so both sides cast the key to its type in the facts.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    slices_by_hash = F.map_from_arrays(
        constant_array(hot_keys, "bigint"), constant_array(hot_keys.values(), "int")
    )
    return F.when(key_hash.isin(*hot_keys), slices_by_hash[key_hash]).otherwise(1)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows that match ``keys_df`` or, with ``left_anti``, rows that do not.

    All columns of ``keys_df`` are compared using null-safe equality.
    """
    conditions = [
        F.col(f"rows.{c}").eqNullSafe(F.col(f"wanted.{c}")) for c in keys_df.columns
    ]
    return df.alias("rows").join(keys_df.alias("wanted"), conditions, how)


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Approximate :func:`filter_by_keys` without shuffling ``df``, allowing false positives.

    The keys set bits in a fixed-size bitmap. The false positive rate grows with the number of keys
    and is about 1% for 700,000 keys.
    """
    keys = [F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    word_index = F.pmod(
        F.shiftright(F.xxhash64(*keys), 6), F.lit(_KEY_FILTER_WORDS)
    ).alias("_word")
    mask = bit_mask(F.xxhash64(*keys))
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return probed.where(F.col("_bits").bitwiseAND(mask) != 0).select(df.columns)


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate that keeps every row :func:`filter_by_keys` would match.

    Each low-cardinality column of ``keys_df`` contributes an IN list; other columns are ignored.
    """
    condition = F.lit(True)
    for name in keys_df.columns:
        values = [
            row[0]
            for row in keys_df.select(name).distinct().take(_MAX_PUSHED_VALUES + 1)
        ]
        if len(values) <= _MAX_PUSHED_VALUES:
            in_values = F.col(name).isin(
                [value for value in values if value is not None]
            )
            condition &= (in_values | F.isnull(name)) if None in values else in_values
    return condition


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for scans, an overestimate after joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _join_lookups(
    facts: DataFrame, lookups: Sequence[DataFrame], keys: list[str], how: str
) -> DataFrame:
    for lookup in lookups:
        facts = facts.join(lookup, keys, how)
    return facts


def _salt_column(facts: DataFrame, num_slices: Column) -> Column:
    # The partition ID spreads out exact duplicates. Unlike a random number, it is stable across
    # task retries, so a row gets the same salt on every attempt.
    row_hash = F.hash(*facts.columns, F.spark_partition_id())
    return F.when(num_slices > 1, F.pmod(row_hash, num_slices)).otherwise(0)
