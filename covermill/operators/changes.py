"""Inserts, updates and merges as transformations that return the updated DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_with_defaults(
    target: DataFrame, source: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Append ``source`` to ``target``, filling missing columns with their default or null."""
    source_cols = set(source.columns)
    if unknown_cols := (source_cols | set(defaults)) - set(target.columns):
        raise ValueError(f"the target has no column {', '.join(sorted(unknown_cols))}")
    projection = [
        (F.col(name) if name in source_cols else F.lit(defaults.get(name)))
        .cast(dtype)
        .alias(name)
        for name, dtype in target.dtypes
    ]
    return target.unionByName(source.select(projection))


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Assign constants or expressions where the condition is true.

    As in SQL, the condition and all expressions are evaluated against the row before the update.
    """
    return target.withColumns(
        {
            name: F.when(condition, F.lit(value)).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched target rows with the source's non-key columns, including null values.

    Unmatched rows are unchanged, null keys never match, and no rows are added or removed. Duplicate
    source rows count as one; conflicting updates for the same target row fail the query.
    """
    update_cols = [name for name in source.columns if name not in keys]
    values = F.struct(*update_cols)
    updates = source.groupBy(*keys).agg(
        F.min(values).alias("_low"), F.max(values).alias("_high")
    )
    error_message = F.concat(
        F.lit("conflicting updates for "), F.to_json(F.struct(*keys))
    )
    update = F.when(
        F.col("_low") != F.col("_high"), F.raise_error(error_message)
    ).otherwise(F.col("_low"))
    joined = target.join(updates, list(keys), "left").withColumn("_update", update)
    assignments = {name: F.col("_update")[name] for name in update_cols}
    return update_where(joined, F.col("_update").isNotNull(), assignments).select(
        target.columns
    )


def fill_missing(
    target: DataFrame,
    source: DataFrame,
    key: str,
    column: str,
    audit_values: Mapping[str, object],
) -> DataFrame:
    """Fill nulls in ``column`` with the minimum source value for the target's unique ``key``.

    ``audit_values`` are assigned only to the filled rows, so the operation is idempotent.
    """
    fill_values = source.groupBy(key).agg(F.min(column).alias("_offer"))
    missing = target.where(F.col(column).isNull()).join(fill_values, key, "left")
    filled = update_where(
        missing, F.col("_offer").isNotNull(), {column: F.col("_offer"), **audit_values}
    )
    return target.where(F.col(column).isNotNull()).unionByName(filled.drop("_offer"))


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare two versions of a table with a unique ``key``, for a dry run.

    Returns one row per insert or update, with its ``change_type`` and the ``old`` and ``new``
    structs. Rows with a null key are treated as inserts.
    """
    old = before.select(key, F.struct(*before.columns).alias("old"))
    new = after.select(key, F.struct(*before.columns).alias("new"))
    change_type = F.when(F.col("old").isNull(), "insert").otherwise("update")
    return (
        new.join(old, key, "left")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(change_type.alias("change_type"), "old", "new")
    )
