"""Deterministic arithmetic that does not depend on row order.

Monetary amounts are summed exactly, as decimals or integers, and cast to double only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName, as_column

_COMBINE_MONEY_SQL = "{} * 10000000BD + {} * 0.01BD"


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(column))


def sum_if(condition: Column, column: ColumnOrName) -> Column:
    """Sum the non-null values in rows matching the condition, returning null if there are none."""
    return F.sum(F.when(condition, as_column(column)))


def money_part_names(name: str) -> list[str]:
    """Return the names of the high and low columns produced by :func:`split_money`."""
    return [f"{name}_high", f"{name}_low"]


def split_money(amount_sql: str, name: str) -> dict[str, Column]:
    """Split a decimal amount into two bigints (billions of cents, remainder), keyed by column name.

    Use this for sums across large shuffles. A decimal sum exceeds 64 bits, making it much slower to
    aggregate and shuffle, whereas either part can be summed over nine billion maximum-size amounts
    without overflow.
    """
    cents = f"bigint({amount_sql} * 100)"
    high, low = money_part_names(name)
    return {
        high: F.expr(f"{cents} div 1000000000"),
        low: F.expr(f"{cents} % 1000000000"),
    }


def combine_money_parts(name: str) -> Column:
    """Reconstruct the exact decimal amount from its high and low parts, or from their sums."""
    return F.expr(_COMBINE_MONEY_SQL.format(*money_part_names(name)))


def sum_money_sql(name: str, condition: str = "true") -> str:
    """Build SQL that sums a split amount over matching rows and casts to the nearest double."""
    sums = (f"sum(if({condition}, {part}, NULL))" for part in money_part_names(name))
    return f"double({_COMBINE_MONEY_SQL.format(*sums)})"


def cast_to_doubles(*column_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that casts the given columns to double."""
    return {name: F.col(name).cast("double") for name in column_names}


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Divide an amount with up to two decimal places by a count, rounding half away from zero.

    Returns a double, or null if the count is 0. Rounding is done within a single integer division
    to avoid the double rounding caused by dividing first and rounding afterwards.
    """
    amount = as_column(amount).cast("decimal(28,2)")
    count = F.nullifzero(count).cast("decimal(19,0)")
    unscaled = F.call_function(
        "div", F.abs(amount) * (2 * 10**scale) + count, count * 2
    )
    return F.when(amount < 0, -unscaled).otherwise(unscaled) / 10**scale


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set.

    ``bit_count(bit_or(...))`` over these masks counts distinct small integers with partial
    aggregation before the shuffle. ``count_distinct`` would shuffle every value.
    """
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63))
