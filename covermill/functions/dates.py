"""Conversions between dates and their integer and string representations.

All conversions are independent of the session time zone and parser settings.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermill.functions import ColumnOrName, as_column
from covermill.functions.numbers import bit_mask

MICROS_PER_DAY = 86_400_000_000


def _parse_yyyymmdd(yyyymmdd: Column) -> Column:
    year = F.floor(yyyymmdd / 10000)
    month = F.floor(yyyymmdd / 100) % 100
    day = yyyymmdd % 100
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def date_from_id(date_id: ColumnOrName) -> Column:
    """Parse an eight-digit YYYYMMDD integer as a date, or return null if it is invalid."""
    date_id = as_column(date_id)
    return _parse_yyyymmdd(F.when(date_id.between(1000_01_01, 9999_12_31), date_id))


def date_from_text(text: ColumnOrName) -> Column:
    """Parse exactly eight ASCII digits as a YYYYMMDD date (year 1 or later); null if invalid."""
    text = as_column(text)
    return _parse_yyyymmdd(
        F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), text).cast("int")
    )


def month_id(date_col: ColumnOrName) -> Column:
    """Return the month of a date as a YYYYMM01 integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + 1


def month_number(date_col: ColumnOrName) -> Column:
    """Return a date's sequential month index, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return F.add_months(F.lit(date(2000, 1, 1)), as_column(month_index) - 2000 * 12)


def month_bitmask(date_col: ColumnOrName) -> Column:
    """Aggregate one year's dates into a bitmask with bit m set if month m is present.

    Its ``bit_count`` is the number of distinct months.
    """
    return F.zeroifnull(F.bit_or(bit_mask(F.month(date_col))))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    days = (micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def month_ids(start: date, end: date) -> list[int]:
    """Return the YYYYMM01 id of every month from ``start`` to ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [index // 12 * 10000 + (index % 12 + 1) * 100 + 1 for index in month_indices]


def subtract_years(value: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    year = value.year - years
    return date(
        year, value.month, min(value.day, calendar.monthrange(year, value.month)[1])
    )
