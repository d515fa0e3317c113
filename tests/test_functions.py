"""Tests that compare shared column expressions with plain Python results."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from covermill.functions import dates
from covermill.functions.numbers import rounded_ratio
from covermill.functions.text import ascii_upper, trim_to_null


@pytest.fixture
def assert_maps(spark):
    def check(function, expected):
        inputs = spark.tvf.explode(F.lit(list(expected)))
        assert dict(inputs.select("col", function("col")).collect()) == expected

    return check


def test_date_from_text_accepts_only_valid_ascii_yyyymmdd(assert_maps):
    valid = {"00010101": date.min, "99991231": date.max, "20000229": date(2000, 2, 29)}
    valid["15821010"] = date(1582, 10, 10)
    # These malformed dates are synthetic test data.
    invalid = [
        "19000229",
        "00000101",
        "00000000",
        "1996041",
        "199604011",
        "+1996041",
        "",
        None,
    ]
    invalid += [
        " 19930412",
        "19930412\n",
        "1995-6-1",
        "١٩٩٣٠٤١٢",
        "19980700",
        "19941305",
    ]
    assert_maps(dates.date_from_text, valid | dict.fromkeys(invalid))


def test_date_from_id_returns_null_for_invalid_dates(assert_maps):
    invalid = dict.fromkeys([0, -19990201, 990201, 19990229, 19991301, 2**31 - 1, None])
    assert_maps(dates.date_from_id, {19990215: date(1999, 2, 15)} | invalid)


def test_month_number_round_trips_to_month_start(assert_maps):
    days = [date.min, date(1999, 12, 31), date(2000, 1, 31), date.max]
    assert_maps(
        lambda day: dates.month_from_number(dates.month_number(day)),
        {day.isoformat(): day.replace(day=1) for day in days},
    )


def test_utc_date_ignores_session_time_zone(assert_maps, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    assert_maps(
        lambda micros: dates.utc_date(F.timestamp_micros(micros)),
        {
            -1: date(1969, 12, 31),
            0: date(1970, 1, 1),
            dates.MICROS_PER_DAY - 1: date(1970, 1, 1),
        },
    )


def test_month_ids_cross_year_boundary():
    assert dates.month_ids(date(1999, 12, 1), date(2000, 2, 15)) == [
        19991201,
        20000101,
        20000201,
    ]


def test_text_normalization_affects_only_spaces_and_ascii_letters(assert_maps):
    assert_maps(trim_to_null, {" a ": "a", "\ta\n": "\ta\n", "  ": None})
    assert_maps(ascii_upper, {"k1z": "K1Z", "éßı": "éßı"})


def test_rounded_ratio_is_exact_near_rounding_ties(spark):
    rng = random.Random(1)
    cases = [(2900, 200), (-2900, 200), (-1, 300), (10**13, 2 * 10**13 + 1)]
    for _ in range(300):
        count = 2 * rng.randrange(1, 10**6)
        midpoint = count * rng.randrange(-(10**6), 10**6) + count // 2
        cases.append((midpoint + rng.choice((-1, 0, 1)), count))

    def expected_ratio(cents, count):
        magnitude = int(Fraction(abs(cents), count) + Fraction(1, 2))
        return (-magnitude if cents < 0 else magnitude) / 100

    rows = [
        (Decimal(cents) / 100, count, expected_ratio(cents, count))
        for cents, count in cases
    ]
    rows += [(Decimal(1), 0, None), (None, 1, None)]
    df = spark.createDataFrame(
        rows, "amount decimal(18,2), count long, expected double"
    )
    for amount in (F.col("amount"), F.col("amount").cast("double")):
        matches_expected = rounded_ratio(amount, "count", 2).eqNullSafe(
            F.col("expected")
        )
        assert df.where(~matches_expected).collect() == []
