"""Boundary tests for column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, struct

from tests.support import session_settings
from winback.functions.dates import (
    ntz_to_epoch_micros,
    day_of,
    month_of,
    shift_months,
    year_month,
)
from winback.functions.numbers import decimal_mean, divide_and_round
from winback.functions.parsing import parse_text
from winback.functions.risk import at_risk_flag, churned, hazard_score, risk_level
from winback.runtime import create_local_dataframe


def evaluate_expression(spark, expression, schema, rows):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_divide_and_round_avoids_double_rounding(spark, rounding):
    cases = [
        (Decimal(cents) / 100, n) for cents in range(-26, 27) for n in (1, 2, 3, 4, 10)
    ]
    # Quotients just below and above half a cent. Double rounding would treat both as ties.
    cases += [(Decimal("499999999.99"), 10**11), (Decimal("500000000.01"), 10**11)]
    quotient = divide_and_round("total", "n", half_even=rounding == ROUND_HALF_EVEN)
    actual = evaluate_expression(
        spark, quotient, "total decimal(20,2), n bigint", [*cases, (Decimal(1), 0)]
    )
    assert actual == [
        *((total / n).quantize(Decimal("0.01"), rounding) for total, n in cases),
        None,
    ]


def test_equal_decimal_means_are_equal_doubles(spark):
    rates = [(count, Decimal("0.1")) for count in range(1, 12) for _ in range(count)]
    groups = create_local_dataframe(spark, rates, "n int, rate decimal(5,4)").groupBy(
        "n"
    )
    assert {row[1] for row in groups.agg(decimal_mean("rate", places=4)).collect()} == {
        0.1
    }


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "date",
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "2023-05-17 23:59:59": date(2023, 5, 17),
            },
            [
                "2023",
                "2023-02-29",
                "0000-01-01",
                "2023-05-17 24:00:00",
                "2023-05-17\n",
                "\t2023-05-17",
            ],
        ),
        (
            "decimal(8,2)",
            {
                "+42": 42,
                "-0.005": Decimal("-0.01"),
                "0" * 50 + "1.004" + "9" * 60: Decimal("1.00"),
            },
            ["999999.995", "9" * 60, "1e2", "1.", ".5", "- 1", "1,5", "NaN", "４２"],
        ),
        ("bigint", {"-7": -7, " 007": 7}, ["1.0", "9" * 20]),
        ("boolean", {"TRUE": True, "false": False}, ["y", "1"]),
        (
            "timestamp_ntz",
            {"2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)},
            ["2024-03-10 02:30", "2024-03-10 02:30:00Z"],
        ),
    ],
)
def test_parse_text_is_strict(spark, data_type, readable, unreadable):
    expected = readable | dict.fromkeys([None, "", " ", *unreadable])
    rows = [(text,) for text in expected]
    actual = evaluate_expression(
        spark, parse_text(col("text"), data_type), "text string", rows
    )
    assert dict(zip(expected, actual)) == expected


def test_hazard_score_and_risk_level_boundaries(spark):
    expected = {
        ("low_value", -1, "active"): ("0.800", "High"),
        ("low_value", 59, "active"): ("0.800", "High"),
        ("low_value", 60, "active"): ("0.200", "Low"),
        ("low_value", 179, "inactive"): ("0.600", "Medium"),
        ("low_value", 180, "banned"): ("0.400", "Low"),
        ("low_value", 1000, "Closed"): ("0.400", "Low"),
        ("low_value", 1001, "active"): ("0.520", "Medium"),
        ("high_value", 100, "suspended"): ("0.125", "Low"),
        ("mid_value", 500, "closed"): ("0.950", "High"),
        ("High_Value", 500, "closed"): (None, None),
        ("low_value", None, "closed"): (None, None),
    }
    score = hazard_score(col("segment"), col("tenure"), col("status"))
    score_and_level = struct(score.cast("string"), risk_level(score))
    actual = evaluate_expression(
        spark,
        score_and_level,
        "segment string, tenure bigint, status string",
        list(expected),
    )
    assert list(map(tuple, actual)) == list(expected.values())


def test_at_risk_and_churned_flags_at_inactivity_thresholds(spark):
    flags = array(at_risk_flag(col("days")), churned(col("days")))
    actual = evaluate_expression(
        spark, flags, "days bigint", [(None,), (60,), (61,), (89,), (90,)]
    )
    assert actual == [[0, 0], [0, 0], [1, 0], [1, 0], [1, 1]]


def test_date_functions_ignore_session_time_zone(spark):
    # The first timestamp falls in the session time zone's DST gap, and the second is in June in UTC.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 5, 31, 23, 59, 59, 999_999),
    ]
    date_parts = struct(
        ntz_to_epoch_micros("moment"), day_of("moment"), year_month(month_of("moment"))
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        actual = evaluate_expression(
            spark, date_parts, "moment timestamp_ntz", [(ts,) for ts in timestamps]
        )
    assert list(map(tuple, actual)) == [
        ((ts - datetime(1970, 1, 1)) // datetime.resolution, ts.date(), f"{ts:%Y-%m}")
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("day", "months", "shifted"),
    [
        ("2024-07-31", -3, "2024-04-30"),
        ("2024-04-30", 3, "2024-07-31"),
        ("2023-02-28", 12, "2024-02-29"),
        ("2024-03-30", -1, "2024-02-29"),
        ("2024-01-15", -1, "2023-12-15"),
    ],
)
def test_shift_months(day, months, shifted):
    assert shift_months(date.fromisoformat(day), months).isoformat() == shifted
