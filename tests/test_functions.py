"""Test column expressions against expected values from plain Python."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from platewise.functions import clock, feed_text, id_lists
from platewise.functions.numbers import rounded_ratio
from tests.builders import collect_rows

# The malformed strings in this module are synthetic test data.


@pytest.fixture
def apply(spark):
    def evaluate(function, texts):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(texts), pa.string())})
        )
        return dict(collect_rows(df.select("text", function(col("text")))))

    return evaluate


def test_id_parsing_accepts_tokens_of_up_to_eighteen_ascii_digits(apply):
    expected = {
        "4, 11": [4, 11],
        " 007 ,7,,3,": [7, 7, 3],
        "1 2, -3, +4, 5.0, x6, ٧, 8\n": [],
        f"{'9' * 18}, {'9' * 19}": [10**18 - 1],
        "": [],
        None: [],
    }
    assert apply(id_lists.parse_ids, expected) == expected
    assert apply(id_lists.count_ids, expected) == {
        text: len(ids) for text, ids in expected.items()
    }


def test_long_id_lists_do_not_cause_regex_stack_overflow(apply):
    text = ", ".join(["12"] * 100_000)
    assert apply(id_lists.is_tidy_list, [text, text + ","]) == {
        text: True,
        text + ",": False,
    }
    assert apply(feed_text.feed_id_list, [text]) == {text: text}


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            feed_text.feed_text,
            {" Rain ": "Rain", "nullify": "nullify", "\t": "\t"},
            [None, "", "  ", " nUll", "NaN"],
        ),
        (
            feed_text.feed_time,
            {
                "2021-03-14T02:30:00 ": datetime(2021, 3, 14, 2, 30),
                "2020-02-29 00:00:00": datetime(2020, 2, 29),
            },
            [
                "2021-02-29 00:00:00",
                "2021-01-01 24:00:00",
                "0000-01-01 00:00:00",
                "2021-01-01",
                "2021-01-01 1:00:00",
            ],
        ),
        (
            feed_text.feed_kilometres,
            {"6.4km": Decimal("6.4"), " 7  KM ": 7},
            ["7,5 km", "1.25", "1e3", "3 miles", "km"],
        ),
        (
            feed_text.feed_minutes,
            {"16 minutes": 16, "41MIN": 41, "024": 24},
            ["0:35", "2.5", "123456", "5 m"],
        ),
        (
            feed_text.feed_id_list,
            {" 04 ,4,0": "4, 4, 0"},
            ["4,", "4 5", "4, x", "null"],
        ),
    ],
)
def test_feed_parsers_parse_valid_input_and_return_null_otherwise(
    apply, reader, readable, unreadable
):
    assert apply(reader, [*readable, *unreadable]) == readable | dict.fromkeys(
        unreadable
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    timestamps = spark.sql(
        "SELECT TIMESTAMP_NTZ'2021-03-14 02:30:50.9' AS a, TIMESTAMP_NTZ'2021-03-14 03:10:10.1' AS b"
    )
    results = timestamps.select(
        clock.minutes_between("a", "b"),
        clock.seconds_between("b", "a"),
        clock.hour_start("a"),
        clock.add_minutes(col("b"), -60),
    )
    assert collect_rows(results) == [
        (40, -2360, datetime(2021, 3, 14, 2), datetime(2021, 3, 14, 2, 10, 10, 100_000))
    ]


def test_period_start_handles_dates_before_and_after_anchor(spark):
    days = spark.range(1).select(
        clock.date_spine(lit(date(2020, 12, 31)), lit(date(2021, 1, 8))).alias("day")
    )
    starts = [
        start
        for (start,) in collect_rows(
            days.select(clock.period_start("day", date(2021, 1, 1)))
        )
    ]
    assert starts == [date(2020, 12, 25), *[date(2021, 1, 1)] * 7, date(2021, 1, 8)]


def test_date_spine_is_empty_when_end_precedes_start(spark):
    assert (
        spark.range(1)
        .select(clock.date_spine(lit(date(2021, 1, 2)), lit(date(2021, 1, 1))))
        .isEmpty()
    )


@pytest.mark.parametrize("places", [0, 2])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    numerators = [*range(-250, 251), 10**17 + 1, 4_999_999_999_999]
    denominators = [-200, -8, -1, 0, 2, 3, 40, 200, 10**15]
    cases = [
        {"n": num, "d": denom}
        for num in numerators
        for denom in denominators
        if num < 10**16 or denom > 99
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(cases))
    for num, denom, result in collect_rows(
        df.select("n", "d", rounded_ratio(col("n"), col("d"), places))
    ):
        if denom == 0:
            assert result is None
        else:
            scaled_magnitude = math.floor(
                abs(Fraction(num, denom)) * 10**places + Fraction(1, 2)
            )
            assert result == math.copysign(scaled_magnitude, num * denom) / 10**places
