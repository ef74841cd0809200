"""Tests for parsing manually entered timestamps and numbers."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import parse_ts, to_tuples
from wardlake.functions.ages import age_band
from wardlake.functions.text import parse_integer
from wardlake.functions.times import epoch_seconds, parse_time

VALID_TIMESTAMPS = {
    "2024-03-05": "2024-03-05 00:00",
    " 2024-03-05T4:07  ": "2024-03-05 04:07",
    "2024-03-05 14:07:09.123456": "2024-03-05 14:07:09.123456",
    "2024-03-05 2:07:09.5 pM": "2024-03-05 14:07:09.5",
    "2024-12-12T12:12:12 AM": "2024-12-12 00:12:12",
    "12/12/2012 12:12 PM": "2012-12-12 12:12",
    "06/07/2021 08:00": "2021-06-07 08:00",
    "12/1/2024": "2024-12-01 00:00",
    "13/1/2024": "2024-01-13 00:00",
    "2/29/2024 11:59:59 pm": "2024-02-29 23:59:59",
    "3/10/2024 2:30": "2024-03-10 02:30",
    "1582-10-10": "1582-10-10 00:00",
    "45356": "2024-03-05 00:00",
    "45356.588298611": "2024-03-05 14:07:09",
    "45356.999999": "2024-03-06 00:00",
    "00001." + "0" * 40 + "1": "1899-12-31 00:00",
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "  ",
        "pendiente",
        "14:07",
        "\t2024-03-05",
        "2024-03-05\n",
        "２０２４-03-05",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        "2024-3-5",
        "0000-01-01",
        "13/13/2024",
        "0/5/2024",
        "3/5/24",
    ),
    *("2024-03-05 24:00", "2024-03-05 14:60", "2024-03-05 14:07:60", "2024-03-05 14"),
    *("2024-03-05T", "2024-03-05  14:07", "3/5/2024T14:07", "2024-03-05 14:07:09Z"),
    *("2024-03-05 14:07.5", "2024-03-05 14:07:09.", "2024-03-05 14:07:09.1234567"),
    *("3/5/2024 0:07 AM", "3/5/2024 13:07 PM", "3/5/2024 2:07PM", "3/5/2024 PM"),
    *("4535", "453560", "45356.", "45356,5", "-45356", "4.5e4"),
]


def evaluate(spark, values, column_fn, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return dict(
        to_tuples(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_parse_time_accepts_valid_timestamps(spark):
    expected = {text: parse_ts(ts) for text, ts in VALID_TIMESTAMPS.items()}
    assert evaluate(spark, VALID_TIMESTAMPS, parse_time) == expected


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    assert evaluate(spark, INVALID_TIMESTAMPS, parse_time) == dict.fromkeys(
        INVALID_TIMESTAMPS
    )


def test_formatted_timestamps_round_trip(spark):
    date_formats = ["%Y-%m-%d ", "%Y-%m-%dT", "%m/%d/%Y "]
    time_formats = ["%H:%M:%S", "%I:%M:%S %p"]
    formats = [
        date_fmt + time_fmt for date_fmt in date_formats for time_fmt in time_formats
    ]
    rng = random.Random(1)
    timestamps = [
        parse_ts("1999-01-01") + timedelta(seconds=rng.randrange(10**9))
        for _ in range(500)
    ]
    expected = {ts.strftime(fmt): ts for ts in timestamps for fmt in formats}
    expected |= {
        f"{(ts - parse_ts('1899-12-30')) / timedelta(days=1):.9f}": ts
        for ts in timestamps
    }
    assert evaluate(spark, expected, parse_time) == expected


def test_parse_integer_truncates_decimals_and_nulls_invalid_input(spark):
    valid = {
        "7.9": 7,
        " 060 ": 60,
        "-0.4": 0,
        "+18": 18,
        "-2147483648.9": -(2**31),
        "0" * 50: 0,
    }
    invalid = [
        None,
        "",
        "7.",
        ".5",
        "7,5",
        "1e2",
        "- 1",
        "2147483648",
        "٧",
        "7\n",
        "\t7",
    ]
    actual = evaluate(spark, [*valid, *invalid], lambda col: parse_integer(col, "int"))
    assert actual == valid | dict.fromkeys(invalid)


def test_age_band_boundaries(spark):
    expected = {
        17: "Pediátrico",
        18: "Mediana edad",
        60: "Mediana edad",
        61: "Geriátrico",
    }
    assert evaluate(spark, [*expected, None], age_band, "int") == expected | {
        None: "Geriátrico"
    }


def test_epoch_seconds_are_floored_and_ignore_time_zone(spark):
    expected = {
        "1969-12-31 23:59:59.5": -1,
        "1970-01-01 0:0:1.9": 1,
        "2024-03-10 2:30": 1710037800,
    }
    assert (
        evaluate(spark, expected, lambda col: epoch_seconds(col.cast("timestamp_ntz")))
        == expected
    )
