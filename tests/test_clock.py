"""Tests that timestamp arithmetic matches Python's regardless of the Spark session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from tapeyard.functions.clock import (
    HOUR,
    MINUTE,
    convert_zone,
    floor_to_interval,
    parse_wall_clock,
    add_micros,
    to_micros,
)
from tests.support import ZONE, parse_time, create_df, values

# Timestamps before the epoch, in and around New York's DST gap and overlap, and in the far future.
TIMES = [
    parse_time(clock)
    for clock in [
        "1969-12-31 23:59:59.999999",
        "2024-03-10 01:30",
        "2024-03-10 02:30:00.000001",
    ]
    + [
        "2024-11-03 01:30",
        "2024-11-03 13:30",
        "2024-11-03 14:30",
        "2999-07-01 12:00:59",
    ]
]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Australia/Lord_Howe"]
)
def test_arithmetic_and_time_zone_conversion_match_python(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    zone_pairs = [(ZONE, "America/New_York"), ("America/New_York", "UTC")]
    columns = [
        to_micros("t"),
        add_micros("t", HOUR),
        floor_to_interval("t", MINUTE),
        *(convert_zone("t", *pair) for pair in zone_pairs),
    ]
    assert values(
        create_df(spark, [{"t": time} for time in TIMES], "t timestamp_ntz"), *columns
    ) == [
        (
            (time - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            time + timedelta(hours=1),
            time.replace(second=0, microsecond=0),
            *(
                time.replace(tzinfo=ZoneInfo(from_zone))
                .astimezone(ZoneInfo(to_zone))
                .replace(tzinfo=None)
                for from_zone, to_zone in zone_pairs
            ),
        )
        for time in TIMES
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02 09:30:00", "09:30"),
        ("2024-01-02T01:30:00.5Z", "09:30:00.500000"),
        ("2024-01-02T01:00:00-00:30", "09:30"),
        ("2024-01-02 07:00:00.000001+05:30", "09:30:00.000001"),
        ("2024-03-10T02:30:00", "2024-03-10 02:30"),
        ("0000-01-02 09:30:00", None),
        ("2023-02-29 09:30:00", None),
        ("2024-01-02 24:00:00", None),
        ("2024-01-02 09:30:60", None),
        ("2024-01-02 09:30", None),
        ("2024-01-02 09:30:00.1234567", None),
        ("2024-01-02 09:30:00+08:60", None),
        ("2024-01-02 09:30:00+24:00", None),
        ("2024-01-02 09:30:00\n", None),
    ],
)
def test_parses_iso_timestamps(spark, text, expected):
    assert values(spark.range(1), parse_wall_clock(lit(text), ZONE)) == [
        (expected and parse_time(expected),)
    ]
