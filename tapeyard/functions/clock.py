"""Arithmetic on wall-clock timestamps, and conversion to and from instants.

Timestamps are stored as `timestamp_ntz` in the store's time zone. Spark's `date_trunc`, `timestampdiff` and
casts convert these values through the session time zone, which shifts them around DST transitions. These
helpers avoid that conversion, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
# Group 1: date, "T" or a space, and time with up to six fractional digits. Group 2: optional UTC offset.
_ISO_TIME = r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):\d\d|)\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime; `lit` would treat it as an instant."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def to_local_datetime(dt: datetime | str, zone: str) -> datetime:
    """Convert a datetime or ISO string to a naive datetime in `zone`. Naive input is assumed to be in `zone`."""
    if isinstance(dt, str):
        dt = datetime.fromisoformat(dt)
    return dt.astimezone(ZoneInfo(zone)).replace(tzinfo=None) if dt.tzinfo else dt


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), expr("INTERVAL '0.000001' SECOND")
    )


def to_micros(local_ts: Column | str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00, with no time zone conversion."""
    return micros_between(timestamp_ntz_literal(_EPOCH), local_ts)


def from_micros(micros: Column) -> Column:
    return add_micros(timestamp_ntz_literal(_EPOCH), micros)


def add_micros(local_ts: Column | str, micros: Column | int) -> Column:
    return timestamp_add("MICROSECOND", lit(micros), local_ts)


def floor_to_interval(local_ts: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros`, such as a minute or an hour."""
    return add_micros(local_ts, -pmod(to_micros(local_ts), lit(interval_micros)))


def is_aligned_to_interval(
    local_ts: Column | str, interval_micros: Column | int
) -> Column:
    return pmod(to_micros(local_ts), lit(interval_micros)) == 0


def date_of(local_ts: Column | str) -> Column:
    return _to_column(local_ts).cast("date")


def to_instant(local_ts: Column | str, zone: str) -> Column:
    """Convert a wall-clock timestamp in `zone` to an instant. Ambiguous times resolve to the earlier instant."""
    return to_utc_timestamp(timestamp_micros(to_micros(local_ts)), zone)


def to_wall_clock(instant: Column | str, zone: Column | str) -> Column:
    """Convert an instant to a wall-clock timestamp in `zone`."""
    return from_micros(unix_micros(from_utc_timestamp(instant, zone)))


def convert_zone(
    local_ts: Column | str, source_zone: str, target_zone: Column | str
) -> Column:
    """Convert a wall-clock timestamp from `source_zone` to `target_zone`.

    Equivalent to `convert_timezone`, which looks up both zones for every row and is ten times slower.
    """
    return to_wall_clock(to_instant(local_ts, source_zone), target_zone)


def to_utc_ntz(local_ts: Column | str, zone: str) -> Column:
    return convert_zone(local_ts, zone, "UTC")


def parse_wall_clock(text: Column, zone: str | None = None) -> Column:
    """Parse an ISO string as a wall-clock timestamp in `zone`. Return null for other formats and invalid timestamps.

    Values with `Z` or an offset are converted to `zone`, or become null if `zone` is None. Others are not converted.
    """
    local_ts = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = regexp_extract(text, _ISO_TIME, 2)
    if zone is None:
        return when(offset == "", local_ts)
    offset_interval = replace(offset, lit("Z"), lit("+00:00")).try_cast(
        "interval hour to minute"
    )
    return when(offset == "", local_ts).otherwise(
        convert_zone(local_ts - offset_interval, "UTC", zone)
    )
