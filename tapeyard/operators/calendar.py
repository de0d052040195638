"""Map timestamps to exchange trading sessions.

The calendar has `exchange`, `trading_day`, `open_dt` and `close_dt`. Sessions are half-open intervals
`[open_dt, close_dt)` and never overlap within an exchange. Every lookup is an equi-join on exchange and date, so
each row is compared with only the few sessions on its date rather than the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
)

from tapeyard.functions.clock import (
    DAY,
    MINUTE,
    date_of,
    from_micros,
    micros_between,
    is_aligned_to_interval,
    add_micros,
    to_micros,
)
from tapeyard.operators.keyed import lookup_join, union_all
from tapeyard.operators.overview import describe_series
from tapeyard.operators.timeline import Timeline
from tapeyard.records import INSTRUMENT_KEY

_MINUTES_PER_PAGE = 1024


def join_by_date(
    df: DataFrame, date: Column, intervals: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Join each row to its exchange's `intervals` whose range from `start` to `end` overlaps the row's `date`."""
    intervals_by_date = intervals.withColumn(
        "_date", explode(sequence(date_of(start), date_of(end)))
    )
    return lookup_join(
        df.withColumn("_date", date), intervals_by_date, ["exchange", "_date"]
    ).drop("_date")


def filter_to_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep the rows whose `datetime` falls within a session and add that session's columns."""
    joined = join_by_date(
        df, date_of("datetime"), sessions, col("open_dt"), col("close_dt")
    )
    return joined.filter("open_dt <= datetime AND datetime < close_dt")


def _ceil_epoch_minute(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to minutes since the epoch, rounding up."""
    micros = to_micros(timestamp)
    return call_function("div", micros + pmod(-micros, lit(MINUTE)), lit(MINUTE))


def _number_sessions(sessions: DataFrame) -> DataFrame:
    """Add each session's per-exchange `number`, count of whole clock `minutes` and cumulative `minutes_before`."""
    exchange_window = Window.partitionBy("exchange").orderBy("open_dt")
    minutes = _ceil_epoch_minute("close_dt") - _ceil_epoch_minute("open_dt")
    return sessions.withColumns(
        {
            "number": row_number().over(exchange_window),
            "next_open_dt": lead("open_dt").over(exchange_window),
            "first_minute": _ceil_epoch_minute("open_dt"),
            "minutes": minutes,
            "minutes_before": F.sum(minutes).over(exchange_window) - minutes,
        }
    )


def _with_latest_session(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the latest session that opened at or before `datetime`, with no lookback limit, or nulls if none did."""
    last_dates = calendar.groupBy("exchange").agg(
        date_of(F.max("close_dt")).alias("_last_date")
    )
    dates = sequence(date_of("open_dt"), date_of(coalesce("next_open_dt", "close_dt")))
    sessions_by_date = calendar.withColumn("_date", explode(dates)).withColumnRenamed(
        "exchange", "_exchange"
    )
    join_condition = expr(
        "exchange = _exchange AND least(date(datetime), _last_date) = _date"
        " AND open_dt <= datetime AND (datetime < next_open_dt OR next_open_dt IS NULL)"
    )
    return lookup_join(df, last_dates, ["exchange"], "left").join(
        sessions_by_date, join_condition, "left"
    )


def _get_series_endpoints(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each instrument's first (`is_first`) and last timestamps, with the latest session and row `count`."""
    endpoints_expr = "stack(2, true, start_dt, false, end_dt) AS (is_first, datetime)"
    return _with_latest_session(
        describe_series(df, INSTRUMENT_KEY).selectExpr(
            *INSTRUMENT_KEY, "count", endpoints_expr
        ),
        calendar,
    )


def missing_minutes(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find the ranges of trading minutes with no bar between each instrument's first and last minute bar.

    Trading minutes are indexed consecutively across the calendar, so a gap is a jump in the index between adjacent
    bars. Gaps can span nights and holidays, and the missing minutes are never enumerated.
    """
    calendar = _number_sessions(sessions)
    bars = bars.select(*INSTRUMENT_KEY, "datetime")

    def to_minute_index(timestamp: Column | str) -> Column:
        session_offset = least(
            _ceil_epoch_minute(timestamp) - col("first_minute"), "minutes"
        )
        return coalesce(col("minutes_before") + session_offset, lit(0))

    session_bars = filter_to_sessions(
        bars.filter(is_aligned_to_interval("datetime", MINUTE)), calendar
    )
    indexed_bars = session_bars.withColumn("mark", to_minute_index("datetime"))
    # The first and last bars may be unaligned or outside sessions, so add sentinel minutes just beyond them.
    sentinel_index = when(col("is_first"), to_minute_index("datetime") - 1).otherwise(
        to_minute_index(add_micros("datetime", 1))
    )
    sentinels = _get_series_endpoints(bars, calendar).withColumn("mark", sentinel_index)
    minute_indices = union_all(
        df.select(*INSTRUMENT_KEY, "mark") for df in (indexed_bars, sentinels)
    )

    gap_bounds = (
        Timeline.of(bars, INSTRUMENT_KEY, ["mark"])
        .then(minute_indices)
        .previous("mark")
        .filter("mark > previous_mark + 1")
    )
    gaps = gap_bounds.selectExpr(
        *INSTRUMENT_KEY,
        "previous_mark + 1 AS gap_start",
        "mark - 1 AS gap_end",
        "mark - previous_mark - 1 AS missing_minutes",
    )
    return _trading_minutes_to_timestamps(
        _trading_minutes_to_timestamps(gaps, "gap_start", calendar), "gap_end", calendar
    )


def _trading_minutes_to_timestamps(
    df: DataFrame, column: str, calendar: DataFrame
) -> DataFrame:
    """Convert a column of trading minute indices back to timestamps."""
    pages_expr = f"sequence(minutes_before DIV {_MINUTES_PER_PAGE}, (minutes_before + minutes) DIV {_MINUTES_PER_PAGE})"
    sessions_by_page = calendar.selectExpr(
        "exchange",
        "first_minute",
        "minutes",
        "minutes_before",
        f"explode({pages_expr}) AS page",
    )
    joined = lookup_join(
        df.withColumn("page", expr(f"{column} DIV {_MINUTES_PER_PAGE}")),
        sessions_by_page,
        ["exchange", "page"],
    )
    session_offset = col(column) - col("minutes_before")
    matched = joined.filter((session_offset >= 0) & (session_offset < col("minutes")))
    return matched.withColumn(
        column, from_micros((col("first_minute") + session_offset) * MINUTE)
    ).select(df.columns)


def compute_session_coverage(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute per-instrument off-session ticks, recorded and missed sessions, and the longest in-session tick gap."""
    ticks = ticks.select(*INSTRUMENT_KEY, "datetime")
    tick_gap = when(
        col("previous_datetime") >= col("open_dt"),
        micros_between("previous_datetime", "datetime"),
    )
    session_stats = (
        filter_to_sessions(
            Timeline.of(ticks, INSTRUMENT_KEY).previous("datetime"), sessions
        )
        .groupBy(INSTRUMENT_KEY)
        .agg(
            count("*").alias("session_ticks"),
            count_distinct("open_dt").alias("sessions_recorded"),
            F.max(tick_gap).alias("longest_silence_us"),
        )
    )
    # Sessions overlapping a series = sessions opened by its last tick - sessions closed by its first tick.
    signed_count_expr = "IF(is_first, IF(datetime < close_dt, 1, 0) - number, number)"
    endpoints = _get_series_endpoints(ticks, _number_sessions(sessions))
    totals = endpoints.groupBy(INSTRUMENT_KEY).agg(
        F.max("count").alias("tick_count"), expr(f"sum({signed_count_expr}) AS spanned")
    )
    return (
        totals.join(session_stats, INSTRUMENT_KEY, "left")
        .fillna(0, ["session_ticks", "sessions_recorded", "spanned"])
        .selectExpr(
            *INSTRUMENT_KEY,
            "tick_count",
            "tick_count - session_ticks AS off_session_ticks",
            "sessions_recorded",
            "spanned - sessions_recorded AS sessions_missed",
            "longest_silence_us",
        )
    )


def get_close_snapshots(
    ticks: DataFrame, sessions: DataFrame, columns: list[str], max_age: int = DAY
) -> DataFrame:
    """Return `columns` from each instrument's latest tick at most `max_age` before each session close.

    Only the last tick between two consecutive closes can match any close, so the ticks are reduced to those first.
    """
    lookback_start = add_micros("close_dt", -max_age)
    previous_close = lag("close_dt").over(
        Window.partitionBy("exchange").orderBy("close_dt")
    )

    def get_latest_per_close(df: DataFrame, window_start: Column) -> DataFrame:
        closes = sessions.select("exchange", window_start.alias("from_dt"), "close_dt")
        joined = join_by_date(
            df, date_of("tick_dt"), closes, col("from_dt"), col("close_dt")
        )
        ticks_by_close = joined.filter("tick_dt BETWEEN from_dt AND close_dt").groupBy(
            *INSTRUMENT_KEY, "close_dt"
        )
        return ticks_by_close.agg(
            *(max_by(name, "tick_dt").alias(name) for name in ["tick_dt", *columns])
        )

    quotes = ticks.select(*INSTRUMENT_KEY, col("datetime").alias("tick_dt"), *columns)
    candidates = get_latest_per_close(
        quotes, greatest(lookback_start, add_micros(previous_close, 1))
    ).drop("close_dt")
    age = micros_between("tick_dt", "close_dt").alias("age_us")
    return get_latest_per_close(candidates, lookback_start).select(
        *INSTRUMENT_KEY, "close_dt", "tick_dt", age, *columns
    )
