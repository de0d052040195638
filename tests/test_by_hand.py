"""Tests of audit and analytics jobs against hand-computed results, with a row on each side of every boundary."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tapeyard import BARS, TICKS
from tapeyard.plans import discover_jobs
from tests.snapshots import write_snapshot
from tests.support import parse_time, record, sent, values

JOBS = discover_jobs()
MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def result(spark, tmp_path):
    """Provide a job runner that returns the given columns, with doubles rounded and times in `parse_time` format."""

    def normalize(value):
        if isinstance(value, date):
            return (
                str(value)
                .removeprefix("2024-01-02 ")
                .removesuffix(" 00:00:00")
                .removesuffix(":00")
            )
        return round(value, 6) if isinstance(value, float) else value

    def run_job(job: str, columns: str, **tables: list[dict]) -> list[tuple]:
        folder = write_snapshot(
            tmp_path, exchanges=[{"exchange": "XA", "time_zone": "UTC"}], **tables
        )
        return [
            tuple(map(normalize, row))
            for row in values(JOBS[job](spark, folder), *columns.split())
        ]

    return run_job


def tick(clock: str, price: float = 1.0, **overrides) -> dict:
    return record(TICKS, clock, last_price=price, **overrides)


def make_daily_bar(day: int, close: float, **overrides) -> dict:
    return record(
        BARS, f"2024-03-{day:02d}", interval="d", close_price=close, **overrides
    )


def session(open_time: str, close_time: str) -> dict:
    return {
        "exchange": "XA",
        "trading_day": parse_time(open_time).date(),
        "open_dt": parse_time(open_time),
        "close_dt": parse_time(close_time),
    }


SESSIONS = [
    session("09:30", "09:33"),
    session("10:00", "10:03"),
    session("11:00", "11:03"),
]


@pytest.mark.parametrize(
    "kind, job", [(TICKS, "overview_call_by_call"), (BARS, "bar_overview_call_by_call")]
)
def test_each_batch_updates_overview_for_series_of_first_row(result, kind, job):
    def make_batch(
        batch_id: int, is_stream: bool, *rows: tuple[str, str]
    ) -> list[dict]:
        return [
            sent(
                kind,
                10 * batch_id + index,
                clock,
                symbol=symbol,
                batch_id=batch_id,
                is_stream=is_stream,
            )
            for index, (symbol, clock) in enumerate(rows)
        ]

    feed = [
        *make_batch(
            1, False, ("seeded", "09:35"), ("recounted", "09:31"), ("unlisted", "09:30")
        )
        * 2,
        *make_batch(
            2,
            False,
            ("recounted", "09:32"),
            ("recounted", "09:50"),
            ("recounted", "09:31"),
        ),
        *make_batch(3, True, ("seeded", "09:00"), ("recounted", "09:01")),
    ]
    stored_row = record(kind, "09:40", symbol="recounted")
    overview_row = stored_row | {
        "count": 99,
        "start_dt": parse_time("09:40"),
        "end_dt": parse_time("09:40"),
    }
    tables = {
        f"{kind.name}_feed": feed,
        f"{kind.name}_data": [stored_row],
        f"{kind.name}_overview": [overview_row],
    }
    assert result(job, "symbol count start_dt end_dt", **tables) == [
        ("recounted", 4, "09:32", "09:40"),
        ("seeded", 5, "09:35", "09:01"),
    ]


def test_gaps_span_session_breaks_and_ignore_bars_unaligned_or_at_close(result):
    bars = [
        record(BARS, clock)
        for clock in [
            "09:30:01",
            "09:31",
            "09:33",
            "10:01",
            "10:02",
            "11:00",
            "11:01:30",
        ]
    ]
    gaps = result(
        "minute_bar_gaps",
        "gap_start gap_end missing_minutes",
        bar_data=bars,
        trading_sessions=SESSIONS,
    )
    assert gaps == [("09:32", "10:00", 2), ("11:01", "11:01", 1)]


def test_session_includes_open_and_excludes_close(result):
    ticks = [
        tick(clock, symbol="a") for clock in ["09:30", "09:32:59", "09:33", "11:03"]
    ]
    ticks += [tick(clock, symbol="b") for clock in ["09:59", "10:59"]]
    columns = "symbol tick_count off_session_ticks sessions_recorded sessions_missed longest_silence_us"
    coverage = result(
        "session_tick_coverage", columns, tick_data=ticks, trading_sessions=SESSIONS
    )
    assert coverage == [
        ("a", 4, 2, 1, 2, 179 * MICROS_PER_SECOND),
        ("b", 2, 2, 0, 1, None),
    ]


def test_futures_roll_to_dominant_contract_and_back_adjust_closes(result):
    contracts = {
        "qb2403": [(1, 10, 5), (2, 11, 4)],
        "qb2406": [(1, 20, 5), (2, 30, 6), (3, 31, 1e15)],
        "qb2409": [(3, 50, 0)],
        "qb24120": [(1, 99, 99)],
    }
    bars = [
        make_daily_bar(*bar, symbol=symbol, open_interest=open_interest)
        for symbol in contracts
        for *bar, open_interest in contracts[symbol]
    ]
    assert result(
        "continuous_futures", "trading_day symbol is_roll adjusted_close", bar_data=bars
    ) == [
        ("2024-03-01", "qb2403", False, 20),
        ("2024-03-02", "qb2406", True, 30),
        ("2024-03-03", "qb2409", True, 50),
    ]


def test_drawdown_uses_earliest_peak_and_trough(result):
    bars = [
        make_daily_bar(day, close) for day, close in enumerate([4, 4, 2, 0, 4, 2], 1)
    ]
    bars += [
        make_daily_bar(1, 1, symbol="rising"),
        make_daily_bar(2, 3, symbol="rising"),
    ]
    columns = "bar_count growth volatility max_drawdown peak_dt trough_dt"
    assert result("series_risk_summary", columns, bar_data=bars) == [
        (2, 3, None, 0, None, None),
        (
            5,
            0.5,
            round(math.log(2) * math.sqrt(11 / 12), 6),
            0.5,
            "2024-03-01",
            "2024-03-03",
        ),
    ]


def test_close_snapshot_uses_inclusive_24_hour_lookback(result):
    ticks = [tick("09:32"), tick("09:33", 2), tick("09:33:00.000001")]
    ticks += [
        tick("2024-01-01 09:33", 3, symbol="old"),
        tick("2024-01-01 09:32:59.999999", symbol="too old"),
    ]
    snapshots = result(
        "session_close_snapshots",
        "last_price age_us",
        tick_data=ticks,
        trading_sessions=SESSIONS[:1],
    )
    assert snapshots == [(2, 0), (3, 86_400 * MICROS_PER_SECOND)]


def test_bar_close_quote_uses_five_minute_lookback_excluding_bar_end(result):
    bars = [
        record(BARS, clock) for clock in ["09:29", "09:30", "09:35", "09:35:00.000001"]
    ]
    quotes = result(
        "quotes_at_bar_close",
        "datetime tick_dt",
        bar_data=bars,
        tick_data=[tick("09:30"), tick("09:31")],
    )
    assert [quote for _, quote in quotes] == [None, "09:30", "09:31", None]


def test_classifies_trades_as_buys_or_sells_by_previous_quote(result):
    trades = [(2, 100), (4, 101), (1, 103), (2, 107), (0, 500), (2, 0)]
    ticks = [
        tick(f"09:3{n}", price, volume=cumulative_volume, ask_price_1=4)
        for n, (price, cumulative_volume) in enumerate(trades)
    ]
    columns = "tick_count traded_volume vwap buy_volume sell_volume realized_volatility"
    assert result(
        "daily_trade_statistics",
        columns,
        tick_data=[*ticks, tick("2024-01-03", volume=9)],
    ) == [
        (1, 0, None, 0, 0, 0),
        (5, 7, 2, 1, 2, round(math.log(2) * math.sqrt(6), 6)),
    ]


def test_quotes_are_weighted_by_time_to_next_tick_capped_at_one_minute(result):
    ticks = [
        tick(
            "09:30:00",
            ask_price_1=3,
            bid_price_2=0.5,
            bid_volume_2=4,
            ask_price_2=0,
            ask_volume_2=9,
        ),
        tick("09:30:30"),
        tick("09:31:00", bid_price_1=3, ask_price_1=5),
        tick("09:40:00", bid_price_1=3, ask_price_1=5),
    ]
    columns = "quote_count quoted_seconds relative_spread bid_depth ask_depth"
    assert result("daily_book_liquidity", columns, tick_data=ticks) == [
        (3, 150, 0.6, 1.8, 1)
    ]


def test_panel_forward_fills_from_holidays_and_ends_at_last_bar(result):
    bars = [
        make_daily_bar(2, 1),
        make_daily_bar(3, 2),
        make_daily_bar(5, 3),
        make_daily_bar(5, 4, datetime=parse_time("2024-03-05 12:00")),
        make_daily_bar(6, 0),
    ]
    sessions = [
        session(f"2024-03-0{day} 09:30", f"2024-03-0{day} 15:00")
        for day in (1, 2, 4, 5, 6)
    ]
    columns = "trading_day close_price is_filled"
    assert result(
        "aligned_close_panel", columns, bar_data=bars, trading_sessions=sessions
    ) == [
        ("2024-03-02", 1, False),
        ("2024-03-04", 2, True),
        ("2024-03-05", 4, False),
    ]


def test_top_movers_keeps_ten_per_side_breaks_ties_by_symbol_and_excludes_unchanged(
    result,
):
    closes = dict.fromkeys("abcdefghijk", 3) | {"z": 4, "flat": 2, "down": 1}
    bars = [
        bar
        for symbol, close in closes.items()
        for bar in (
            make_daily_bar(1, 2, symbol=symbol),
            make_daily_bar(9, close, symbol=symbol),
        )
    ]
    movers = result("daily_top_movers", "side place symbol", bar_data=bars)
    assert movers == [
        ("down", 1, "down"),
        *(("up", rank, symbol) for rank, symbol in enumerate("zabcdefghi", 1)),
    ]


def test_rolling_indicators_use_full_twenty_bar_window(result):
    bars = [
        make_daily_bar(day, 1 + 2 * (day % 2), high_price=30 - day, low_price=day)
        for day in range(1, 22)
    ]
    columns = (
        "datetime close_ratio sma_20 band_upper band_lower channel_high channel_low"
    )
    assert [
        row[1:] for row in result("rolling_bar_indicators", columns, bar_data=bars)[-3:]
    ] == [
        (3, None, None, None, None, None),
        (0.333333, 2, 4, 0, 29, 1),
        (3, 2, 4, 0, 28, 2),
    ]


def test_spike_requires_four_neighbours_and_deviation_from_lower_median_beyond_threshold(
    result,
):
    prices = {"up": [2, 2, 3.1, 2.5, 2.5], "down": [3, 3, 1.9, 3, 3]}
    prices |= {"edges": [3, 3, 2, 4.5, 3, 3], "few": [2, 2, 9, 2]}
    ticks = [
        tick(f"09:3{n}", price, symbol=symbol)
        for symbol in prices
        for n, price in enumerate(prices[symbol])
    ]
    spikes = result(
        "tick_price_spikes",
        "symbol last_price median_price neighbour_count",
        tick_data=ticks,
    )
    assert spikes == [("down", 1.9, 3, 4), ("up", 3.1, 2, 4)]


def test_bar_quality_rules_at_boundary_values(result):
    cases = [
        ({"volume": 0}, None),
        ({"volume": 1e15}, "bad_quantity"),
        ({"low_price": 0, "open_price": 5}, "bad_price"),
        ({"close_price": math.nan}, "bad_price"),
        ({"close_price": 1.01}, "bad_range"),
        ({"open_price": 0.99}, "bad_range"),
        ({"interval": "1h"}, "off_grid"),
        ({"interval": "7m", "datetime": parse_time("09:30:01")}, None),
    ]
    bars = [
        record(BARS, "09:30", symbol=str(n), **overrides)
        for n, (overrides, _) in enumerate(cases)
    ]
    expected = [(str(n), rule) for n, (_, rule) in enumerate(cases) if rule]
    assert result("bar_quality_audit", "symbol rule", bar_data=bars) == expected


def test_tick_quality_rules_at_boundary_values(result):
    cases = [
        ({"volume": 0, "bid_price_2": 0.9, "ask_price_3": 1}, None),
        ({"last_price": 9, "limit_up": 0}, None),
        ({"last_price": 0}, "no_last_price"),
        ({"ask_price_1": 1e15}, "missing_side"),
        ({"ask_price_1": 1}, "crossed"),
        ({"bid_price_2": 1}, "level_order"),
        ({"ask_price_2": 2}, "level_order"),
        ({"last_price": 1.01}, "beyond_limit"),
        ({"last_price": 0.99}, "beyond_limit"),
        ({"ask_volume_5": -1}, "bad_quantity"),
    ]
    ticks = [
        tick("09:30", symbol=str(n), ask_price_1=2) | overrides
        for n, (overrides, _) in enumerate(cases)
    ]
    expected = [(str(n), rule) for n, (_, rule) in enumerate(cases) if rule]
    assert result("tick_quality_audit", "symbol rule", tick_data=ticks) == expected


def test_save_preview_classifies_every_row_of_accepted_batches(result):
    stored_rows = [tick("09:30", math.nan), tick("09:31"), tick("09:32", bid_price_2=1)]
    feed = [
        sent(TICKS, 1, "09:30"),
        *[sent(TICKS, 2, "09:30", last_price=math.nan)] * 2,
    ]
    feed += [
        sent(TICKS, 3, "09:31", bid_price_2=1),
        sent(TICKS, 4, "09:32"),
        sent(TICKS, 5, "09:33"),
    ]
    feed += [
        sent(TICKS, 6, "09:34"),
        sent(TICKS, 7, "09:35", batch_id=6, exchange="xa"),
    ]
    columns = "sent superseded inserted unchanged changed erasing"
    assert result(
        "preview_tick_save", columns, tick_data=stored_rows, tick_feed=feed
    ) == [(5, 1, 1, 1, 2, 1)]


def test_revision_history_adds_version_only_when_row_changes(result):
    changes = {"volume": math.nan, "close_price": 2}
    feed = [
        sent(BARS, seq, "09:30", **overrides)
        for seq, overrides in enumerate([{}, changes, changes, {}], 1)
    ]
    tables = {
        "bar_data": [record(BARS, "09:30")],
        "bar_feed": [*feed, sent(BARS, 5, "09:31"), sent(BARS, 6, "09:31")],
    }
    assert result(
        "bar_revision_history", "version from_seq to_seq changed_columns", **tables
    ) == [
        (1, None, 2, ""),
        (2, 2, 4, "volume,close_price"),
        (3, 4, None, "volume,close_price"),
    ]


def test_duplicate_of_latest_timestamp_is_not_late(result):
    feed = [
        sent(TICKS, seq, clock)
        for seq, clock in enumerate(["09:30", "09:33", "09:33", "09:30", "09:32"])
    ]
    columns = "sent redelivered repeated_keys late_rows max_lateness_us"
    assert result("late_arrival_report", columns, tick_feed=feed + feed[3:4]) == [
        (5, 1, 2, 2, 180 * MICROS_PER_SECOND)
    ]


def test_well_formed_batch_requires_single_series_and_strictly_increasing_timestamps(
    result,
):
    rows = [
        (1, "a", "09:30"),
        (1, "a", "09:31"),
        (2, "a", "09:30"),
        (2, "a", "09:30"),
        (3, "a", "09:31"),
    ]
    rows += [
        (3, "a", "09:30"),
        (4, "a", "09:30"),
        (4, "b", "09:31"),
        (1, None, "09:00"),
    ]
    feed = [
        sent(BARS, seq, clock, batch_id=batch_id, symbol=symbol)
        for seq, (batch_id, symbol, clock) in enumerate(rows)
    ]
    columns = "batch_id row_count key_count first_dt min_dt well_formed"
    assert result("summarize_batches", columns, bar_feed=feed * 2) == [
        (1, 2, 2, "09:30", "09:30", True),
        (2, 2, 1, "09:30", "09:30", False),
        (3, 2, 2, "09:31", "09:30", False),
        (4, 1, 1, "09:30", "09:30", False),
        (4, 1, 1, "09:31", "09:31", False),
    ]


def test_code_check_matches_exactly_and_ignores_nulls(result):
    feed = [sent(BARS, 1, "09:30", exchange="xa")] * 2
    feed += [sent(BARS, 2, "09:30", exchange=None, interval="", symbol=None)]
    columns = "table_name column_name code row_count symbol_count"
    assert result(
        "check_codes", columns, bar_feed=feed, tick_data=[tick("09:30", exchange="XA ")]
    ) == [
        ("bar_feed", "exchange", "xa", 2, 1),
        ("bar_feed", "interval", "", 1, 0),
        ("tick_data", "exchange", "XA ", 1, 1),
    ]


@pytest.mark.parametrize("kind", [BARS, TICKS], ids=["bars", "ticks"])
def test_required_check_flags_only_nulls_and_empty_symbols(result, kind):
    feed = [sent(kind, 1, "09:30", symbol="", volume=None)] * 2 + [
        sent(kind, 2, "09:30", symbol=" ", volume=math.nan)
    ]
    missing = result(
        f"check_required_{kind.name}s",
        "seq column_name problem",
        **{f"{kind.name}_feed": feed},
    )
    assert missing == [(1, "symbol", "empty"), (1, "volume", "null")]


def test_purges_only_unrequested_series_idle_over_thirty_days(result):
    latest_time = datetime(2024, 3, 31)
    ages = {
        "new": timedelta(),
        "edge": timedelta(30),
        "idle": timedelta(30, microseconds=1),
        "asked": timedelta(60),
    }
    bars = [
        record(BARS, str(latest_time - age), symbol=symbol)
        for symbol, age in ages.items()
    ]
    requests = [
        bars[3] | {"kind": "bar", "request_id": 1},
        bars[2] | {"kind": "tick", "request_id": 2},
    ]
    columns = "symbol request_count purged rows_after"
    assert result(
        "purge_idle_series", columns, bar_data=bars, load_requests=requests
    ) == [
        ("asked", 1, False, 1),
        ("edge", 0, False, 1),
        ("idle", 0, True, 0),
        ("new", 0, False, 1),
    ]
