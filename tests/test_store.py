"""Tests for store save, load, delete and overview operations, using datasets small enough to verify by hand."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, to_timestamp, unix_micros

from tapeyard import BARS, TICKS, InvalidRecords, MarketStore
from tests.support import (
    ZONE,
    parse_time,
    list_data_files,
    create_df,
    parse_instant,
    record,
    sent,
    values,
)

SERIES = ("000001", "XA", "1m")
WHOLE_DAY = ("2024-01-02 00:00", "2024-01-02 23:59")


def bars(spark, *time_close_pairs: tuple[str, float], **overrides):
    """Build a bar feed DataFrame from `(time, close)` pairs, assigning `seq` in argument order."""
    rows = [
        sent(BARS, seq, ts, close_price=close, **overrides)
        for seq, (ts, close) in enumerate(time_close_pairs)
    ]
    return create_df(spark, rows, BARS.feed_schema)


def closes(store) -> list[float]:
    return [row.close_price for row in store.bars.load(SERIES, *WHOLE_DAY).collect()]


def listed(history) -> list[tuple]:
    rows = values(history.overview(), "count", "start_dt", "end_dt")
    return [(count, f"{start:%H:%M}", f"{end:%H:%M}") for count, start, end in rows]


@pytest.fixture
def filled(spark, store):
    assert (
        store.bars.save(bars(spark, ("09:30", 10.0), ("09:31", 11.0), ("09:32", 12.0)))
        is True
    )
    return store


class TestOpening:
    def test_new_store_has_four_empty_tables_with_expected_schemas(self, store):
        schemas = [
            BARS.schema,
            TICKS.schema,
            BARS.overview_schema,
            TICKS.overview_schema,
        ]
        for table, schema in zip(store.tables().values(), schemas, strict=True):
            assert table.schema.simpleString() == schema.simpleString()
            assert table.isEmpty()

    def test_reopening_and_reading_do_not_write_files(self, filled):
        paths_before = sorted(Path(filled.root.path).rglob("*"))
        reopened = filled.reopened()
        assert (reopened.zone, reopened.buckets) == (ZONE, 3)
        assert closes(reopened) == [10, 11, 12]
        assert listed(reopened.bars) == [(3, "09:30", "09:32")]
        assert sorted(Path(filled.root.path).rglob("*")) == paths_before

    def test_read_only_mode_allows_concurrent_reads_and_rejects_writes(
        self, spark, filled
    ):
        with ThreadPoolExecutor(3) as pool:
            readers = list(
                pool.map(
                    lambda _: MarketStore(
                        spark.newSession(), filled.root.path, read_only=True
                    ),
                    "abc",
                )
            )
            assert list(pool.map(closes, readers)) == [[10, 11, 12]] * 3
        with pytest.raises(PermissionError):
            readers[0].bars.delete(SERIES)
        with pytest.raises(FileNotFoundError):
            MarketStore(spark, f"{filled.root.path}-missing", read_only=True)

    @pytest.mark.parametrize(
        "setting", [{"zone": "UTC"}, {"buckets": 4}, {"period": "hour"}]
    )
    def test_settings_are_immutable(self, spark, store, setting):
        with pytest.raises(ValueError, match="the store at"):
            MarketStore(spark, store.root.path, **setting)

    @pytest.mark.parametrize(
        "setting", [{"zone": "Nowhere/Else"}, {"buckets": 0}, {"period": "week"}]
    )
    def test_invalid_settings_do_not_create_store(self, spark, tmp_path, setting):
        with pytest.raises(ValueError):
            MarketStore(spark, tmp_path / "new", **setting)
        assert not (tmp_path / "new").exists()


class TestSaving:
    def test_upserts_overlapping_batch(self, spark, filled):
        filled.bars.save(bars(spark, ("09:29", 9.0), ("09:31", 99.0)))
        assert closes(filled) == [9, 10, 99, 12]
        assert listed(filled.bars) == [(4, "09:29", "09:32")]

    def test_replayed_streaming_append_is_double_counted_in_overview(
        self, spark, filled
    ):
        batch_df = bars(spark, ("09:33", 13.0), ("09:34", 14.0))
        filled.bars.save(batch_df, stream=True)
        assert listed(filled.bars) == [(5, "09:30", "09:34")]
        filled.bars.save(batch_df, stream=True)
        assert listed(filled.bars) == [(7, "09:30", "09:34")]
        assert filled.bars.count(SERIES) == 5

    def test_late_append_leaves_incorrect_overview_bounds_until_rebuild(
        self, spark, filled
    ):
        filled.bars.save(bars(spark, ("09:00", 1.0)), stream=True)
        assert listed(filled.bars) == [(4, "09:30", "09:00")]
        filled.bars.save(bars(spark, ("09:31", 1.0)))
        assert listed(filled.bars) == [(4, "09:30", "09:31")]
        filled.bars.rebuild_overview()
        assert listed(filled.bars) == [(4, "09:00", "09:32")]

    @pytest.mark.parametrize(
        "positional, overview",
        [(False, (3, "09:30", "09:32")), (True, (4, "09:32", "09:31"))],
    )
    def test_deduplicates_unsorted_batch(self, spark, store, positional, overview):
        batch_df = bars(
            spark, ("09:32", 3.0), ("09:30", 1.0), ("09:30", 7.0), ("09:31", 2.0)
        )
        store.bars.save(batch_df, positional=positional)
        assert closes(store) == [7, 2, 3]
        assert listed(store.bars) == [overview]

    def test_multi_series_batch_preserves_exact_symbols(self, spark, store):
        symbols = sorted(
            [
                "000001",
                "1",
                "BTC/USDT",
                "O'X",
                "qb2412",
                "QB2412",
                " a ",
                "a=%2F*",
                "豆粕",
                "x" * 400,
            ]
        )
        store.bars.save(
            create_df(
                spark,
                [record(BARS, "09:30", symbol=symbol) for symbol in symbols],
                BARS.schema,
            )
        )
        assert values(store.bars.overview(), "symbol", "count") == [
            (symbol, 1) for symbol in symbols
        ]
        assert values(store.bars.load(("O'X", "XA", "1m"), *WHOLE_DAY), "symbol") == [
            ("O'X",)
        ]
        assert values(store.bars.overview(("QB2412", "XA", "1m")), "symbol") == [
            ("QB2412",)
        ]

    def test_accepts_exact_duplicates_but_rejects_conflicts_without_seq(
        self, spark, store
    ):
        store.bars.save(
            bars(spark, ("09:30", math.nan), ("09:30", math.nan)).drop("seq")
        )
        with pytest.raises(InvalidRecords, match="rows of one key differ"):
            store.bars.save(bars(spark, ("09:31", 1.0), ("09:31", 2.0)).drop("seq"))
        assert store.bars.count() == 1

    @pytest.mark.parametrize(
        "fault, reason",
        [
            ({"close_price": None}, "null close_price"),
            ({"datetime": None}, "null datetime"),
            ({"symbol": ""}, "empty symbol"),
            ({"exchange": "xa"}, "unknown exchange"),
            ({"interval": "1M"}, "unknown interval"),
        ],
    )
    def test_rejects_batch_with_invalid_row_before_writing(
        self, spark, store, fault, reason
    ):
        batch_df = create_df(
            spark, [record(BARS, "09:30"), record(BARS, "09:31", **fault)], BARS.schema
        )
        with pytest.raises(InvalidRecords, match=reason):
            store.bars.save(batch_df, exchanges=["XA"])
        assert not list_data_files(store.root)

    def test_empty_batch_is_noop(self, spark, filled):
        files_before = list_data_files(filled.root)
        assert filled.bars.save(bars(spark)) is True
        assert list_data_files(filled.root) == files_before

    def test_missing_columns_get_defaults_but_key_columns_are_required(
        self, spark, store
    ):
        batch_df = spark.sql(
            "SELECT 'A' symbol, 'XA' exchange, '2024-01-02T01:30:00Z' datetime, 5 last_price"
        )
        store.ticks.save(batch_df)
        columns = [
            "datetime",
            "last_price",
            "name",
            "volume",
            "bid_price_1",
            "bid_price_2",
            "localtime",
        ]
        assert values(store.ticks.read(), *columns) == [
            (parse_time("09:30"), 5.0, "", 0.0, 0.0, None, None)
        ]
        with pytest.raises(InvalidRecords, match="exchange"):
            store.ticks.save(batch_df.drop("exchange"))

    def test_tick_round_trips_and_upsert_replaces_entire_row(self, spark, store):
        numeric_columns = [
            name for name in TICKS.values if name not in ("name", "localtime")
        ]
        full_tick = record(
            TICKS,
            "09:30:00.000001",
            name="名",
            localtime=parse_time("2024-03-10 02:30"),
        )
        full_tick |= {name: float(i) for i, name in enumerate(numeric_columns, 1)}
        for tick in (full_tick, full_tick | {"bid_price_2": None, "localtime": None}):
            store.ticks.save(create_df(spark, [tick], TICKS.schema))
            (loaded_row,) = store.ticks.load(SERIES[:2], *WHOLE_DAY).collect()
            assert loaded_row.asDict() == tick | {
                "utc_time": parse_time("01:30:00.000001"),
                "gateway_name": "DB",
            }

    @pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
    def test_localtime_is_independent_of_session_time_zone(
        self, spark, store, configure, session_zone
    ):
        configure({"spark.sql.session.timeZone": session_zone})
        batch_df = spark.sql(
            "SELECT 'A' symbol, 'XA' exchange, '2024-01-02T01:30:00Z' datetime, datetime `localtime`"
        )
        with pytest.raises(InvalidRecords, match="localtime"):
            store.ticks.save(batch_df.withColumn("localtime", to_timestamp("datetime")))
        store.ticks.save(batch_df)
        assert values(store.ticks.read(), "localtime") == [(parse_time("01:30"),)]

    def test_same_instant_in_different_time_zones_maps_to_same_key(self, spark, store):
        store.bars.save(
            bars(
                spark, ("09:30", 1.0), datetime=datetime(2024, 1, 2, 1, 30, tzinfo=UTC)
            )
        )
        store.bars.save(bars(spark, ("09:30", 2.0)))
        assert values(store.bars.read(), "datetime", "close_price") == [
            (parse_time("09:30"), 2.0)
        ]

    def test_saves_batch_derived_from_target_table(self, filled):
        filled.bars.save(
            filled.bars.read().withColumn(
                "datetime", expr("datetime + INTERVAL 2 MINUTES")
            )
        )
        assert closes(filled) == [10, 11, 10, 11, 12]
        assert listed(filled.bars) == [(5, "09:30", "09:34")]


class TestLoading:
    def test_range_bounds_are_inclusive(self, filled):
        ranges = [
            ("09:30", "09:31"),
            ("09:31", "09:31"),
            ("09:30:00.000001", "09:31:59.999999"),
            ("09:32", "09:30"),
        ]
        assert [
            filled.bars.load(SERIES, parse_time(start), parse_time(end)).count()
            for start, end in ranges
        ] == [2, 1, 1, 0]

    def test_converts_time_zone_aware_bounds_and_can_return_instants(self, filled):
        micros = int(parse_instant("09:31").timestamp()) * 1_000_000
        loaded_df = filled.bars.load(
            SERIES, "2024-01-02T01:31:00Z", parse_instant("09:31"), as_instants=True
        )
        assert values(loaded_df, unix_micros("datetime")) == [(micros,)]
        assert values(
            filled.bars.overview(as_instants=True), unix_micros("end_dt")
        ) == [(micros + 60_000_000,)]

    def test_unknown_series_returns_no_rows(self, filled):
        for series in [
            ("000001", "XB", "1m"),
            ("000001", "XA", "1h"),
            ("1", "XA", "1m"),
            (None, "XA", "1m"),
        ]:
            assert filled.bars.load(series, *WHOLE_DAY).isEmpty()

    @pytest.mark.parametrize("series", [("000001", "XA"), "abc"])
    def test_rejects_incomplete_series_key(self, store, series):
        with pytest.raises(ValueError, match="symbol, exchange, interval"):
            store.bars.delete(series)

    def test_load_many_returns_range_and_warmup_rows_per_request(self, spark, filled):
        ranges = [
            ("09:31", "09:32"),
            ("09:31", "09:32"),
            ("2024-06-01", "2024-06-02"),
            ("09:32", "09:30"),
        ]
        requests = [
            dict(
                zip(BARS.series, SERIES),
                request_id=i,
                start_dt=parse_instant(start),
                end_dt=parse_instant(end),
            )
            for i, (start, end) in enumerate(ranges)
        ]
        schema = "request_id int, symbol string, exchange string, interval string, start_dt timestamp, end_dt timestamp"
        loaded_df = filled.bars.load_many(create_df(spark, requests, schema), warmup=1)
        assert values(loaded_df, "request_id", "position", "close_price") == [
            *(
                (request_id, position, close)
                for request_id in (0, 1)
                for position, close in [(-1, 10), (1, 11), (2, 12)]
            ),
            (2, -1, 12),
        ]


class TestDeleting:
    def test_deletes_only_specified_series(self, spark, filled):
        filled.bars.save(bars(spark, ("09:00", 5.0), interval="1h"))
        filled.ticks.save(create_df(spark, [record(TICKS, "09:30")], TICKS.schema))
        assert [filled.bars.delete(SERIES), filled.bars.delete(SERIES)] == [3, 0]
        reopened = filled.reopened()
        assert (
            values(reopened.bars.read(), "interval")
            == values(reopened.bars.overview(), "interval")
            == [("1h",)]
        )
        assert reopened.ticks.delete(SERIES[:2]) == 1
        assert (reopened.ticks.count(), reopened.bars.count()) == (0, 1)

    def test_deleting_last_series_leaves_store_empty_and_writable(self, spark, filled):
        filled.bars.delete(SERIES)
        assert closes(filled) == listed(filled.bars) == []
        filled.bars.save(bars(spark, ("09:31", 1.0)), stream=True)
        assert listed(filled.bars) == [(1, "09:31", "09:31")]


class TestOverviewRepair:
    @pytest.mark.parametrize("kind", [BARS, TICKS], ids=["bars", "ticks"])
    def test_missing_overview_is_rebuilt_on_read(self, spark, store, kind):
        store[kind].restore(
            create_df(
                spark, [record(kind, "09:30"), record(kind, "09:31")], kind.schema
            )
        )
        assert listed(store.reopened(read_only=True)[kind]) == [(2, "09:30", "09:31")]
        assert store[kind].overview_table.read().isEmpty()
        assert listed(store[kind]) == [(2, "09:30", "09:31")]
        assert store[kind].overview_table.read().count() == 1

    def test_partial_overview_is_returned_unchanged_and_rebuild_keeps_orphans_by_default(
        self, spark, store
    ):
        orphan = dict(
            zip(
                BARS.overview_schema.names,
                ["gone", "XA", "1m", 9, parse_time("10:00"), parse_time("08:00")],
            )
        )
        stored_df = create_df(spark, [record(BARS, "09:30")], BARS.schema)
        store.bars.restore(stored_df, create_df(spark, [orphan], BARS.overview_schema))
        assert listed(store.bars) == [(9, "10:00", "08:00")]
        store.bars.rebuild_overview()
        assert listed(store.bars) == [(1, "09:30", "09:30"), (9, "10:00", "08:00")]
        store.bars.rebuild_overview(drop_orphans=True)
        assert listed(store.bars) == [(1, "09:30", "09:30")]
