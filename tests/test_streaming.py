"""Tests for streaming jobs across micro-batches: late data, corrections, restarts and batch replays."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapeyard import BARS, TICKS
from tapeyard.sources.table import Table
from tapeyard.store.history import History
from tapeyard.store.quarantine import Quarantine
from tapeyard.streaming.batches import read_inbox
from tapeyard.streaming.boards import LiveOverview, QuoteBoard, RecordingSpans
from tapeyard.streaming.feed_log import FeedLog
from tapeyard.streaming.minutes import LiveBarCheck, LiveMinuteBars
from tapeyard.streaming.recorder import Recorder
from tests.support import (
    ZONE,
    create_arrow_table,
    parse_time,
    create_df,
    record,
    sent,
    stop,
    values,
)


@pytest.fixture
def deliver(folder):
    """Return a helper that writes one Parquet file per batch to the record type's inbox and opens it as a stream."""

    def stream_batches(kind, *batches):
        inbox = (folder / f"{kind.name}_inbox").create()
        for rows in batches:
            path = Path(inbox.path) / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(create_arrow_table(rows, kind.feed_schema), path)
            mtime = time.time() + inbox.count("*.parquet")
            os.utime(path, (mtime, mtime))
        return read_inbox(inbox, kind.feed_schema, files_per_batch=1)

    return stream_batches


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def tick(seq: int, ts: str, price: float | None = 1.0, **overrides) -> dict:
    return sent(TICKS, seq, ts, last_price=price, **overrides)


class TestRecorder:
    def test_keeps_highest_seq_regardless_of_arrival_order_and_recomputes_overview(
        self, spark, store, deliver
    ):
        stored_rows = [record(TICKS, "09:30"), record(TICKS, "09:30", symbol="B")]
        incorrect_overview = [
            row
            | {
                "count": 99,
                "start_dt": parse_time("09:30"),
                "end_dt": parse_time("09:30"),
            }
            for row in stored_rows
        ]
        store.ticks.restore(
            create_df(spark, stored_rows, TICKS.schema),
            create_df(spark, incorrect_overview, TICKS.overview_schema),
        )
        first_batch = [
            tick(5, "09:30", 5.0),
            tick(6, "09:31", 6.0),
            tick(7, "09:32", None, batch_id=6),
        ]
        second_batch = [
            tick(1, "09:30", 1.0),
            first_batch[1],
            tick(8, "2023-06-01", 8.0),
            tick(9, "09:31", 9.0, symbol="B"),
        ]
        run_available_now(
            Recorder(store.ticks).follow(deliver(TICKS, first_batch, second_batch))
        )

        assert values(store.ticks.read(), "last_price") == [
            (1,),
            (5,),
            (6,),
            (8,),
            (9,),
        ]
        assert values(store.ticks.overview(), "count", "start_dt", "end_dt") == [
            (2, parse_time("09:30"), parse_time("09:31")),
            (3, parse_time("2023-06-01"), parse_time("09:31")),
        ]
        assert values(
            Quarantine(store.ticks, "invalid_rows").read(), "seq", "reason"
        ) == [(7, "null last_price")]

    def test_restart_after_failure_between_data_and_overview_writes_is_idempotent(
        self, store, deliver, monkeypatch, as_if_huge
    ):
        run_available_now(
            Recorder(store.ticks).follow(deliver(TICKS, [tick(1, "09:30")]))
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(History, "refresh_overview", stop)
            run_available_now(
                Recorder(store.ticks).follow(
                    deliver(TICKS, [tick(2, "09:31"), tick(3, "09:32", None)])
                )
            )
        assert (store.ticks.count(), values(store.ticks.overview(), "count")) == (
            2,
            [(1,)],
        )

        run_available_now(Recorder(store.reopened().ticks).follow(deliver(TICKS)))
        assert (store.ticks.count(), values(store.ticks.overview(), "count")) == (
            2,
            [(2,)],
        )
        assert Quarantine(store.ticks, "invalid_rows").read().count() == 1

    def test_ingests_file_with_old_modification_time(self, store, deliver, tmp_path):
        run_available_now(
            Recorder(store.ticks).follow(deliver(TICKS, [tick(2, "09:31")]))
        )
        old_file = tmp_path / "tick_inbox" / "forgotten.parquet"
        pq.write_table(
            create_arrow_table([tick(1, "09:30")], TICKS.feed_schema), old_file
        )
        os.utime(old_file, (1, 1))
        run_available_now(Recorder(store.ticks).follow(deliver(TICKS)))
        assert store.ticks.count() == 2

    def test_seq_is_tracked_per_feed_and_persists_across_other_writes(
        self, spark, store
    ):
        def write_and_read_price(
            feed_name: str | None, seq: int, price: float
        ) -> float:
            batch_df = create_df(spark, [tick(seq, "09:30", price)], TICKS.feed_schema)
            if feed_name:
                Recorder(store.ticks, name=feed_name).record(batch_df, 0)
            else:
                store.ticks.save(batch_df)
            return store.ticks.read().first().last_price

        writes = [
            ("a", 1000, 1),
            ("b", 1, 2),
            ("a", 1000, 1),
            (None, 2000, 3),
            ("a", 1000, 1),
            ("b", 2, 4),
        ]
        assert [write_and_read_price(*write) for write in writes] == [1, 2, 2, 3, 3, 4]

    def test_overview_double_counts_correction_when_recount_is_disabled(
        self, store, deliver
    ):
        feed_df = deliver(BARS, [sent(BARS, 1, "09:30")], [sent(BARS, 2, "09:30")])
        run_available_now(Recorder(store.bars, recount=False).follow(feed_df))
        assert (store.bars.count(), values(store.bars.overview(), "count")) == (
            1,
            [(2,)],
        )


def test_quote_board_persists_settings_applies_corrections_and_ignores_late_ticks(
    folder, deliver
):
    board = QuoteBoard(folder / "board", ZONE, buckets=2)
    run_available_now(
        board.follow(
            deliver(TICKS, [tick(2, "09:31", 2.0), tick(3, "09:31", 3.0, symbol="B")])
        )
    )
    board = QuoteBoard(folder / "board", "UTC", buckets=7)
    assert (board.zone, board.buckets) == (ZONE, 2)
    run_available_now(
        board.follow(
            deliver(
                TICKS,
                [
                    tick(9, "09:30"),
                    tick(1, "09:31"),
                    tick(4, "09:31", None, symbol="B"),
                ],
            )
        )
    )
    assert values(board.read(), "seq", "last_price") == [(2, 2.0), (4, None)]


@pytest.mark.parametrize(
    "failing", [(FeedLog, "append"), (Table, "overwrite")], ids=["log", "result"]
)
def test_live_overview_counts_rows_exactly_once_after_write_failure(
    folder, deliver, monkeypatch, failing
):
    overview = LiveOverview(folder / "overview", ZONE, buckets=2)
    run_available_now(
        overview.follow(deliver(TICKS, [tick(2, "09:32"), tick(2, "09:32")]))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(*failing, stop)
        run_available_now(
            overview.follow(
                deliver(TICKS, [tick(1, "09:33"), tick(2, "09:32"), tick(3, "09:32")])
            )
        )
    run_available_now(overview.follow(deliver(TICKS)))
    assert values(overview.read(), "count", "start_dt", "end_dt") == [
        (3, parse_time("09:33"), parse_time("09:32"))
    ]


def test_late_tick_merges_two_spans_across_midnight(folder, deliver):
    spans = RecordingSpans(folder / "spans", ZONE, buckets=2)
    run_available_now(
        spans.follow(deliver(TICKS, [tick(1, "23:54"), tick(2, "2024-01-03 00:04")]))
    )
    assert values(spans.read(), "tick_count") == [(1,), (1,)]
    run_available_now(
        spans.follow(deliver(TICKS, [tick(3, "23:59"), tick(4, "23:54")]))
    )
    assert values(spans.read(), "span_start", "span_end", "tick_count") == [
        (parse_time("23:54"), parse_time("2024-01-03 00:04"), 3)
    ]


def test_correction_retracts_high_price_or_entire_bar(folder, deliver):
    bars = LiveMinuteBars(folder / "bars", ZONE, buckets=2)
    run_available_now(
        bars.follow(
            deliver(
                TICKS,
                [
                    tick(1, "09:30:01", 5.0),
                    tick(2, "09:30:02", 9.0),
                    tick(3, "2024-01-05"),
                ],
            )
        )
    )
    assert values(bars.read(), "high_price", "tick_count") == [(1, 1), (9, 2)]
    run_available_now(
        bars.follow(
            deliver(TICKS, [tick(4, "09:30:02", 4.0), tick(5, "2024-01-05", 0.0)])
        )
    )
    assert values(
        bars.read(), "datetime", "high_price", "close_price", "tick_count"
    ) == [(parse_time("09:30"), 5, 4, 2)]


def test_bar_check_updates_when_either_feed_receives_data(folder, deliver):
    check = LiveBarCheck(folder / "check", ZONE, buckets=2)
    bar = sent(BARS, 1, "23:59:30", low_price=4.0, high_price=6.0)
    ticks = [
        tick(1, "23:59:29", 99.0),
        tick(2, "23:59:30", 4.0),
        tick(3, "2024-01-03 00:00:30", 99.0),
    ]
    run_available_now(check.follow(deliver(BARS, [bar]), deliver(TICKS, ticks)))
    assert values(check.read(), "bar_seq", "tick_count", "agrees") == [(1, 1, True)]
    run_available_now(
        check.follow(
            deliver(BARS), deliver(TICKS, [tick(4, "2024-01-03 00:00:29", 7.0)])
        )
    )
    assert values(check.read(), "bar_seq", "tick_count", "agrees") == [(1, 2, False)]
    run_available_now(
        check.follow(
            deliver(BARS, [bar | {"seq": 2, "high_price": 7.0}]), deliver(TICKS)
        )
    )
    assert values(check.read(), "bar_seq", "tick_count", "agrees") == [(2, 2, True)]
