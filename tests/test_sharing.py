"""Tests for shared access to a store: write leases, the exchange allowlist, and replication."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tapeyard import BARS, InvalidRecords, MarketStore, StoreBusy
from tapeyard.session import ALLOW_UNSAFE_RENAMES
from tapeyard.sources.files import Folder
from tapeyard.sources.snapshot import DELETE_REQUESTS_SCHEMA, IMPORT_LINES_SCHEMA
from tapeyard.sources.table import Table
from tapeyard.store.history import History
from tapeyard.store.ingest import import_lines, resubmit, save_feed
from tapeyard.store.quarantine import Quarantine
from tapeyard.store.replay import JournalReplay
from tapeyard.store.replica import Replica
from tapeyard.store.upkeep import compact
from tapeyard.streaming.recorder import Recorder
from tests.support import (
    ZONE,
    Stopped,
    assert_same_rows,
    list_data_files,
    create_df,
    record,
    sent,
    stop,
    values,
)


def feed(spark, *rows: dict):
    return create_df(
        spark,
        [sent(BARS, **({"seq": 1, "clock": "09:30"} | row)) for row in rows],
        BARS.feed_schema,
    )


class TestLease:
    def test_concurrent_writes_either_commit_or_are_rejected(self, spark, store):
        def try_save(symbol: str) -> bool:
            try:
                return (store if symbol < "c" else store.reopened()).bars.save(
                    feed(spark, {"symbol": symbol})
                )
            except StoreBusy:
                return False

        with ThreadPoolExecutor(4) as pool:
            saved_symbols = [
                (symbol,)
                for symbol, succeeded in zip("abcd", pool.map(try_save, "abcd"))
                if succeeded
            ]
        assert (
            values(store.bars.read(), "symbol")
            == values(store.bars.overview(), "symbol")
            == saved_symbols
        )

    def test_held_lease_rejects_other_writers_without_side_effects(self, spark, store):
        store.bars.save(feed(spark, {}))
        other_writer = store.reopened().bars
        feed_df = feed(spark, {}, {"seq": 2, "volume": None})
        files_before = list_data_files(store.root)
        writes = [
            lambda: other_writer.save(feed_df),
            lambda: save_feed(other_writer, feed_df),
            lambda: Recorder(other_writer, patience=0).record(feed_df, 0),
            lambda: other_writer.delete(("000001", "XA", "1m")),
            lambda: compact(other_writer),
            other_writer.rebuild_overview,
        ]
        with store.bars.writing():
            for write in writes:
                with pytest.raises(StoreBusy):
                    write()
            store.reopened().ticks.rebuild_overview()
        assert list_data_files(store.root) == files_before

    def test_failure_releases_lease_and_unlock_clears_stale_lease(
        self, spark, store, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(History, "refresh_overview", stop)
            store.bars.save(feed(spark, {}))
        assert not store.bars.lease.holders()

        Path(store.bars.lease.folder.path, "claim-of-a-killed-application").mkdir()
        with pytest.raises(StoreBusy, match="claim-of-a-killed-application"):
            store.reopened().bars.save(feed(spark, {}))
        assert MarketStore.unlock(spark, store.root.path) == [
            "claim-of-a-killed-application"
        ]
        assert store.reopened().bars.save(feed(spark, {}))

    def test_write_fails_after_lease_is_revoked(self, spark, store):
        with store.bars.writing(), pytest.raises(StoreBusy, match="revoked"):
            MarketStore.unlock(spark, store.root.path)
            store.bars.save(feed(spark, {}))

    def test_object_store_writes_require_opt_in(self, spark, configure):
        def open_table(read_only: bool) -> Table:
            return Table(
                Folder(spark, "s3a://made-up-bucket/market", read_only),
                BARS.schema,
                BARS.key,
                1,
            )

        assert open_table(read_only=True)
        with pytest.raises(ValueError, match=ALLOW_UNSAFE_RENAMES.name):
            open_table(read_only=False)
        configure({ALLOW_UNSAFE_RENAMES.name: 1})
        assert open_table(read_only=False)


class TestExchangeList:
    @pytest.fixture
    def bars(self, spark, tmp_path):
        return (
            MarketStore(spark, tmp_path, ZONE, buckets=1, exchanges=["XA"])
            .reopened()
            .bars
        )

    def test_allowlist_applies_to_all_ingestion_paths(self, spark, bars):
        feed_df = feed(spark, {"exchange": "xa"})
        line = {
            "line_id": 1,
            "payload": json.dumps(record(BARS, "09:30", exchange="xa"), default=str),
        }
        with pytest.raises(InvalidRecords, match="unknown exchange"):
            bars.save(feed_df, exchanges=["xa"])
        save_feed(bars, feed_df)
        import_lines(bars, create_df(spark, [line], IMPORT_LINES_SCHEMA))
        Recorder(bars).record(feed_df, 0)
        JournalReplay(
            bars, feed_df, create_df(spark, [], DELETE_REQUESTS_SCHEMA)
        ).advance()
        topics = ["refused_batches", "invalid_lines", "invalid_rows"]
        reasons = [
            row
            for topic in topics
            for row in values(Quarantine(bars, topic).read(), "reason")
        ]
        assert reasons == [("unknown exchange",)] * 4
        assert bars.count() == 0

    def test_resubmit_ingests_newly_allowed_exchange_without_overwriting_newer_rows(
        self, spark, bars
    ):
        mixed_rows = [
            {"seq": 1, "exchange": "XE"},
            {"seq": 2, "batch_id": 1, "volume": 2.0},
            {"seq": 3, "volume": 3.0},
        ]
        save_feed(bars, feed(spark, *mixed_rows, {"seq": 4, "exchange": "ZZ"}))
        Recorder(bars).record(feed(spark, {"symbol": "live", "exchange": "XE"}), 0)
        bars.exchanges.allow(["XE"])
        for _ in range(2):
            resubmit(bars)
            assert values(bars.read(), "exchange", "volume") == [
                ("XA", 3),
                ("XE", 1),
                ("XE", 1),
            ]
            assert values(bars.overview(), "count") == [(1,)] * 3
            assert values(Quarantine(bars, "refused_batches").read(), "seq") == [(4,)]
            assert Quarantine(bars, "invalid_rows").read().isEmpty()

    def test_rejects_only_empty_exchange_without_allowlist(self, spark, store):
        assert store.bars.save(feed(spark, {"exchange": "xa"}))
        with pytest.raises(InvalidRecords, match="unknown exchange"):
            store.bars.save(feed(spark, {"exchange": ""}))


def test_replica_syncs_only_partitions_changed_in_source_or_target(
    spark, store, tmp_path
):
    daily_rows = [{"seq": day, "clock": f"2024-01-0{day}"} for day in (1, 2, 3)]
    store.bars.save(
        feed(spark, *daily_rows, {"symbol": "doomed", "clock": "2024-01-09"})
    )
    target = store.twin_at(tmp_path / "copy")
    replica = Replica(store.reopened(read_only=True).bars, target.bars)
    replica.update()

    store.bars.save(
        feed(spark, daily_rows[0] | {"volume": 2.0}, {"clock": "2024-01-04"})
    )
    store.bars.delete(("doomed", "XA", "1m"))
    target.bars.save(feed(spark, {"clock": "2024-01-05"}))
    unchanged_files = {
        path for path in list_data_files(target.root) if "20240102" in str(path)
    }
    source_files = list_data_files(store.root)
    changes = [
        change for _, change in values(replica.differences(), "datetime", "change")
    ]
    assert changes == ["update", "insert", "delete", "delete"]
    assert replica.update() > 0
    for target_table, source_table in zip(target.bars.tables, store.bars.tables):
        assert_same_rows(target_table.read(), source_table.read())
    assert replica.update() == 0 and replica.differences().isEmpty()
    assert (
        unchanged_files
        and unchanged_files < list_data_files(target.root)
        and list_data_files(store.root) == source_files
    )
