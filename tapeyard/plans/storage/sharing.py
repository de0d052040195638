"""Jobs for shared stores: concurrent writers, a store-wide exchange allowlist and a read replica."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tapeyard.operators.keyed import union_bars_and_ticks, lookup_join, union_all
from tapeyard.operators.validation import split_rows
from tapeyard.plans.workspace import (
    open_store,
    resolve_output_folder,
    run_once,
    open_consistent_store,
)
from tapeyard.records import GENERIC_SERIES_KEY, BARS, KINDS, TICKS, RecordKind
from tapeyard.session import run_concurrently
from tapeyard.sources.files import materialize
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.ingest import resubmit, save_feed
from tapeyard.store.lease import StoreBusy
from tapeyard.store.market import MarketStore
from tapeyard.store.quarantine import Quarantine
from tapeyard.store.replica import Replica
from tapeyard.streaming.batches import play_back
from tapeyard.streaming.recorder import Recorder


def save_beside_recorder(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Stream live bars while a bulk save of the rest hits a write lease conflict, retry it, and return the table.

    The two writers coordinate only through the store. `refused_attempts` counts the rejected bulk save attempts.
    """
    snapshot, conflicts = Snapshot(spark, folder), []
    store = open_consistent_store(snapshot, BARS, root)
    feed = snapshot.feed(BARS)
    feed_name = snapshot.name_of("bar_feed")

    def save_in_bulk() -> None:
        save_feed(
            store.reopened().bars,
            feed.filter("NOT is_stream"),
            snapshot.exchange_codes,
            f"bulk-{feed_name}",
        )

    class LeaseConflictRecorder(Recorder):
        def record(self, batch: DataFrame, batch_id: int) -> None:
            with self.history.writing():
                try:
                    if not conflicts:
                        save_in_bulk()
                except StoreBusy as error:
                    conflicts.append(error)
                super().record(batch, batch_id)

    recorder = LeaseConflictRecorder(
        store.bars, snapshot.exchange_codes, f"live-{feed_name}"
    )
    inbox = store.root / "inboxes" / recorder.name
    run_once(
        store.root,
        recorder.name,
        partial(play_back, recorder.follow, inbox, feed.filter("is_stream"), runs=(2,)),
    )
    save_in_bulk()
    return store.bars.read().withColumn("refused_attempts", lit(len(conflicts)))


def enforce_exchange_list(
    spark: SparkSession, folder: str, root: str | None = None, late: str = "XE"
) -> DataFrame:
    """Ingest the feeds with exchange `late` excluded from the allowlist, then add it and resubmit the rejected rows.

    Bars are saved in batches and ticks are streamed; both writers get the allowlist from the store. Returns the
    number of stored rows and distinct rejected `seq` values per kind and exchange, before and after resubmission.
    """
    snapshot = Snapshot(spark, folder)
    store = open_store(snapshot, root, "bar_feed", "tick_feed")
    store.exchanges.allow([code for code in snapshot.exchange_codes if code != late])
    store = store.reopened()
    recorder = Recorder(store.ticks, name=snapshot.name_of("tick_feed"))
    inbox = store.root / "inboxes" / recorder.name
    record_ticks = partial(
        play_back, recorder.follow, inbox, snapshot.feed(TICKS), runs=(2,)
    )
    run_concurrently(
        spark,
        partial(
            save_feed,
            store.bars,
            snapshot.feed(BARS),
            delivery=snapshot.name_of("bar_feed"),
        ),
        partial(run_once, store.root, recorder.name, record_ticks),
    )
    counts_before = materialize(_summarize_store_state(store, "before"))
    store.exchanges.allow([late])
    run_concurrently(spark, *(partial(resubmit, store[kind]) for kind in KINDS))
    metrics = [
        f"{state}_{phase}"
        for phase in ("before", "after")
        for state in ("stored", "refused")
    ]
    all_counts = counts_before.unionByName(
        _summarize_store_state(store, "after")
    ).dropna(subset="exchange")
    return (
        all_counts.groupBy("kind", "exchange")
        .pivot("figure", metrics)
        .sum("count")
        .fillna(0)
    )


def _summarize_store_state(store: MarketStore, phase: str) -> DataFrame:
    def count_by_exchange(kind: RecordKind, state: str, df: DataFrame) -> DataFrame:
        labels = {"kind": lit(kind.name), "figure": lit(f"{state}_{phase}")}
        return df.groupBy("exchange").count().withColumns(labels)

    topics = {BARS: "refused_batches", TICKS: "invalid_rows"}
    rejected = {
        kind: Quarantine(store[kind], topic).read("exchange string, seq long")
        for kind, topic in topics.items()
    }
    return union_all(
        [count_by_exchange(kind, "stored", store[kind].read()) for kind in KINDS]
        + [
            count_by_exchange(kind, "refused", df.select("exchange", "seq").distinct())
            for kind, df in rejected.items()
        ]
    )


def sync_read_replica(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Apply the feeds and deletes to a primary store, sync its replica, and return the replicated changes.

    `series_rows` is the row count of each record's series in the replica after the sync.
    """
    snapshot = Snapshot(spark, folder)
    output_folder = resolve_output_folder(spark, root)
    primary = open_store(
        snapshot, (output_folder / "primary").path, "bar_data", "tick_data"
    )
    replica_store = primary.twin_at((output_folder / "replica").path)

    def apply_and_replicate(kind: RecordKind) -> DataFrame:
        history = open_consistent_store(snapshot, kind, primary.root.path)[kind]
        replica = Replica(primary[kind], replica_store[kind])
        replica.update()
        history.save(split_rows(snapshot.feed(kind), kind, snapshot.exchange_codes)[0])
        history.delete_many(snapshot.delete_requests(kind))
        diff = materialize(replica.differences())
        replica.update()
        return diff

    diffs = dict(
        zip(
            KINDS,
            run_concurrently(
                spark, *(partial(apply_and_replicate, kind) for kind in KINDS)
            ),
        )
    )
    counts = union_bars_and_ticks(
        lambda kind: replica_store[kind]
        .read()
        .groupBy(kind.series)
        .agg(count("*").alias("series_rows"))
    )
    return lookup_join(
        union_bars_and_ticks(diffs.get), counts, GENERIC_SERIES_KEY, "left"
    ).fillna({"series_rows": 0})
