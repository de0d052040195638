"""Jobs that delete entire series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tapeyard.plans.workspace import (
    open_store,
    seed,
    store_as_found,
    open_consistent_store,
)
from tapeyard.records import BARS, TICKS
from tapeyard.session import run_concurrently
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.market import MarketStore
from tapeyard.store.replay import JournalReplay
from tapeyard.store.upkeep import apply_delete_requests, purge_idle


def delete_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the delete requests for bar series, and report the rows deleted per request and the rows remaining."""
    snapshot = Snapshot(spark, folder)
    store = store_as_found(snapshot, BARS, root)
    report = apply_delete_requests(store.bars, snapshot.delete_requests(BARS))
    return _with_table_counts(
        report, store, rows_left="bar_data", overview_rows_left="bar_overview"
    )


def delete_ticks(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Apply the delete requests for tick series; report the rows deleted per request and that bars are unaffected."""
    snapshot = Snapshot(spark, folder)
    store = open_store(snapshot, root, "tick_data")
    run_concurrently(
        spark,
        lambda: seed(store.ticks, snapshot.data(TICKS), snapshot.overview(TICKS)),
        lambda: seed(store.bars, snapshot.data(BARS)),
    )
    report = apply_delete_requests(store.ticks, snapshot.delete_requests(TICKS))
    return _with_table_counts(
        report,
        store,
        rows_left="tick_data",
        overview_rows_left="tick_overview",
        bars_left="bar_data",
    )


def _with_table_counts(
    report: DataFrame, store: MarketStore, **table_names: str
) -> DataFrame:
    tables = store.reopened(read_only=True).tables()
    return report.withColumns(
        {
            column: tables[name].agg(count("*")).scalar()
            for column, name in table_names.items()
        }
    )


def purge_idle_series(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Delete bar series that ended over 30 days ago and have no load requests; report the outcome for every series."""
    snapshot = Snapshot(spark, folder)
    bars = open_consistent_store(snapshot, BARS, root).bars
    report = purge_idle(bars, snapshot.load_requests(BARS))
    remaining_counts = (
        bars.read().groupBy(BARS.series).agg(count("*").alias("rows_after"))
    )
    return report.join(remaining_counts, BARS.series, "left").fillna({"rows_after": 0})


def replay_saves_and_deletes(
    spark: SparkSession, folder: str, root: str | None = None, steps: int = 2
) -> DataFrame:
    """Replay the interleaved feed and delete requests onto the restored bars, and return the table.

    The journal is applied in `steps` increments. Each reopens the store and resumes from its saved checkpoint.
    """
    snapshot = Snapshot(spark, folder)
    feed = snapshot.feed(BARS)
    deletes = snapshot.delete_requests(BARS)
    store = open_store(snapshot, root, "bar_data")

    def resume_replay() -> JournalReplay:
        return JournalReplay(
            store.reopened().bars, feed, deletes, snapshot.exchange_codes
        )

    seed(store.bars, snapshot.data(BARS))
    first, last = resume_replay().extent()
    for step in range(1, steps + 1):
        resume_replay().advance(through=first + (last - first) * step // steps)
    return store.bars.read()
