"""Jobs that create a store and ingest records into it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tapeyard.operators.keyed import union_all
from tapeyard.operators.validation import split_rows
from tapeyard.plans.workspace import (
    open_store,
    run_once,
    seed,
    store_as_found,
    open_consistent_store,
)
from tapeyard.records import BARS, KINDS, TICKS, RecordKind
from tapeyard.session import run_concurrently
from tapeyard.sources.files import materialize
from tapeyard.sources.snapshot import DEFAULT_ZONE, Snapshot
from tapeyard.store.ingest import (
    SAVE_CALLS_FEED,
    import_lines,
    save_feed,
    validate_feed,
)


def create_store(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Migrate a database unchanged into a new store, and report on each table before loading and after reopening."""
    snapshot = Snapshot(spark, folder)
    store = open_store(snapshot, root, "bar_data", "tick_data")
    initial_counts = {name: table.count() for name, table in store.tables().items()}
    run_concurrently(
        spark,
        *(
            partial(seed, store[kind], snapshot.data(kind), snapshot.overview(kind))
            for kind in KINDS
        ),
    )
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            lit(",".join(table.columns)).alias("column_names"),
            lit(initial_counts[name]).cast("long").alias("rows_when_new"),
            count("*").alias("rows_after_reopen"),
            count_distinct("symbol").alias("distinct_symbols"),
        )
        for name, table in store.reopened().tables().items()
    )


def save_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the bar feed into the bar table, rejecting batches with an invalid row, and return the table."""
    return _save_feed(Snapshot(spark, folder), BARS, root)


def save_ticks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the tick feed into the tick table, rejecting batches with an invalid row, and return the table."""
    return _save_feed(Snapshot(spark, folder), TICKS, root)


def _save_feed(snapshot: Snapshot, kind: RecordKind, root: str | None) -> DataFrame:
    history = store_as_found(snapshot, kind, root)[kind]
    save_feed(
        history,
        snapshot.feed(kind),
        snapshot.exchange_codes,
        snapshot.name_of(f"{kind.name}_feed"),
    )
    return history.read()


def append_live_bars(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Save the feed's valid live bars without a recount, and return the overview with actual counts per series."""
    return _append_live(Snapshot(spark, folder), BARS, root)


def append_live_ticks(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Save the feed's valid live ticks without a recount, and return the overview with actual counts per series."""
    return _append_live(Snapshot(spark, folder), TICKS, root)


def _append_live(snapshot: Snapshot, kind: RecordKind, root: str | None) -> DataFrame:
    history = open_consistent_store(snapshot, kind, root)[kind]
    valid_rows, _ = split_rows(
        snapshot.feed(kind).filter("is_stream"), kind, snapshot.exchange_codes
    )
    step = f"appended-{snapshot.name_of(f'{kind.name}_feed')}"
    run_once(history.root, step, partial(history.save, valid_rows, stream=True))
    row_counts = (
        history.read().groupBy(kind.series).agg(count("*").alias("stored_rows"))
    )
    return history.overview_table.read().join(row_counts, kind.series)


def import_bar_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import historical bars from JSON Lines into a store, quarantining invalid lines, and return the table."""
    return _import_files(Snapshot(spark, folder), BARS, root)


def import_tick_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Import historical ticks from JSON Lines into a store, quarantining invalid lines, and return the table."""
    return _import_files(Snapshot(spark, folder), TICKS, root)


def _import_files(snapshot: Snapshot, kind: RecordKind, root: str | None) -> DataFrame:
    history = open_store(snapshot, root, "import_lines")[kind]
    import_lines(
        history,
        snapshot.import_lines(kind),
        snapshot.exchange_codes,
        snapshot.name_of("import_lines"),
    )
    return history.read()


def save_correct_load_bars(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    zone: str = DEFAULT_ZONE,
    series: Sequence[str] = ("000001", "XB", "1h"),
    start: str = "2024-11-06 10:00",
    end: str = "2024-11-13 10:00",
) -> DataFrame:
    """Exercise the store end to end: write the bar history, upsert the feed's corrections, reopen, and load a range.

    `zone` is the time zone of both the source data and the new store. `series_count` is the overview's row count
    for the entire series.
    """
    snapshot = Snapshot(spark, folder, zone)
    store = open_consistent_store(snapshot, BARS, root)
    save_feed(
        store.bars,
        snapshot.feed(BARS),
        snapshot.exchange_codes,
        snapshot.name_of("bar_feed"),
    )

    bars = store.reopened(read_only=True).bars
    overview_row = bars.overview(series).first()
    loaded_bars = bars.load(series, start, end, numbered=True).drop("utc_time")
    return loaded_bars.withColumn(
        "series_count", lit(overview_row["count"] if overview_row else 0).cast("long")
    )


def resume_interrupted_tick_save(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Simulate a save interrupted between writing ticks and updating the overview, then recover by retrying it.

    The retry is idempotent: it writes only missing ticks and recounts the overview, so no tick is counted twice.
    Returns the final overview with each series' overview count at the time of the interruption.
    """
    snapshot = Snapshot(spark, folder)
    store = open_consistent_store(snapshot, TICKS, root)
    feed = snapshot.feed(TICKS)
    records, _ = validate_feed(store.ticks, feed, snapshot.exchange_codes)
    store.ticks.write_rows(records, "seq", SAVE_CALLS_FEED)
    stale_overview = store.ticks.overview_table.read()
    stale_counts = materialize(
        stale_overview.select(*TICKS.series, col("count").alias("count_at_stop"))
    )

    ticks = store.reopened().ticks
    save_feed(ticks, feed, snapshot.exchange_codes, snapshot.name_of("tick_feed"))
    return stale_counts.join(ticks.overview_table.read(), TICKS.series, "right")
