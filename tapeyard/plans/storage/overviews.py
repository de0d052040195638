"""Jobs that list, rebuild and update the overview tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeyard.operators.keyed import (
    union_bars_and_ticks,
    lookup_join,
    union_all,
    upsert_by_key,
)
from tapeyard.operators.overview import appended, describe_series, refreshed
from tapeyard.operators.validation import to_store_time, split_rows
from tapeyard.plans.workspace import (
    open_store,
    resolve_output_folder,
    seed,
    store_as_found,
    store_with_data,
)
from tapeyard.records import BARS, KINDS, TICKS, RecordKind
from tapeyard.session import run_concurrently
from tapeyard.sources.files import materialize
from tapeyard.sources.snapshot import Snapshot


def list_bar_overview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """List the bar series of a store with its existing overview (`as_found`) and one that must rebuild it (`lost`)."""
    snapshot = Snapshot(spark, folder)
    output_folder = resolve_output_folder(spark, root)

    def list_series(scenario: str, make_store: Callable) -> DataFrame:
        store = make_store(snapshot, BARS, (output_folder / scenario).path)
        return store.bars.overview().select(lit(scenario).alias("scenario"), "*")

    scenarios = {"as_found": store_as_found, "lost": store_with_data}
    return union_all(
        run_concurrently(
            spark, *(partial(list_series, *scenario) for scenario in scenarios.items())
        )
    )


def list_tick_overview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """List the tick series with the row counts and time bounds recorded in the overview, without scanning ticks."""
    snapshot = Snapshot(spark, folder)
    ticks = open_store(snapshot, root, "tick_overview").ticks
    seed(ticks, overview=snapshot.overview(TICKS))
    return ticks.overview()


def rebuild_bar_overview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Recompute the overview row of every series that has stored bars, and return the overview."""
    return _rebuild_overview(Snapshot(spark, folder), BARS, root)


def rebuild_tick_overview(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Recompute the overview row of every series that has stored ticks, and return the overview."""
    return _rebuild_overview(Snapshot(spark, folder), TICKS, root)


def _rebuild_overview(
    snapshot: Snapshot, kind: RecordKind, root: str | None
) -> DataFrame:
    history = store_as_found(snapshot, kind, root)[kind]
    history.rebuild_overview()
    return history.overview_table.read()


def overview_append(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Update both overviews from valid live feed rows without scanning stored data; report each series' `action`."""
    snapshot = Snapshot(spark, folder)

    def build_updated_overview(kind: RecordKind) -> DataFrame:
        keys = _get_valid_keys(snapshot, snapshot.feed(kind).filter("is_stream"), kind)
        return appended(
            snapshot.overview(kind), describe_series(keys, kind.series), kind.series
        )

    return _write_overviews(
        snapshot, union_bars_and_ticks(build_updated_overview), root
    )


def overview_refresh(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Refresh both overviews' counts and time bounds as if valid feed rows were saved; report each series' `action`."""
    snapshot = Snapshot(spark, folder)

    def build_updated_overview(kind: RecordKind) -> DataFrame:
        keys = _get_valid_keys(snapshot, snapshot.feed(kind), kind)
        feed_stats = describe_series(keys, kind.series)
        to_recount = feed_stats.select(kind.series).join(
            snapshot.overview(kind), kind.series, "left_semi"
        )
        stored_keys = lookup_join(
            snapshot.data(kind).select(kind.key),
            materialize(to_recount),
            kind.series,
            "left_semi",
        )
        counts = upsert_by_key(stored_keys, keys, kind.key).groupBy(kind.series).count()
        return refreshed(snapshot.overview(kind), feed_stats, counts, kind.series)

    return _write_overviews(
        snapshot, union_bars_and_ticks(build_updated_overview), root
    )


def _get_valid_keys(snapshot: Snapshot, feed: DataFrame, kind: RecordKind) -> DataFrame:
    valid_rows, _ = split_rows(feed, kind, snapshot.exchange_codes)
    return to_store_time(valid_rows, snapshot.zone).select(kind.key).distinct()


def _write_overviews(
    snapshot: Snapshot, overviews: DataFrame, root: str | None
) -> DataFrame:
    store = open_store(snapshot, root, "bar_overview", "tick_overview")
    overviews = materialize(overviews)
    for kind in KINDS:
        store[kind].restore(overview=overviews.filter(col("kind") == kind.name))
    return overviews
