"""Output locations and store initialization for jobs.

A job seeds a table from the snapshot only if the store does not have it yet. Existing tables are used as is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeyard.operators.overview import describe_series
from tapeyard.records import RecordKind
from tapeyard.sources.files import Folder, create_scratch_folder
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.history import History
from tapeyard.store.market import MarketStore


def resolve_output_folder(spark: SparkSession, root: str | None) -> Folder:
    """Return the folder at `root`, or a scratch location that does not exist yet if `root` is None."""
    return (
        create_scratch_folder(spark, "job") / "output"
        if root is None
        else Folder(spark, str(root))
    )


def open_store(
    snapshot: Snapshot,
    root: str | None,
    *sizing_tables: str,
    zone: str | None = None,
    period: str | None = None,
) -> MarketStore:
    """Open the store at `root`. A new store's bucket count is based on the size of the snapshot's `sizing_tables`."""
    path = resolve_output_folder(snapshot.spark, root).path
    num_buckets = (
        None
        if MarketStore.exists(snapshot.spark, path)
        else snapshot.buckets_for(*sizing_tables)
    )
    return MarketStore(snapshot.spark, path, zone or snapshot.zone, num_buckets, period)


def seed(
    history: History,
    records: DataFrame | None = None,
    overview: DataFrame | None = None,
) -> None:
    """Copy each given table into the store unless it already exists. An interrupted copy is retried."""
    progress = history.root / "progress"
    source_dfs = {"records": records, "overview": overview}
    marker_prefixes = {name: f"{history.kind.name}_{name}" for name in source_dfs}

    def needs_seeding(name: str, has_files: bool) -> bool:
        is_started, is_finished = (
            progress.has(f"{marker_prefixes[name]}-{state}.json")
            for state in ("seeding", "seeded")
        )
        return (
            source_dfs[name] is not None
            and not is_finished
            and (is_started or not has_files)
        )

    def get_pending_tables() -> list[str]:
        return [
            name
            for name, table in zip(source_dfs, history.tables)
            if needs_seeding(name, table.has_files())
        ]

    if get_pending_tables():
        with history.writing():
            for name in (pending_tables := get_pending_tables()):
                if not progress.has(f"{marker_prefixes[name]}-seeding.json"):
                    progress.write_note(f"{marker_prefixes[name]}-seeding.json", {})
            history.restore(**{name: source_dfs[name] for name in pending_tables})
            for name in pending_tables:
                progress.write_note(f"{marker_prefixes[name]}-seeded.json", {})


def run_once(root: Folder, step: str, action: Callable[[], object]) -> None:
    """Run `action` unless `step` is already marked as complete under `root`."""
    if not (root / "progress").has(f"{step}.json"):
        action()
        (root / "progress").write_note(f"{step}.json", {})


def store_with_data(
    snapshot: Snapshot, kind: RecordKind, root: str | None
) -> MarketStore:
    """Open a store seeded with the snapshot's records of `kind`, without seeding the overview."""
    store = open_store(snapshot, root, f"{kind.name}_data")
    seed(store[kind], snapshot.data(kind))
    return store


def store_as_found(
    snapshot: Snapshot, kind: RecordKind, root: str | None, period: str | None = None
) -> MarketStore:
    """Open a store seeded with the snapshot's records of `kind` and its overview, which may be inconsistent."""
    store = open_store(snapshot, root, f"{kind.name}_data", period=period)
    seed(store[kind], snapshot.data(kind), snapshot.overview(kind))
    return store


def open_consistent_store(
    snapshot: Snapshot, kind: RecordKind, root: str | None
) -> MarketStore:
    """Open a store seeded with the snapshot's records of `kind` and an overview computed from them."""
    store = open_store(snapshot, root, f"{kind.name}_data")
    records_df = snapshot.data(kind)
    seed(store[kind], records_df, describe_series(records_df, kind.series))
    return store
