"""Jobs that migrate, export, compact and archive stored data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from tapeyard.functions.clock import timestamp_ntz_literal
from tapeyard.operators.feed_reports import build_revision_history
from tapeyard.operators.validation import to_store_time, split_rows
from tapeyard.plans.workspace import open_store, resolve_output_folder, store_with_data
from tapeyard.records import BARS, TICKS
from tapeyard.sources.csv_files import read_bars_csv, write_bars_csv
from tapeyard.sources.files import VersionedFolder
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.ingest import copy_from_zone
from tapeyard.store.upkeep import open_archive, compact, downsample_old_ticks


def change_store_zone(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    zone: str = "America/New_York",
) -> DataFrame:
    """Copy the bars into a store in time zone `zone`, and return them with lineage columns."""
    snapshot = Snapshot(spark, folder)
    bars = open_store(snapshot, root, "bar_data", zone=zone).bars
    lineage = copy_from_zone(
        bars, snapshot.data(BARS), snapshot.zone, snapshot.name_of("bar_data")
    )
    return (
        bars.read()
        .join(lineage, BARS.key)
        .select(*BARS.columns, "source_dt", "merged_rows")
    )


def export_bars_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export all bars as CSV files and return the data read back from them. The round trip is lossless."""
    destination = resolve_output_folder(spark, root)
    write_bars_csv(Snapshot(spark, folder).data(BARS), destination)
    return read_bars_csv(destination)


def bar_revision_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write every version of the bars that the feed corrects, so that earlier research can be reproduced."""
    snapshot = Snapshot(spark, folder)
    valid_rows, _ = split_rows(snapshot.feed(BARS), BARS, snapshot.exchange_codes)
    versions = build_revision_history(
        snapshot.data(BARS), to_store_time(valid_rows, snapshot.zone), BARS
    )
    return (
        VersionedFolder(resolve_output_folder(spark, root) / "bar_revisions")
        .next()
        .hold(versions)
    )


def compact_tick_store(
    spark: SparkSession, folder: str, root: str | None = None, appends: int = 4
) -> DataFrame:
    """Append the ticks in batches with overlapping time ranges, compact the small files, and return the table.

    If the store already has ticks, for example from an interrupted run, only the missing ticks are inserted.
    """
    snapshot = Snapshot(spark, folder)
    ticks = open_store(snapshot, root, "tick_data").ticks
    if ticks.table.has_files():
        ticks.restore(snapshot.data(TICKS).join(ticks.read(), TICKS.key, "left_anti"))
    else:
        batch_id_col = pmod(xxhash64(*TICKS.key), lit(appends))
        for batch_id in range(appends):
            ticks.append_new(snapshot.data(TICKS).filter(batch_id_col == batch_id))
    compact(ticks)
    return ticks.read()


def archive_old_ticks(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Downsample ticks older than a week to one per minute, archive those removed, and count both tables per series."""
    ticks = store_with_data(Snapshot(spark, folder), TICKS, root).ticks
    is_recent = col("datetime") >= timestamp_ntz_literal(
        downsample_old_ticks(ticks) or datetime.max
    )
    retained_stats = (
        ticks.read()
        .groupBy(TICKS.series)
        .agg(
            count_if(is_recent).alias("recent_rows"),
            count_if(~is_recent).alias("thinned_rows"),
            F.min("datetime").alias("start_dt"),
            F.max("datetime").alias("end_dt"),
        )
    )
    archived_counts = (
        open_archive(ticks)
        .read()
        .groupBy(TICKS.series)
        .agg(count("*").alias("archived_rows"))
    )
    report = retained_stats.join(archived_counts, TICKS.series, "left").fillna(
        {"archived_rows": 0}
    )
    return report.select(
        *TICKS.series,
        "recent_rows",
        "thinned_rows",
        "archived_rows",
        "start_dt",
        "end_dt",
    )
