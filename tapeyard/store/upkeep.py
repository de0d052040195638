"""Table maintenance: compacting small files, archiving old ticks and purging unused series."""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from tapeyard.functions.clock import (
    DAY,
    MINUTE,
    floor_to_interval,
    add_micros,
    timestamp_ntz_literal,
)
from tapeyard.operators.keyed import union_all
from tapeyard.operators.sizing import estimate_row_bytes
from tapeyard.records import TICKS
from tapeyard.session import SORT_BYTES, get_shuffle_partitions, create_small_df
from tapeyard.sources.files import materialize, staged
from tapeyard.sources.table import Partition, Table, TimePartitionedTable
from tapeyard.store.history import History

FULL_FILE_BYTES = 128 << 20
# Limits plan size: each partition that is split into key ranges adds a branch to the query plan.
_LARGE_PARTITIONS_PER_JOB = 32


def compact(history: History, file_bytes: int = FULL_FILE_BYTES) -> int:
    """Compact partitions that have too many files for their size and return the number compacted.

    Output files are sorted by key and cover disjoint key ranges. The target file size is `file_bytes`, or less if
    sorting the rows would exceed `spark.tapeyard.sortBytes`. Each partition is replaced as a whole, so after an
    interrupted run it is either unchanged or fully compacted once the store is reopened.
    """
    with history.writing():
        return compact_table(history.table, file_bytes)


def compact_table(table: Table, file_bytes: int = FULL_FILE_BYTES) -> int:
    """Compact any table as described in `compact`. The table must have no concurrent writers."""
    fragmented = {
        partition: (num_files, disk_bytes)
        for partition, (num_files, disk_bytes) in table.footprint().items()
        if num_files
        > (1 if disk_bytes <= file_bytes else 2 * math.ceil(disk_bytes / file_bytes))
    }
    # Each partition's size as a multiple of the target file size.
    size_ratios = {}
    sort_bytes = SORT_BYTES.read(table.spark)
    for partition, memory_bytes in _estimate_partition_bytes(table, fragmented).items():
        num_files, disk_bytes = fragmented[partition]
        if num_files > math.ceil(
            ratio := max(disk_bytes / file_bytes, memory_bytes / sort_bytes)
        ):
            size_ratios[partition] = ratio
    if small := {
        partition: ratio for partition, ratio in size_ratios.items() if ratio <= 1
    }:
        table.write_arranged(_bin_pack_partitions(table, small), "overwrite")
    large = sorted(size_ratios.keys() - small.keys())
    for start in range(0, len(large), _LARGE_PARTITIONS_PER_JOB):
        dfs = (
            _repartition_by_key_range(table, p, math.ceil(size_ratios[p]))
            for p in large[start : start + _LARGE_PARTITIONS_PER_JOB]
        )
        table.write_arranged(union_all(dfs), "overwrite")
    return len(size_ratios)


def _estimate_partition_bytes(
    table: Table, partitions: Collection[Partition]
) -> dict[Partition, int]:
    """Estimate each partition's in-memory size during a sort, independent of file compression."""
    total_bytes = F.sum(estimate_row_bytes(table.schema))
    sizes = (
        table.placed(table.read(partitions))
        .groupBy(struct(table.partition_columns))
        .agg(total_bytes)
    )
    return {
        Partition(**partition_values.asDict()): size
        for partition_values, size in sizes.collect()
    }


def _bin_pack_partitions(
    table: Table, size_ratios: dict[Partition, float]
) -> DataFrame:
    """Bin-pack whole partitions into tasks up to the target file size, which hash partitioning could exceed."""
    capacity = min(1, sum(size_ratios.values()) / get_shuffle_partitions(table.spark))
    assignments, task_id, load = [], 0, 0.0
    for partition in sorted(size_ratios, key=size_ratios.get):
        if load and load + size_ratios[partition] > capacity:
            task_id, load = task_id + 1, 0.0
        load += size_ratios[partition]
        assignments.append([*partition, task_id])
    join_keys = table.partition_columns
    tasks = create_small_df(
        table.spark, assignments, "bucket int, period bigint, task int"
    ).select(*join_keys, "task")
    df = table.placed(table.read(size_ratios)).join(broadcast(tasks), join_keys)
    return df.repartitionById(task_id + 1, "task").drop("task")


def _repartition_by_key_range(
    table: Table, partition: Partition, num_files: int
) -> DataFrame:
    return table.placed(table.read([partition])).repartitionByRange(
        num_files, *table.key
    )


def open_archive(history: History) -> TimePartitionedTable:
    """Open the archive table that `downsample_old_ticks` moves old records to."""
    kind = history.kind
    folder = history.root / f"{kind.name}_archive"
    archive = TimePartitionedTable(
        folder, kind.schema, kind.key, history.buckets, history.table.grain
    )
    archive.recover()
    return archive


def downsample_old_ticks(ticks: History, retention_days: int = 7) -> datetime | None:
    """Downsample ticks before the cutoff to the last tick per minute and archive the rest.

    Returns the cutoff, which is `retention_days` before the start of the latest tick's date. The archive is fully
    written before any tick is deleted, so an interrupted run loses no data and a rerun creates no duplicates.
    """
    if ticks.kind is not TICKS:
        raise ValueError("only ticks can be thinned out")
    with ticks.writing(), ticks.counts.changing():
        latest_time = ticks.table.latest_time()
        if latest_time is None:
            return None
        cutoff = datetime.combine(latest_time.date(), datetime.min.time()) - timedelta(
            days=retention_days
        )
        _archive_before(ticks, cutoff)
        ticks.rebuild_overview()
    return cutoff


def _archive_before(ticks: History, cutoff: datetime) -> None:
    table, kind = ticks.table, ticks.kind
    old_ticks = table.read_between(datetime.min, cutoff - timedelta.resolution)
    by_minute = old_ticks.groupBy(
        *kind.series, floor_to_interval("datetime", MINUTE).alias("minute")
    )
    with staged(
        by_minute.agg(F.max("datetime").alias("datetime"), count("*").alias("ticks"))
    ) as last_ticks:
        if affected_partitions := table.partitions_of(last_ticks.filter("ticks > 1")):
            df = table.read(affected_partitions)
            is_old = col("datetime") < timestamp_ntz_literal(cutoff)
            open_archive(ticks).add(
                df.filter(is_old).join(last_ticks, kind.key, "left_anti")
            )
            table.overwrite(
                df.join(last_ticks, kind.key, "left_semi").unionByName(
                    df.filter(~is_old)
                )
            )


def purge_idle(history: History, requests: DataFrame, idle_days: int = 30) -> DataFrame:
    """Delete series that have no requests and ended more than `idle_days` before the latest record.

    Idle series are identified from the overview, so rebuild it first if it may be stale. Returns every series
    in the overview with its `end_dt`, `request_count`, `rows_before` and `purged` flag.
    """
    series_key = history.kind.series
    request_counts = requests.groupBy(series_key).agg(count("*").alias("request_count"))
    with history.writing():
        overview = history.overview()
        threshold = overview.agg(add_micros(F.max("end_dt"), -idle_days * DAY)).scalar()
        report = materialize(
            overview.join(request_counts, series_key, "left")
            .fillna({"request_count": 0})
            .withColumn(
                "purged", (col("request_count") == 0) & (col("end_dt") < threshold)
            )
            .select(
                *series_key,
                "end_dt",
                "request_count",
                col("count").alias("rows_before"),
                "purged",
            )
        )
        history.delete_many(report.filter("purged"))
    return report


def apply_delete_requests(history: History, requests: DataFrame) -> DataFrame:
    """Bulk-delete the series in `requests` and report results as if the requests had run sequentially.

    Returns `request_id`, `deleted_rows` and `overview_removed`. Each deletion is attributed to the first
    request for that series.
    """
    series_key = history.kind.series
    first_requests = requests.groupBy(series_key).agg(
        F.min("request_id").alias("request_id")
    )
    deletions = (
        history.delete_many(first_requests)
        .join(first_requests, series_key)
        .drop(*series_key)
    )
    report = requests.select("request_id").join(deletions, "request_id", "left")
    return report.fillna({"deleted_rows": 0, "overview_removed": False})
