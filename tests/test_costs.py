"""Tests that the cost of a save, load or micro-batch scales with its own size rather than the store's.

Files that an operation should skip are deliberately corrupted, so reading one fails the operation.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from tapeyard import BARS, TICKS
from tapeyard.sources.files import materialize, scratch_scope, get_shared_folder
from tapeyard.sources.snapshot import LOAD_REQUESTS_SCHEMA
from tapeyard.sources.table import TimePartitionedTable
from tapeyard.store.counts import SeriesCounts
from tapeyard.streaming.boards import LiveOverview, RecordingSpans
from tapeyard.streaming.minutes import LiveMinuteBars
from tapeyard.streaming.recorder import Recorder
from tests.support import (
    ZONE,
    Stopped,
    parse_time,
    list_data_files,
    create_df,
    record,
    sent,
    stop,
    values,
)


def corrupt_data_files(table, *excluded_periods: int) -> None:
    for path in list_data_files(table.folder):
        if int(path.parent.parent.name.removeprefix("period=")) not in excluded_periods:
            path.write_bytes(b"damage made up for the test")


def count_scanned_rows(df) -> int:
    """Return the number of rows the Parquet scan outputs for `df` after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_spark_jobs(spark, action) -> int:
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context._jsc.sc().statusTracker().getJobIdsForTag(tag))


def test_small_save_and_delete_stay_within_spark_job_budget(spark, store):
    store.ticks.save(
        create_df(
            spark,
            [record(TICKS, "09:30", symbol=f"S{n}") for n in range(20)],
            TICKS.schema,
        )
    )
    batch_df = create_df(spark, [record(TICKS, "09:31", symbol="S1")], TICKS.schema)
    assert 0 < count_spark_jobs(spark, lambda: store.ticks.save(batch_df)) < 20
    assert 0 < count_spark_jobs(spark, lambda: store.ticks.delete(("S1", "XA"))) < 25
    assert store.ticks.count() == 19


def test_save_and_restarted_recorder_repair_incorrect_count_without_scanning_history(
    spark, store
):
    history = [record(TICKS, f"2023-0{month}-01") for month in (1, 2, 3)]
    overview_row = history[0] | {
        "count": 99,
        "start_dt": parse_time("2023-01-01"),
        "end_dt": parse_time("2023-03-01"),
    }
    store.ticks.restore(
        create_df(spark, history, TICKS.schema),
        create_df(spark, [overview_row], TICKS.overview_schema),
    )
    corrupt_data_files(store.ticks.table)
    batch = [record(TICKS, "09:30"), record(TICKS, "09:30", symbol="new")]
    store.reopened().ticks.save(create_df(spark, batch, TICKS.schema))
    assert values(store.ticks.overview(), "symbol", "count") == [
        ("000001", 4),
        ("new", 1),
    ]
    feed_df = create_df(
        spark, [sent(TICKS, 1, "09:30"), sent(TICKS, 2, "09:31")], TICKS.feed_schema
    )
    Recorder(store.reopened().ticks).record(feed_df, 0)
    assert values(store.ticks.overview(), "symbol", "count") == [
        ("000001", 5),
        ("new", 1),
    ]


def test_stale_counts_after_failure_are_recomputed_on_next_save(
    spark, store, monkeypatch
):
    first_df, second_df = (
        create_df(spark, [record(TICKS, clock)], TICKS.schema)
        for clock in ("09:30", "09:31")
    )
    store.ticks.save(first_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SeriesCounts, "add", stop)
        store.ticks.save(second_df)
    assert not store.ticks.counts.is_current
    store.ticks.save(second_df)
    assert store.ticks.counts.is_current and values(
        store.ticks.overview(), "count"
    ) == [(2,)]


def test_requests_a_year_apart_prune_partitions_by_period_and_interval(spark, store):
    days = ["2022-05-02", "2022-11-02", "2023-05-02", "2024-05-02"]
    bars = [
        record(BARS, day, interval=interval) for day in days for interval in ("1m", "d")
    ]
    store.bars.save(create_df(spark, bars, BARS.schema))
    corrupt_data_files(store.bars.table, 20220502, 20230502, 2024)
    requested_ranges = [
        ("1m", days[0], days[0]),
        ("1m", days[2], days[2]),
        ("d", "2024-01-01", "2099-01-01"),
    ]
    requests = [
        record(
            BARS,
            start,
            request_id=request_id,
            interval=interval,
            start_dt=parse_time(start),
            end_dt=parse_time(end),
        )
        for request_id, (interval, start, end) in enumerate(requested_ranges)
    ]
    loaded_df = store.bars.load_many(create_df(spark, requests, LOAD_REQUESTS_SCHEMA))
    assert values(loaded_df, "request_id", "datetime") == [
        (0, parse_time(days[0])),
        (1, parse_time(days[2])),
        (2, parse_time(days[3])),
    ]


@pytest.mark.parametrize(
    "job", [Recorder, LiveOverview, RecordingSpans, LiveMinuteBars]
)
def test_rows_scanned_per_micro_batch_do_not_grow_during_day(
    spark, store, folder, monkeypatch, job
):
    scanned_counts = []
    read_extent = TimePartitionedTable.read_extent

    def spy_read_extent(table, extent):
        scanned_counts.append(count_scanned_rows(read_extent(table, extent)))
        return read_extent(table, extent)

    monkeypatch.setattr(TimePartitionedTable, "read_extent", spy_read_extent)
    streaming_job = (
        Recorder(store.ticks)
        if job is Recorder
        else job(folder / "live", ZONE, buckets=1)
    )
    for batch_id in range(4):
        ticks = [
            record(TICKS, f"09:3{batch_id}:{second:02d}", seq=60 * batch_id + second)
            for second in range(50)
        ]
        batch_df = create_df(
            spark, ticks, f"seq bigint, {TICKS.schema.toNullable().toDDL()}"
        )
        (streaming_job.record if job is Recorder else streaming_job.apply)(
            batch_df, batch_id
        )
    assert len(scanned_counts) == 4 and scanned_counts[-1] == scanned_counts[1] <= 50

    if job is not Recorder:
        log_table = streaming_job.logs["log"].table
        assert (
            len(list_data_files(log_table.folder)),
            streaming_job.compact(),
            len(list_data_files(log_table.folder)),
        ) == (4, 1, 1)
        assert log_table.read().count() == 200


def test_save_delete_and_scratch_scope_clean_up_own_temp_files(spark, store):
    shared_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    materialized_df = materialize(spark.range(1))
    paths_before = set(shared_dir.iterdir())
    store.ticks.save(create_df(spark, [record(TICKS, "09:30")], TICKS.schema))
    store.ticks.delete(("000001", "XA"))
    with scratch_scope():
        assert materialize(materialized_df).count() == 1
    assert set(shared_dir.iterdir()) == paths_before
