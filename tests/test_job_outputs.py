"""Tests for the output that jobs write under `root`, and for idempotent reruns against the same `root`."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import col, lit

from tapeyard import BARS, MarketStore
from tapeyard.operators.overview import describe_series, detect_drift
from tapeyard.plans import discover_jobs
from tapeyard.records import KINDS
from tapeyard.sources.snapshot import Snapshot
from tapeyard.store.quarantine import Quarantine
from tests.support import assert_same_rows, list_data_files, data_folder, values

JOBS = discover_jobs()
JOBS_WITH_OUTPUT = sorted(
    name for name, job in JOBS.items() if "root" in inspect.signature(job).parameters
)


def test_resampled_intervals_share_one_store_with_accurate_overview(spark, tmp_path):
    job_by_interval = {
        "1m": "ticks_to_minute_bars",
        "1h": "minute_to_hour_bars",
        "d": "minute_to_trading_day_bars",
    }
    results = {
        interval: JOBS[name](spark, data_folder("sf0.001"), tmp_path)
        for interval, name in job_by_interval.items()
    }
    bars = MarketStore(spark, tmp_path, read_only=True).bars
    for interval, result in results.items():
        assert_same_rows(
            bars.read().filter(col("interval") == interval), result.select(BARS.columns)
        )
    assert_same_rows(
        bars.overview_table.read(), describe_series(bars.read(), BARS.series)
    )


@pytest.mark.parametrize("name", ["overview_append", "overview_refresh"])
def test_updated_overviews_are_written(spark, awkward_snapshot, tmp_path, name):
    result = JOBS[name](spark, awkward_snapshot, tmp_path)
    store = MarketStore(spark, tmp_path, read_only=True)
    for kind in KINDS:
        expected_df = result.filter(col("kind") == kind.name).select(
            kind.overview_schema.names
        )
        assert_same_rows(store[kind].overview_table.read(), expected_df)


def test_feed_save_recounts_changed_series_and_can_be_rerun(
    spark, awkward_snapshot, tmp_path
):
    first_result = JOBS["save_bars"](spark, awkward_snapshot, tmp_path).toArrow()
    bars = MarketStore(spark, tmp_path).bars
    snapshot = Snapshot(spark, awkward_snapshot)
    assert not Quarantine(bars, "refused_batches").read().isEmpty()
    changed_df = (
        bars.read()
        .exceptAll(snapshot.data(BARS))
        .join(snapshot.overview(BARS), BARS.series, "left_semi")
    )
    drift_df = detect_drift(bars.overview_table.read(), bars.read(), BARS.series).join(
        changed_df, BARS.series, "left_semi"
    )
    assert set(values(drift_df, col("listed_count") == col("true_count"))) == {(True,)}
    assert_same_rows(JOBS["save_bars"](spark, awkward_snapshot, tmp_path), first_result)


def read_output_tables(root: Path) -> dict:
    """Read all data, overview, archive, quarantine and streaming output tables under `root` without Spark."""
    patterns = (
        "*_data",
        "*_overview",
        "*_archive",
        "quarantine/*",
        "quotes",
        "tallies",
        "bars",
        "checks",
    )
    tables = {}
    for path in (path for pattern in patterns for path in root.rglob(pattern)):
        dataset = ds.dataset(path, partitioning="hive")
        row_filter = (
            ds.field("reason").is_valid() if "reason" in dataset.schema.names else None
        )
        tables[path] = dataset.to_table(
            [name for name in dataset.schema.names if name != "micro_batch"], row_filter
        )
    return tables


@pytest.fixture(scope="class")
def runs(request, spark, tmp_path_factory):
    """Run each selected job twice, capturing its result and output tables after each run. Jobs run concurrently."""

    def run_twice(name: str, root: Path) -> list[tuple]:
        return [
            (
                JOBS[name](spark, data_folder("sf0.001"), root).toArrow(),
                read_output_tables(root),
            )
            for _ in range(2)
        ]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_twice, name, tmp_path_factory.mktemp("root"))
            for name in selected_jobs
        }


class TestSecondRun:
    # These jobs report the state they found or the changes they made, so their results differ on a rerun.
    REPORTS = {
        "create_store",
        "delete_bars",
        "delete_ticks",
        "enforce_exchange_list",
        "purge_idle_series",
    }
    REPORTS |= {
        "resume_interrupted_tick_save",
        "save_beside_recorder",
        "sync_read_replica",
    }

    @pytest.mark.parametrize("name", JOBS_WITH_OUTPUT)
    def test_job_is_idempotent(self, runs, name):
        (first_result, tables_before), (second_result, tables_after) = runs[
            name
        ].result()
        if name not in self.REPORTS:
            assert_same_rows(second_result, first_result)
        assert tables_before.keys() == tables_after.keys()
        for path in tables_before:
            # If a series is missing from the overview, a save counts only incoming rows. A rerun adds the stored rows.
            if not (
                name in ("save_bars", "save_ticks") and path.name.endswith("_overview")
            ):
                assert_same_rows(tables_after[path], tables_before[path])


def test_read_jobs_do_not_modify_existing_store(spark, tmp_path):
    folder = data_folder("sf0.001")
    snapshot = Snapshot(spark, folder)
    store = MarketStore(spark, tmp_path, snapshot.zone, buckets=1)
    for kind in KINDS:
        store[kind].save(snapshot.data(kind).withColumn("volume", lit(-7.0)))
    paths_before = set(tmp_path.rglob("*"))
    for name in ("load_bars", "load_ticks", "load_many_bars", "load_many_ticks"):
        assert set(values(JOBS[name](spark, folder, tmp_path), "volume")) == {(-7.0,)}
    assert_same_rows(
        JOBS["list_tick_overview"](spark, folder, tmp_path), store.ticks.overview()
    )
    assert set(tmp_path.rglob("*")) == paths_before
    JOBS["rebuild_bar_overview"](spark, folder, tmp_path)
    assert list_data_files(store.bars.table.folder) < paths_before
