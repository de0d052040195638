"""File layout, crash recovery and idempotency tests for compaction, archiving, CSV export and sweep extracts."""

from __future__ import annotations

import csv
import math
import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tapeyard import BARS, TICKS, MarketStore
from tapeyard.sources.csv_files import read_bars_csv, write_bars_csv
from tapeyard.sources.extracts import SweepExtracts
from tapeyard.sources.table import Table
from tapeyard.store.upkeep import open_archive, compact, downsample_old_ticks
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_time,
    list_data_files,
    create_df,
    record,
    stop,
    values,
)

IGNORE_SUCCESS_MARKERS = shutil.ignore_patterns("*_SUCCESS*")


@pytest.fixture
def recorded(spark, store):
    """Append ticks to the store in three batches with overlapping time ranges and return all of them."""
    rows = [
        record(
            TICKS,
            "09:00",
            symbol=f"S{n % 7}",
            datetime=parse_time("23:00") + timedelta(seconds=8 * n),
            volume=float(n),
        )
        for n in range(900)
    ]
    for batch_index in range(3):
        store.ticks.append_new(create_df(spark, rows[batch_index::3], TICKS.schema))
    return create_df(spark, rows, TICKS.schema)


def keys_in(path: Path) -> list[tuple]:
    return [
        tuple(row.values()) for row in pq.ParquetFile(path).read(TICKS.key).to_pylist()
    ]


class TestCompaction:
    def test_writes_one_sorted_file_per_small_partition_and_is_idempotent(
        self, store, recorded
    ):
        partitions = {path.parent for path in list_data_files(store.ticks.table.folder)}
        assert compact(store.ticks) == len(partitions)
        files = list_data_files(store.ticks.table.folder)
        assert len(files) == len(partitions)
        assert all(keys_in(path) == sorted(keys_in(path)) for path in files)
        assert_same_rows(store.ticks.read(), recorded)
        assert (
            compact(store.ticks) == 0
            and list_data_files(store.ticks.table.folder) == files
        )

    def test_splits_large_partition_into_disjoint_key_ranges(self, spark, store):
        rows = [
            record(TICKS, "09:00", datetime=parse_time("09:00") + timedelta(seconds=n))
            for n in range(600)
        ]
        for batch_index in range(6):
            store.ticks.append_new(create_df(spark, rows[batch_index::6], TICKS.schema))
        total_bytes = sum(
            path.stat().st_size for path in list_data_files(store.ticks.table.folder)
        )
        assert compact(store.ticks, file_bytes=total_bytes * 2 // 3) == 1
        earlier_keys, later_keys = sorted(
            map(keys_in, list_data_files(store.ticks.table.folder))
        )
        assert [key[-1] for key in earlier_keys + later_keys] == [
            row["datetime"] for row in rows
        ]

    def test_respects_per_task_sort_limit_even_with_small_files(
        self, spark, store, configure
    ):
        configure(
            {"spark.tapeyard.sortBytes": 40_000, "spark.sql.shuffle.partitions": 1}
        )
        times = [
            parse_time("09:00") + timedelta(day, n)
            for day, size in enumerate([300, 80, 80, 80])
            for n in range(size)
        ]
        rows = [record(TICKS, "09:00", datetime=time) for time in times]
        for batch_index in range(4):
            store.ticks.append_new(create_df(spark, rows[batch_index::4], TICKS.schema))
        assert compact(store.ticks) == 4
        files = list_data_files(store.ticks.table.folder)
        rows_per_task = Counter()
        for path in files:
            rows_per_task[path.name] += len(keys_in(path))
        assert (
            len(files) == 6
            and max(rows_per_task.values()) * 8 * len(TICKS.columns) <= 40_000
        )
        assert [
            key[-1] for keys in sorted(map(keys_in, files)) for key in keys
        ] == times
        assert compact(store.ticks) == 0

    @pytest.mark.parametrize(
        "is_swapping", [False, True], ids=["while writing", "while swapping"]
    )
    def test_recovers_from_crash_without_data_loss(
        self, spark, store, recorded, tmp_path, is_swapping
    ):
        shutil.copytree(store.root.path, tmp_path / "twin")
        compact(MarketStore(spark, tmp_path / "twin").ticks)

        # Simulate a crash: Spark leaves the new partitions in its staging directory, partially written or committed.
        table_dir = Path(store.ticks.table.folder.path)
        staging_dir = shutil.copytree(
            tmp_path / "twin" / "tick_data",
            table_dir / ".spark-staging-1",
            ignore=IGNORE_SUCCESS_MARKERS,
        )
        first_partition = min(staging_dir.glob("period=*/bucket=*"))
        if is_swapping:
            (staging_dir / "_SUCCESS").touch()
            shutil.rmtree(table_dir / first_partition.relative_to(staging_dir))
            with pytest.raises(PermissionError, match="needs a writer"):
                store.reopened(read_only=True)
        else:
            next(first_partition.glob("*.parquet")).write_bytes(
                b"cut short, made up for the test"
            )

        compact(store.reopened().ticks)
        assert_same_rows(store.reopened(read_only=True).ticks.read(), recorded)
        store.ticks.delete(("S0", "XA"))
        assert store.reopened().ticks.count(("S0", "XA")) == 0


@pytest.mark.parametrize("period", ["hour", "month"])
def test_archiving_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch, period
):
    store = MarketStore(spark, tmp_path, buckets=2, period=period)
    archived_times = ["23:59:00", "23:59:30"]
    retained_times = [
        "23:58:59",
        "23:59:59.999999",
        "2024-01-03",
        "2024-01-03 00:00:01",
        "2024-01-10 15:00",
    ]
    store.ticks.save(
        create_df(
            spark,
            [record(TICKS, time) for time in archived_times + retained_times],
            TICKS.schema,
        )
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "overwrite", stop)
        downsample_old_ticks(store.ticks)
    assert (store.ticks.count(), open_archive(store.ticks).read().count()) == (7, 2)

    for _ in range(2):
        assert downsample_old_ticks(store.ticks) == parse_time("2024-01-03")
        assert values(store.ticks.read(), "datetime") == [
            (parse_time(time),) for time in retained_times
        ]
        assert values(open_archive(store.ticks).read(), "datetime") == [
            (parse_time(time),) for time in archived_times
        ]
        assert values(store.ticks.overview(), "count") == [(5,)]


def test_downsampling_rejects_bars(store):
    with pytest.raises(ValueError, match="only ticks"):
        downsample_old_ticks(store.bars)


class TestCsvExport:
    TEXT = st.text(st.sampled_from(list("a0 ,\"'\\#\t\n\r\x00\ufeff豆😀")), max_size=5)

    @settings(max_examples=3)
    @given(st.dictionaries(TEXT, st.floats(), min_size=60))
    @example(
        {
            "": math.nan,
            '""': math.inf,
            " 007 ": -math.inf,
            "a\r\nb": 5e-324,
            "NaN": -0.0,
            "null": 1.797e308,
        }
    )
    def test_strings_and_doubles_round_trip_exactly(self, spark, folder, volumes):
        rows = [
            record(
                BARS,
                "2024-03-10 02:30:00.000001",
                symbol=symbol,
                volume=volumes[symbol],
            )
            for symbol in volumes
        ]
        write_bars_csv(create_df(spark, rows, BARS.schema), folder)
        actual_df = read_bars_csv(folder)
        assert_same_rows(actual_df, create_df(spark, rows, BARS.schema))
        assert {row.symbol: row.volume.hex() for row in actual_df.collect()} == {
            s: v.hex() for s, v in volumes.items()
        }

    def test_overwrites_previous_export_and_preserves_unrelated_files(
        self, spark, folder, tmp_path
    ):
        (tmp_path / "notes.txt").write_text("not part of the export")
        old_rows = [
            record(BARS, "08:00", exchange=code) for code in ["XA", "X/B %", ""]
        ]
        new_rows = [
            record(BARS, time, symbol=symbol)
            for time in ("09:31", "09:30")
            for symbol in ('b,"', "a")
        ]
        for rows in (old_rows, new_rows):
            write_bars_csv(create_df(spark, rows, BARS.schema), folder)
            assert_same_rows(read_bars_csv(folder), create_df(spark, rows, BARS.schema))
        assert (tmp_path / "notes.txt").exists()

        (path,) = (tmp_path / "exchange_code=XA" / "interval_code=1m").glob("*.csv")
        header, *lines = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert header == BARS.columns
        expected_order = [
            (symbol, time) for symbol in ("a", 'b,"') for time in ("09:30", "09:31")
        ]
        assert [(line[0], line[2][11:16]) for line in lines] == expected_order


def test_each_sweep_reads_its_own_extract_in_order(spark, folder):
    extracts = SweepExtracts(folder / "extracts")
    extracts.write(
        spark.range(200).selectExpr(
            "id % 10 - 5 AS sweep_id", "20 - id DIV 10 AS position"
        ),
        shards=4,
    )
    assert [tuple(row) for row in extracts.read(-3).collect()] == [
        (-3, position) for position in range(1, 21)
    ]
    assert extracts.read().count() == 200
