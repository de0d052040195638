"""Tests for partition rewrites: how much data is shuffled and which rows are retained."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit

from tapeyard import TICKS
from tapeyard.operators.sizing import estimate_range_partitions
from tapeyard.operators.validation import conform_to_schema
from tapeyard.plans.storage import saves
from tapeyard.sources import table as tables
from tapeyard.sources.table import TimePartitionedTable
from tapeyard.store import history as histories
from tapeyard.store import ingest
from tapeyard.store.ingest import save_feed, validate_feed
from tapeyard.store.replica import Replica
from tapeyard.streaming.recorder import Recorder
from tests.snapshots import write_snapshot
from tests.support import (
    ZONE,
    assert_same_rows,
    list_data_files,
    create_df,
    record,
    sent,
    values,
)

NUM_ROWS = 30_000


def make_noisy_ticks(spark, num_rows: int, seconds_apart: int = 1):
    """Generate one tick series with `volume` as the row index and pseudorandom prices to increase file size."""
    time_expr = f"timestampadd(SECOND, id * {seconds_apart}, TIMESTAMP_NTZ '2024-01-02') AS datetime"
    price_exprs = [
        f"xxhash64(id, '{name}') AS {name}"
        for name in TICKS.values
        if "_price_" in name
    ]
    ticks_df = spark.range(num_rows).selectExpr(
        "'000001' AS symbol",
        "'XA' AS exchange",
        time_expr,
        "id AS volume",
        *price_exprs,
    )
    return conform_to_schema(ticks_df, TICKS, ZONE)


def sum_plan_metric(metric_name: str, plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return sum_plan_metric(metric_name, plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return sum_plan_metric(metric_name, plan.plan())
    node_metric = plan.metrics().get(metric_name)
    children = plan.children()
    children_total = sum(
        sum_plan_metric(metric_name, children.apply(i)) for i in range(children.size())
    )
    return children_total + (
        node_metric.get().value() if node_metric.isDefined() else 0
    )


@pytest.fixture
def ticks(spark, store):
    store.ticks.restore(make_noisy_ticks(spark, NUM_ROWS))
    store.ticks.rebuild_overview()
    return store.ticks


@pytest.fixture
def shuffled(ticks, monkeypatch, configure):
    """Record the number of rows shuffled by each subsequent data write, with automatic broadcast joins disabled."""
    counts = []
    original_write = TimePartitionedTable.write_arranged

    def write_spy(table, arranged_df, mode):
        execution = arranged_df._jdf.queryExecution()
        execution.toRdd().count()
        counts.append(
            sum_plan_metric("shuffleRecordsWritten", execution.executedPlan())
        )
        original_write(table, arranged_df, mode)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(TimePartitionedTable, "write_arranged", write_spy)
    return counts


def test_streaming_upserts_do_not_shuffle_large_files_or_accumulate_small_files(
    spark, ticks, shuffled
):
    batches = [[0, 63, 64], [63, 2047, 2048], [65, NUM_ROWS - 1]]
    for batch_id, seconds in enumerate(batches):
        timestamps = {
            n: f"{n // 3600:02d}:{n // 60 % 60:02d}:{n % 60:02d}" for n in seconds
        }
        rows = [
            sent(TICKS, batch_id * NUM_ROWS + n, ts, volume=n, last_price=batch_id + 1)
            for n, ts in timestamps.items()
        ]
        Recorder(ticks).record(create_df(spark, rows, TICKS.feed_schema), batch_id)
    corrected = values(ticks.read().filter("last_price > 0"), "volume", "last_price")
    assert corrected == [
        (0, 1),
        (63, 2),
        (64, 1),
        (65, 3),
        (2047, 2),
        (2048, 2),
        (NUM_ROWS - 1, 3),
    ]
    assert values(ticks.read(), "volume") == [(n,) for n in range(NUM_ROWS)]
    assert len(shuffled) == 3 and max(shuffled) < 20
    assert len(list_data_files(ticks.table.folder)) == 2


def test_chunked_rewrite_can_read_from_target_table(
    spark, store, as_if_huge, monkeypatch
):
    monkeypatch.setattr(tables, "_PORTION_BYTES", 0)
    store.ticks.restore(make_noisy_ticks(spark, 72, seconds_apart=3600))
    table = store.ticks.table
    table.upsert(
        table.read().filter("volume % 5 = 0").withColumn("last_price", lit(1.0))
    )
    assert values(table.read(), "volume", "last_price") == [
        (n, n % 5 == 0) for n in range(72)
    ]


def test_delete_and_replication_do_not_shuffle_large_files(
    spark, store, ticks, shuffled, tmp_path
):
    ticks.append_new(make_noisy_ticks(spark, 5).withColumn("symbol", lit("gone")))
    assert ticks.table.bucket_of("gone", "XA") == ticks.table.bucket_of("000001", "XA")
    target = store.twin_at(tmp_path / "copy").ticks
    replica = Replica(ticks, target)
    replica.update()
    assert ticks.delete(("gone", "XA")) == 5
    diff_df = replica.differences()
    assert [(row.symbol, row.change) for row in diff_df.collect()] == [
        ("gone", "delete")
    ] * 5
    assert (
        sum_plan_metric(
            "shuffleBytesWritten", diff_df._jdf.queryExecution().executedPlan()
        )
        < 2 * NUM_ROWS * 50
    )
    replica.update()
    assert_same_rows(target.read(), make_noisy_ticks(spark, NUM_ROWS))
    assert len(shuffled) == 4 and max(shuffled) < 20


def test_replica_diff_detects_null_position_and_ignores_sign_of_zero_and_nan(
    spark, store, tmp_path
):
    old = {
        "moved": {"bid_price_2": 5.0},
        "nan": {"volume": math.nan},
        "zero": {"volume": 0.0},
        "text": {"name": "a"},
    }
    new = {
        "moved": {"bid_price_3": 5.0},
        "nan": {"volume": -math.nan},
        "zero": {"volume": -0.0},
        "text": {"name": "A"},
    }
    target = store.twin_at(tmp_path / "copy").ticks
    for history, rows in ((store.ticks, new), (target, old)):
        history.restore(
            create_df(
                spark,
                [
                    record(TICKS, "09:30", symbol=symbol, **rows[symbol])
                    for symbol in rows
                ],
                TICKS.schema,
            )
        )
    diff_df = Replica(store.ticks, target).differences()
    assert values(diff_df, "symbol", "change") == [
        ("moved", "update"),
        ("text", "update"),
    ]


def test_resumed_save_shuffles_only_incoming_rows_and_creates_no_duplicates(
    spark, store, ticks, shuffled
):
    rows = [
        sent(TICKS, 1, "00:00:07", volume=7.0),
        sent(TICKS, 2, "23:00", volume=NUM_ROWS),
    ]
    feed_df = create_df(spark, rows, TICKS.feed_schema)
    ticks.write_rows(validate_feed(ticks, feed_df, None)[0], "seq")
    assert values(ticks.overview(), "count") == [(NUM_ROWS,)]
    save_feed(store.reopened().ticks, feed_df)
    assert values(ticks.overview(), "count") == [(NUM_ROWS + 1,)]
    assert values(ticks.read(), "volume", "last_price") == [
        (n, n in (7, NUM_ROWS)) for n in range(NUM_ROWS + 1)
    ]
    assert len(shuffled) == 2 and max(shuffled) < 20


def test_resumed_save_does_not_rewrite_stored_ticks(spark, tmp_path, monkeypatch):
    file_listings = []

    def save_feed_spy(ticks, *args):
        file_listings.append(set(list_data_files(ticks.table.folder)))
        save_feed(ticks, *args)
        file_listings.append(set(list_data_files(ticks.table.folder)))

    monkeypatch.setattr(saves, "save_feed", save_feed_spy)
    snapshot = write_snapshot(
        tmp_path,
        tick_data=[record(TICKS, "09:30"), record(TICKS, "09:31")],
        tick_feed=[
            sent(TICKS, 1, "09:31", volume=math.nan),
            sent(TICKS, 2, "09:32"),
            sent(TICKS, 3, "09:32"),
        ],
        exchanges=[{"exchange": "XA", "time_zone": ZONE}],
    )
    assert values(
        saves.resume_interrupted_tick_save(spark, snapshot), "count_at_stop", "count"
    ) == [(2, 3)]
    assert len(file_listings) == 2 and file_listings[0] == file_listings[1]


@pytest.mark.parametrize("save_bytes", [64 << 20, 1000], ids=["small", "bulk"])
def test_journal_with_reused_sequence_numbers_upserts_all_changed_rows(
    spark, store, configure, save_bytes
):
    configure({"spark.tapeyard.saveBytes": save_bytes, "spark.tapeyard.mergeBytes": 0})
    old = [
        {},
        {"bid_price_2": 5.0},
        {"volume": 0.0},
        {"name": "a"},
        {"ask_price_5": 1.0},
    ]
    new = [{}, {"bid_price_3": 5.0}, {"volume": -0.0}, {"name": "A"}, {}, {}]
    for journal in (old, new):
        rows = [
            sent(TICKS, seq, f"09:3{seq}", **overrides)
            for seq, overrides in enumerate(journal)
        ]
        save_feed(store.ticks, feed_df := create_df(spark, rows, TICKS.feed_schema))
    expected_df = validate_feed(store.ticks, feed_df, None)[0].select(TICKS.columns)
    assert sorted(map(repr, store.ticks.read().collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert values(store.ticks.overview(), "count") == [(6,)]


@pytest.mark.parametrize("rows", [8_000, 32_000])
def test_task_size_stays_bounded_as_save_size_grows(
    spark, store, configure, monkeypatch, rows
):
    rows_per_task = 1_000
    materialized_counts = []
    original_materialize = histories.materialize

    def read_row_counts(files) -> list[int]:
        return [
            pq.read_metadata(str(path).removeprefix("file://")).num_rows
            for path in files
        ]

    def materialize_spy(*args):
        materialized_df = original_materialize(*args)
        materialized_counts.extend(read_row_counts(materialized_df.inputFiles()))
        return materialized_df

    configure(
        {
            "spark.tapeyard.saveBytes": 400 * rows_per_task,
            "spark.tapeyard.mergeBytes": 0,
        }
    )
    monkeypatch.setattr(histories, "materialize", materialize_spy)
    ticks = store.ticks
    ticks.restore(make_noisy_ticks(spark, rows).coalesce(1))
    assert (
        max(read_row_counts(list_data_files(ticks.table.folder))) < 1.5 * rows_per_task
    )
    updates_df = make_noisy_ticks(spark, rows * 3 // 2).filter(
        col("volume") >= rows // 2
    )
    ticks.commit(
        updates_df.withColumns({"last_price": lit(1.0), "seq": col("volume")}), "seq"
    )
    written_files = (
        ticks.read()
        .filter("last_price = 1")
        .select(input_file_name())
        .distinct()
        .collect()
    )
    written_counts = read_row_counts(file for (file,) in written_files)
    assert (
        sum(materialized_counts) == sum(written_counts) == rows
        and max(materialized_counts + written_counts) < 1.5 * rows_per_task
    )
    assert values(ticks.read(), "volume", "last_price") == [
        (n, n >= rows // 2) for n in range(rows * 3 // 2)
    ]


def test_large_file_is_splittable_by_row_group(spark, store):
    time_expr = expr(
        "timestampadd(MILLISECOND, bigint(volume), TIMESTAMP_NTZ '2024-01-02')"
    )
    store.ticks.restore(
        make_noisy_ticks(spark, 120_000).withColumn("datetime", time_expr)
    )
    (file,) = list_data_files(store.ticks.table.folder)
    assert pq.read_metadata(file).num_row_groups == 2


def test_feed_validation_shuffles_only_when_rejected_batches_exceed_broadcast_limit(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        sent(TICKS, 1, "09:30") | {"batch_id": 1},
        sent(TICKS, 2, "09:31") | {"batch_id": 2, "volume": None},
    ]

    def validate_and_detect_shuffle() -> list[tuple[list[int], bool]]:
        results = []
        for df in validate_feed(
            store.ticks, create_df(spark, rows, TICKS.feed_schema), None
        ):
            seqs = [row.seq for row in df.collect()]
            results.append(
                (
                    seqs,
                    sum_plan_metric(
                        "shuffleRecordsWritten", df._jdf.queryExecution().executedPlan()
                    )
                    > 0,
                )
            )
        return results

    assert validate_and_detect_shuffle() == [([1], False), ([2], False)]
    monkeypatch.setattr(ingest, "_BROADCAST_BATCHES", 0)
    assert validate_and_detect_shuffle() == [([1], True), ([2], True)]


def test_range_partitions_reach_max_size_before_exceeding_bypass_merge_threshold(
    spark, configure
):
    row_bytes = 56
    configure(
        {
            "spark.tapeyard.saveBytes": row_bytes,
            "spark.tapeyard.sortBytes": 6 * row_bytes,
        }
    )
    assert [
        estimate_range_partitions(spark.range(n)) for n in (0, 150, 500, 1200, 6000)
    ] == [0, 150, 200, 200, 1000]
