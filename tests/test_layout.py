"""Tests for the files that saves, loads and deletes read or rewrite, and for skew handling in query plans."""

from __future__ import annotations

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, udf

from tapeyard import BARS, TICKS, MarketStore
from tapeyard.operators.keyed import latest_per_key, lookup_join
from tapeyard.session import REWRITE_BYTES
from tapeyard.sources.files import materialize, get_shared_folder, staged
from tests.support import list_data_files, create_df, record, stop, values

DAYS = ["2024-01-02 09:30", "2024-01-03 09:30", "2024-01-04 09:30"]


@pytest.fixture
def ticks(spark, store):
    rows = [record(TICKS, ts, symbol=f"S{n}") for n in range(30) for ts in DAYS]
    store.ticks.save(
        create_df(spark, [*rows, record(TICKS, DAYS[0], symbol="rare")], TICKS.schema)
    )
    assert len(list_data_files(store.ticks.table.folder)) == 9
    return store.ticks


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_load_prunes_by_day_and_bucket_and_pushes_down_filters(ticks, capsys):
    loaded_df = ticks.load(("S1", "XA"), DAYS[1], DAYS[2]).select("last_price")
    assert len(loaded_df.inputFiles()) == 2
    plan = get_query_plan(loaded_df, capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(micros.*EqualTo\(symbol,S1\)", plan
    )
    assert "bid_price_1" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "period, files", [("hour", 3), ("day", 2), ("month", 1), ("year", 1)]
)
def test_load_returns_matching_rows_at_any_partition_granularity(
    spark, tmp_path, period, files
):
    timestamps = [
        "2023-12-31 23:59",
        "22:59",
        "23:00",
        "2024-01-03 00:00",
        "2024-01-03 01:59",
        "2024-01-03 02:00",
    ]
    history = MarketStore(spark, tmp_path, period=period).ticks
    history.restore(
        create_df(spark, [record(TICKS, ts) for ts in timestamps], TICKS.schema)
    )
    loaded_df = history.load(("000001", "XA"), "2024-01-02 23:00", "2024-01-03 01:59")
    assert (len(loaded_df.inputFiles()), loaded_df.count()) == (files, 3)


def test_daily_bar_load_skips_minute_bar_files(spark, store):
    rows = [
        record(BARS, ts, interval=interval) for ts in DAYS for interval in ("1m", "d")
    ]
    store.bars.save(create_df(spark, rows, BARS.schema))
    loaded_df = store.bars.load(("000001", "XA", "d"), DAYS[0], DAYS[2])
    assert (len(loaded_df.inputFiles()), loaded_df.count()) == (1, 3)


def test_save_rewrites_only_affected_partition(spark, ticks):
    files_before = list_data_files(ticks.table.folder)
    ticks.save(
        create_df(
            spark, [record(TICKS, DAYS[0], symbol="S1", last_price=2.0)], TICKS.schema
        )
    )
    assert len(files_before - list_data_files(ticks.table.folder)) == 1


def test_large_partition_is_rewritten_only_for_updates(spark, ticks, configure):
    configure({REWRITE_BYTES.name: 0})
    files_before = list_data_files(ticks.table.folder)
    rows = [
        record(TICKS, ts, symbol="S1", last_price=2.0)
        for ts in (DAYS[0], "2024-01-04 09:31")
    ]
    ticks.save(create_df(spark, rows, TICKS.schema))
    files_after = list_data_files(ticks.table.folder)
    assert [path.parent.parent.name for path in files_before - files_after] == [
        "period=20240102"
    ]
    assert len(files_after - files_before) == 2
    assert [
        row.last_price
        for row in ticks.load(("S1", "XA"), DAYS[0], "2024-02-01").collect()
    ] == [2, 1, 1, 2]


def test_delete_rewrites_only_partitions_containing_series(ticks):
    files_before = list_data_files(ticks.table.folder)
    assert ticks.delete(("rare", "XA")) == 1
    assert len(files_before - list_data_files(ticks.table.folder)) == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, configure):
    size_settings = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ]
    configure({f"spark.sql.adaptive.{setting}": "64k" for setting in size_settings})
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-02') AS datetime"
    store.ticks.save(
        spark.range(40_000).selectExpr(
            "'busy' AS symbol", "'XA' AS exchange", time_expr, "id AS seq"
        )
    )
    files = list_data_files(store.ticks.table.folder)
    assert len({path.parent for path in files}) == 1 < len(files)
    assert values(store.ticks.overview(), "count") == [(40_000,)]


def test_lookup_join_between_aggregations_uses_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000).selectExpr(
        "IF(id % 10 = 0, id % 1000, 0) AS key", "id"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    result = joined_df.groupBy("key").agg(
        count_if(col("id") == col("last")).alias("hits")
    )
    assert {row.hits for row in result.collect()} == {1}
    assert "skew=true" in get_query_plan(result, capsys)


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('a', 'x'), ('a', NULL) AS t(symbol, exchange)"
    )
    assert values(lookup_join(df, df, df.columns, "left_anti"), *df.columns) == [
        ("a", None)
    ]


def test_latest_per_key_deduplicates_before_shuffle(spark, capsys):
    latest_df = latest_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id"
    )
    assert re.search(r"row_number\(\), 1, Partial", get_query_plan(latest_df, capsys))


def test_intermediate_results_use_shared_folder_and_staged_files_are_removed(spark):
    materialized_df = materialize(spark.range(3))
    with staged(materialized_df) as staged_df:
        assert staged_df.count() == 3
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
    shared_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    assert files and all(
        shared_dir in path.parents and not path.exists() for path in files
    )
    assert materialized_df.count() == 3


def test_upsert_succeeds_after_task_retries(spark, ticks):
    @udf("double")
    def flaky_increment(price):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return price + 1

    ticks.table.upsert(
        ticks.table.read().withColumn("last_price", flaky_increment("last_price"))
    )
    assert values(ticks.read(), "last_price") == [(2.0,)] * 91


def test_append_ignores_uncommitted_files_from_killed_job(spark, store):
    df = create_df(spark, [record(TICKS, DAYS[0])], TICKS.schema)
    other_store = MarketStore(
        spark, f"{store.root.path}-twin", store.zone, store.buckets
    )
    other_store.ticks.restore(df)
    # Simulate the files Spark leaves behind when it is killed between task commit and job commit.
    task_dir = (
        Path(store.ticks.table.folder.path)
        / "_temporary"
        / "0"
        / "task_202401020930_0001_m_000000"
    )
    shutil.copytree(other_store.ticks.table.folder.path, task_dir)
    store.reopened().ticks.restore(df)
    assert store.ticks.count() == 1


def test_rejects_store_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        MarketStore(spark, tmp_path / "market[1]")
    assert not any(tmp_path.iterdir())


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=spark_conf)).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_uses_local_folder_without_setting_checkpoint_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=stop
    )
    assert get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    ).path.startswith("file:")


def test_save_fails_and_preserves_corrupt_file_despite_ignore_corrupt_files(
    spark, store, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": True})
    store.ticks.restore(create_df(spark, [record(TICKS, "09:30")], TICKS.schema))
    (path,) = list_data_files(store.ticks.table.folder)
    path.write_bytes(b"damage made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.ticks.save(create_df(spark, [record(TICKS, "09:31")], TICKS.schema))
    assert list_data_files(store.ticks.table.folder) == {path}
