"""End-to-end CLI tests: creating a store, then writing, reading and deleting its data."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tapeyard import BARS, MarketStore
from tapeyard.cli import main
from tests.support import ZONE, create_arrow_table, data_folder, record, sent, values


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_store_lifecycle(spark, run, tmp_path):
    store_dir = tmp_path / "store"
    series = ["000001", "XA", "1m"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        create_arrow_table([record(BARS, "09:30")], BARS.schema),
        tmp_path / "bars.parquet",
    )
    (tmp_path / "bars.json").write_text(
        json.dumps(record(BARS, "09:31", volume=2), default=str)
    )
    pq.write_table(
        create_arrow_table([sent(BARS, 1, "09:32", volume=3.0)], BARS.feed_schema),
        input_dir / "feed.parquet",
    )

    run("create", store_dir, "--zone", ZONE, "--buckets", 2, "--exchanges", "XB")
    run("allow", store_dir, "XA")
    run("save", store_dir, "bars", tmp_path / "bars.parquet", "--exchanges", "XA")
    run("import", store_dir, "bars", tmp_path / "bars.json")
    run("record", store_dir, "bars", input_dir)
    run(
        "load",
        store_dir,
        "bars",
        *series,
        "--start",
        "2024-01-02",
        "--end",
        "2024-01-03",
        "--output",
        tmp_path / "out",
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "volume") == [
        (1,),
        (2,),
        (3,),
    ]
    assert "3|2024-01-02 09:30:00|2024-01-02 09:32:00" in run(
        "overview", store_dir, "bars", "--rebuild"
    )
    run("export", store_dir, tmp_path / "csv")
    assert len(list((tmp_path / "csv").rglob("*.csv"))) == 1
    assert run("compact", store_dir, "bars") == "compacted 1 partitions\n"
    run("sync", store_dir, tmp_path / "copy")
    assert MarketStore(spark, tmp_path / "copy", read_only=True).bars.count() == 3
    assert run("unlock", store_dir) == "revoked nothing\n"
    assert run("archive", store_dir) == "the store has no ticks\n"
    assert run("delete", store_dir, "bars", *series) == "deleted 3 bars\n"


def test_lists_jobs_and_persists_job_output_under_root(spark, run, tmp_path):
    assert "save_correct_load_bars" in run("jobs")
    assert "series_count" in run(
        "run", "save_correct_load_bars", data_folder("sf0.001"), "--root", tmp_path
    )
    assert MarketStore(spark, tmp_path).bars.count() > 0


@pytest.mark.parametrize(
    "arguments",
    [
        ["overview", "{}", "bars"],
        ["run", "nothing", "{}"],
        ["run", "count_rows", "{}", "--root", "x"],
    ],
)
def test_invalid_arguments_exit_with_error_and_create_nothing(
    run, tmp_path, capsys, arguments
):
    with pytest.raises(SystemExit, match="1"):
        run(*(argument.format(tmp_path / "missing") for argument in arguments))
    assert capsys.readouterr().err.startswith("tapeyard: ")
    assert not (tmp_path / "missing").exists()
