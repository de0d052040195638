"""Tests for quarantining and overview consistency in feed and JSON ingest, journal replay and time zone conversion."""

from __future__ import annotations

import json
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tapeyard import BARS, TICKS, MarketStore
from tapeyard.operators.overview import describe_series
from tapeyard.plans.storage.saves import create_store
from tapeyard.sources import json_lines
from tapeyard.sources.json_lines import ordinary_line, parse_lines, read_lines
from tapeyard.sources.snapshot import DELETE_REQUESTS_SCHEMA
from tapeyard.store.history import History
from tapeyard.store.ingest import copy_from_zone, import_lines, save_feed
from tapeyard.store.quarantine import Quarantine
from tapeyard.store.replay import JournalReplay
from tests.snapshots import write_snapshot
from tests.support import (
    ZONE,
    Stopped,
    create_arrow_table,
    assert_same_rows,
    parse_time,
    create_df,
    record,
    sent,
    stop,
    values,
)


def make_json_line(**fields) -> str:
    return json.dumps(
        {"symbol": "A", "exchange": "XA", "datetime": "2024-01-02 09:30:00"} | fields
    )


def assert_overview_matches_data(history: History) -> None:
    assert_same_rows(
        history.overview_table.read(),
        describe_series(history.read(), history.kind.series),
    )


def test_batch_with_invalid_row_is_quarantined_in_full_exactly_once(spark, store):
    rows = [
        sent(BARS, 1, "09:30"),
        sent(BARS, 2, "09:31"),
        sent(BARS, 3, "09:32", batch_id=2, volume=None),
    ]
    for _ in range(2):
        save_feed(
            store.bars, create_df(spark, rows, BARS.feed_schema), ["XA"], delivery="007"
        )
    assert values(store.bars.read(), "datetime") == [(parse_time("09:30"),)]
    quarantined = values(
        Quarantine(store.bars, "refused_batches").read(),
        "seq",
        "invalid_seq",
        "reason",
        "delivery",
    )
    assert quarantined == [(2, 3, "null volume", "007"), (3, 3, "null volume", "007")]
    assert_overview_matches_data(store.bars)


def test_reports_rejection_reason_for_each_invalid_line(spark):
    # Synthetic, deliberately malformed lines.
    expected_reasons = {
        make_json_line(
            volume="1.5e3", Volume="n/a", bid_price_2=None, extra={"volume": None}
        ): None,
        make_json_line(volume="Infinity"): "unreadable volume",
        make_json_line(volume=None): "null volume",
        make_json_line(volume="1,000"): "unreadable volume",
        make_json_line(volume=True): "unreadable volume",
        make_json_line(bid_price_2="n/a"): "unreadable bid_price_2",
        make_json_line(symbol=1): "unreadable symbol",
        make_json_line(symbol="\ud800"): "unreadable symbol",
        make_json_line(symbol=""): "empty symbol",
        make_json_line(name=None): "null name",
        make_json_line(exchange="xa"): "unknown exchange",
        make_json_line(datetime="2024-02-30 09:30:00"): "unreadable datetime",
        make_json_line(localtime="2024-01-02 09:30:00Z"): "unreadable localtime",
        "{}": "null symbol",
        make_json_line(extra=math.nan): "not one JSON object",
        "[" * 100_000: "not one JSON object",
        **dict.fromkeys(
            [
                None,
                "",
                "7",
                make_json_line()[:-1],
                make_json_line() + "x",
                make_json_line() * 2,
                f"[{make_json_line()}]",
            ],
            "not one JSON object",
        ),
    }
    lines_df = create_df(
        spark,
        [{"n": n, "payload": payload} for n, payload in enumerate(expected_reasons)],
        "n int, payload string",
    )
    parsed_df = parse_lines(lines_df, TICKS, ZONE, ["XA"])
    assert values(parsed_df, "n", "reason") == list(
        enumerate(expected_reasons.values())
    )
    assert values(
        parsed_df.filter("reason IS NULL"), "volume", "turnover", "name", "bid_price_2"
    ) == [(1500, 0, "", None)]


def test_quoted_and_unquoted_numbers_are_parsed_exactly(spark):
    numbers = [
        "-0.0",
        "0.1234567890123456789012",
        "123456789012345678901234567890",
        "1.797e308",
        "1e999",
        "5E-324",
    ]
    literals = [literal for number in numbers for literal in (number, f'"{number}"')]
    rows = [
        {"n": n, "payload": make_json_line(volume="?").replace('"?"', literal)}
        for n, literal in enumerate(literals)
    ]
    parsed_df = parse_lines(
        create_df(spark, rows, "n int, payload string"), TICKS, ZONE, None
    )
    assert [volume.hex() for _, volume in values(parsed_df, "n", "volume")] == [
        float(n.strip('"')).hex() for n in literals
    ]


def test_native_fast_path_handles_simple_lines_and_matches_python_parser(
    spark, monkeypatch
):
    # Synthetic lines, both well-formed and deliberately malformed.
    rng = random.Random(0)
    names = [
        "volume",
        "bid_price_2",
        "name",
        "symbol",
        "localtime",
        "Volume",
        "",
        "vol\\u0075me",
    ]
    literals = [
        *'-0 -0.0 1e999 01 1. +1 12 "12" "1e-3" "0x1" "" null true [] {} NaN'.split(),
        "9" * 2000,
    ]
    literals += [r'"\u00e9\n\""', r'"\ud83d\ude00"', r'"\x"', '"豆😀"', '"\t"']
    members = [
        f'"{name}":{rng.choice(["", " "])}{value}'
        for name in names
        for value in literals
    ]
    payloads = [f"{make_json_line()[:-1]}, {member}}}" for member in members]
    suffixes = ["}", ",}", "} ", "}x"] * 300
    payloads += [
        make_json_line()[:-1] + ",".join(["", *rng.sample(members, 2)]) + suffix
        for suffix in suffixes
    ]
    simple_payloads = [
        make_json_line(),
        make_json_line(
            volume="1.5e3", name='say "é"', bid_price_2=None, localtime=None, extra=True
        ),
    ]
    rows = [
        {"n": n, "payload": text} for n, text in enumerate(simple_payloads + payloads)
    ]
    lines_df = create_df(spark, rows, "n int, payload string")
    assert (
        values(
            lines_df.filter("n < 2"), ordinary_line(lines_df.payload, TICKS).isNotNull()
        )
        == [(True,)] * 2
    )

    def parse_payloads():
        return parse_lines(lines_df, TICKS, ZONE, None).selectExpr(
            "n", "to_json(struct(*)) AS everything"
        )

    with_fast_path_df = parse_payloads()
    monkeypatch.setattr(
        json_lines, "ordinary_line", lambda *_: lit(None).cast("string")
    )
    assert_same_rows(with_fast_path_df, parse_payloads())


def test_imports_database_export_with_int32_counts(spark, tmp_path):
    export_dir = write_snapshot(tmp_path / "export", bar_data=[record(BARS, "09:30")])
    overview_rows = [
        record(
            BARS,
            "09:30",
            count=1,
            start_dt=parse_time("09:30"),
            end_dt=parse_time("09:30"),
        )
    ]
    int32_schema = BARS.overview_schema.toDDL().replace("BIGINT", "INT")
    pq.write_table(
        create_arrow_table(overview_rows, int32_schema),
        f"{export_dir}/bar_overview.parquet",
    )
    create_store(spark, export_dir, tmp_path / "store")
    assert_overview_matches_data(MarketStore(spark, tmp_path / "store").bars)


def test_import_deduplicates_keeping_last_line_of_last_file(spark, store, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1.json").write_text(
        "\n".join([make_json_line(volume=1)] * 50 + ["cut"])
    )
    (tmp_path / "files" / "2.json").write_text(
        f"{make_json_line(volume=2)}\n{make_json_line(volume=3, datetime='2024-01-02T01:30:00Z')}"
    )
    import_lines(store.ticks, read_lines(spark, str(tmp_path / "files")))
    assert values(store.ticks.read(), "volume") == [(3,)]
    assert values(
        Quarantine(store.ticks, "invalid_lines").read(), "file_name", "payload"
    ) == [("1.json", "cut")]
    assert_overview_matches_data(store.ticks)


def test_dst_overlap_quarantines_earlier_bar(spark, tmp_path):
    target = MarketStore(spark, tmp_path, "America/New_York", buckets=1).bars
    rows = [
        record(BARS, f"2024-11-03 {hour}:30", volume=float(hour))
        for hour in (13, 14, 15)
    ]
    lineage_df = copy_from_zone(target, create_df(spark, rows, BARS.schema), ZONE)
    assert values(target.read(), "datetime", "volume") == [
        (parse_time("2024-11-03 01:30"), 14),
        (parse_time("2024-11-03 02:30"), 15),
    ]
    assert values(lineage_df, "source_dt", "merged_rows") == [
        (rows[1]["datetime"], 2),
        (rows[2]["datetime"], 1),
    ]
    assert values(Quarantine(target, "zone_collisions").read(), "volume") == [(13,)]
    assert_overview_matches_data(target)


def test_replay_resumes_after_mid_step_failure(spark, store, monkeypatch):
    store.bars.save(
        create_df(
            spark,
            [record(BARS, "09:00"), record(BARS, "09:00", symbol="B")],
            BARS.schema,
        )
    )
    rows = [sent(BARS, seq, f"09:0{seq}") for seq in (1, 2, 3, 5)] + [
        sent(BARS, 4, "09:04", interval="5m")
    ]
    deletes = [rows[0] | {"after_seq": 2}, rows[0] | {"symbol": "B", "after_seq": 99}]

    def create_replay() -> JournalReplay:
        journal = create_df(spark, rows, BARS.feed_schema), create_df(
            spark, deletes, DELETE_REQUESTS_SCHEMA
        )
        return JournalReplay(store.reopened().bars, *journal)

    create_replay().advance(through=1)
    assert store.bars.count() == 3
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(History, "rebuild_overview", stop)
        create_replay().advance()
    assert create_replay().applied_through() == 1

    create_replay().advance()
    assert create_replay().applied_through() == 99
    assert values(store.bars.read(), "symbol", "datetime") == [
        ("000001", parse_time("09:03")),
        ("000001", parse_time("09:05")),
    ]
    assert values(Quarantine(store.bars, "invalid_rows").read(), "seq", "reason") == [
        (4, "unknown interval")
    ]
    assert_overview_matches_data(store.bars)
