"""Tests that sketch estimates stay within their documented error bounds on inputs that exceed sketch capacity."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tapeyard import TICKS
from tapeyard.operators.sketches import (
    active_instruments,
    busiest_instruments,
    latency_quantiles,
)
from tapeyard.plans.audits import traffic
from tapeyard.sources.snapshot import Snapshot
from tests.support import run_sql


@pytest.fixture(scope="module", params=["crowded", "awkward"])
def ticks(request, spark, awkward_snapshot):
    if request.param == "awkward":
        df = (
            Snapshot(spark, awkward_snapshot)
            .data(TICKS)
            .select(*TICKS.key, "localtime")
        )
    else:
        df = spark.range(90_000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN '' WHEN id % 99 = 1 THEN 'in' WHEN id % 201 = 2 THEN 'out' "
            "ELSE string(pmod(hash(id), 40000)) END AS symbol",
            "IF(id < 50, 'XB', 'XA') AS exchange",
            "timestampadd(DAY, pmod(hash(id, 1), 4) * 3, TIMESTAMP_NTZ '2024-03-10 02:30:00') AS datetime",
            "timestampadd(MICROSECOND, bigint(exp(pmod(hash(id, 2), 2000) / 100)) - 500, datetime) AS `localtime`",
        )
    return df, df.toArrow().to_pylist()


def test_latency_quantile_rank_error_is_within_half_a_percent(ticks):
    df, records = ticks
    latencies = defaultdict(list)
    for tick in (tick for tick in records if tick["localtime"]):
        latency_us = (tick["localtime"] - tick["datetime"]) // timedelta(microseconds=1)
        latencies[tick["exchange"], tick["datetime"].date()].append(latency_us)
    for row in latency_quantiles(df).collect():
        exact = sorted(latencies.pop((row.exchange, row.tick_date)))
        assert (row.tick_count, row.min_us, row.max_us) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for quantile, estimate in [
            (0.5, row.p50_us),
            (0.9, row.p90_us),
            (0.99, row.p99_us),
        ]:
            min_rank = math.floor((quantile - 0.005) * len(exact))
            max_rank = math.ceil((quantile + 0.005) * len(exact))
            assert exact[max(min_rank, 1) - 1] <= estimate <= exact[max_rank - 1]
    assert not latencies


def test_active_instrument_counts_are_within_five_percent(ticks):
    df, records = ticks
    symbols = defaultdict(list)
    for tick in records:
        symbols[tick["exchange"], tick["datetime"].date()].append(tick["symbol"])
    result = active_instruments(df).collect()
    assert {(row.exchange, row.data_date): row.row_count for row in result} == {
        k: len(v) for k, v in symbols.items()
    }
    for row in result:
        daily_symbols = [
            set(symbols[row.exchange, row.data_date - timedelta(days=days_ago)])
            for days_ago in range(7)
        ]
        assert row.active_day == pytest.approx(len(daily_symbols[0]), rel=0.05)
        assert row.active_week == pytest.approx(
            len(set.union(*daily_symbols)), rel=0.05
        )


def test_busiest_instruments_include_all_above_one_percent_and_none_below_half_a_percent(
    ticks,
):
    df, records = ticks
    exact_counts = Counter((tick["symbol"], tick["exchange"]) for tick in records)
    exchange_totals = Counter(tick["exchange"] for tick in records)
    heavy_hitters = {
        (row.symbol, row.exchange): row for row in busiest_instruments(df).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * exchange_totals[key[1]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.exchange_rows == exchange_totals[row.exchange]
        assert (
            exact_counts[key]
            >= 0.005 * row.exchange_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_sketch_job_totals_match_source_row_counts(spark, awkward_snapshot):
    def count_rows(source: str) -> int:
        return run_sql(f"SELECT count(*) FROM {source}", awkward_snapshot)[0][0].as_py()

    latency_stats = traffic.approx_latency_quantiles(spark, awkward_snapshot).collect()
    assert sum(row.tick_count for row in latency_stats) == count_rows(
        'tick_data WHERE "localtime" IS NOT NULL'
    )
    daily_activity = traffic.approx_active_instruments(
        spark, awkward_snapshot
    ).collect()
    assert sum(row.row_count for row in daily_activity) == count_rows(
        "bar_data"
    ) + count_rows("tick_data")
    heavy_hitters = traffic.approx_busiest_series(spark, awkward_snapshot).collect()
    exchange_totals = {row.exchange: row.exchange_rows for row in heavy_hitters}
    assert sum(exchange_totals.values()) == count_rows(
        "tick_feed WHERE symbol IS NOT NULL AND exchange IS NOT NULL"
    )
