"""Splitting large groups into blocks preserves results and distributes the workload."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct

from tapeyard import BARS
from tapeyard.operators.components import connected_components
from tapeyard.operators.indicators import smoothed
from tapeyard.operators.ranges import fetch_ranges
from tapeyard.operators.timeline import Timeline, max_before, min_after, sum_before
from tapeyard.session import TASK_ROWS
from tests.support import assert_same_rows, parse_time, create_df, record, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: one group with a third of the rows, many small groups, and one with a null key."""
    group_expr = "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 100 > 0 THEN string(id % 100) END AS name"
    return spark.range(30_000).selectExpr(
        group_expr, "id * id AS time", "nullif(pmod(hash(id), 1000), 7) AS value"
    )


@pytest.fixture(params=[3, 1000], ids=["tiny blocks", "sampled cuts"])
def timelines(request, rows, configure):
    configure({TASK_ROWS.name: request.param})
    split_timeline = Timeline.of(rows, ["name"], ["time"])
    assert split_timeline.block_rows == request.param
    return split_timeline, Timeline(rows, ["name"], ["time"])


def test_small_groups_are_not_split(rows):
    assert Timeline.of(rows, ["name"], ["time"]).block_rows is None


def test_bounded_window_frames_span_block_boundaries(timelines):
    def build_window_columns(window):
        total = F.sum("value").over(window.rowsBetween(-19, 5))
        return {
            "total": total,
            "back": lag("time", 19).over(window),
            "ahead": lead("time", 5).over(window),
        }

    assert_same_rows(
        *(
            timeline.sliding(build_window_columns, before=19, after=5)
            for timeline in timelines
        )
    )


def test_running_aggregates_span_block_boundaries(timelines):
    value = col("value")
    columns = {
        "total": sum_before(value),
        "peak": max_before(value),
        "next": min_after(struct("time", value)),
    }
    assert_same_rows(
        *(
            timeline.running(**columns).withColumn("next", col("next.value"))
            for timeline in timelines
        )
    )


def test_max_window_partition_size_stays_near_block_size(rows, configure):
    configure({TASK_ROWS.name: 1000})
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    timeline = Timeline.of(rows, ["name"], ["time"])
    sizes_df = timeline.sliding(
        lambda window: {"size": count("*").over(window.rowsBetween(*full_frame))},
        before=1,
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 1500


@pytest.mark.parametrize("warmup", [0, 300])
def test_fetch_ranges_handles_long_and_repeated_ranges(spark, configure, warmup):
    configure({TASK_ROWS.name: 500})
    rng = random.Random(1)
    times = [parse_time("09:00") + timedelta(seconds=2 * step) for step in range(1500)]
    times_by_name = {"busy": times, "quiet": times[:3]}
    offsets = [sorted(rng.randrange(-50, 3050) for _ in "ab") for _ in range(10)] + [
        (510, 514)
    ] * 150
    queries = [
        ("busy", *(parse_time("09:00") + timedelta(seconds=bound) for bound in pair))
        for pair in offsets
    ]
    queries += [
        ("quiet", times[1], times[-1]),
        ("unknown", times[0], times[1]),
        ("busy", parse_time("08:00"), parse_time("08:01")),
    ]

    expected = []
    for range_id, (name, start, end) in enumerate(queries):
        warmup_times = [
            time for time in reversed(times_by_name.get(name, [])) if time < start
        ][:warmup]
        in_range_times = [
            time for time in times_by_name.get(name, []) if start <= time <= end
        ]
        expected += [
            (range_id, -position, time) for position, time in enumerate(warmup_times, 1)
        ]
        expected += [
            (range_id, position, time)
            for position, time in enumerate(in_range_times, 1)
        ]

    records = [
        {"name": name, "datetime": time}
        for name in times_by_name
        for time in times_by_name[name]
    ]
    ranges = [
        dict(zip(["id", "name", "start_dt", "end_dt"], (range_id, *row)))
        for range_id, row in enumerate(queries)
    ]
    fetched_df = fetch_ranges(
        create_df(spark, records, "name string, datetime timestamp_ntz"),
        create_df(
            spark,
            ranges,
            "id int, name string, start_dt timestamp_ntz, end_dt timestamp_ntz",
        ),
        ["name"],
        warmup,
    )
    assert values(fetched_df, "id", "position", "datetime") == sorted(expected)


def test_smoothing_matches_recurrence_over_long_history_and_constant_prices(
    spark, configure
):
    configure({TASK_ROWS.name: 3000})
    rng = random.Random(2)
    closes = (
        [5.0] * 3
        + [rng.uniform(1, 9) for _ in range(3990)]
        + [9e14]
        + [1e-3] * 12_000
        + [2.0, 1.0]
    )
    bars = [
        record(
            BARS,
            "09:00",
            datetime=parse_time("09:00") + timedelta(minutes=n),
            close_price=c,
            low_price=c,
            high_price=c + 1,
        )
        for n, c in enumerate(closes)
    ]
    ema = closes[0]
    atr = 1.0
    avg_gain = 0.0
    avg_loss = 0.0
    rsi = None
    expected = [ema, atr, rsi]
    for prev_close, close in zip(closes, closes[1:]):
        ema += (close - ema) * 2 / 21
        atr += (max(close + 1, prev_close) - min(close, prev_close) - atr) / 14
        avg_gain += (max(close - prev_close, 0) - avg_gain) / 14
        avg_loss += (max(prev_close - close, 0) - avg_loss) / 14
        rsi = rsi if close == prev_close else 100 * avg_gain / (avg_gain + avg_loss)
        expected += [ema, atr, rsi]

    result = values(
        smoothed(create_df(spark, bars, BARS.schema)),
        "datetime",
        "ema_20",
        "atr_14",
        "rsi_14",
    )
    actual = np.array([row[1:] for row in result], dtype=float).ravel()
    assert actual == pytest.approx(
        np.array(expected, dtype=float), rel=1e-10, nan_ok=True
    )
    assert [row[-1] for row in result[:3]] == [None] * 3


def test_connected_components_handles_long_shuffled_chains_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 130)
    chains = [nodes[:60], nodes[60:62]]
    star = nodes[62:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (star[0], leaf) for leaf in star[1:]
    ]
    edges_df = create_df(
        spark,
        [{"id": max(edge), "root": min(edge)} for edge in edges],
        "id bigint, root bigint",
    )
    expected = [
        (node, min(component))
        for component in [*chains, star]
        for node in component
        if node != min(component)
    ]
    assert values(connected_components(edges_df), "id", "root") == sorted(expected)
