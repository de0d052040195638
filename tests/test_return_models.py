"""Tests for peers, groups and the market factor against brute-force results, and for regimes against ground truth."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, size

from tapeyard import BARS
from tapeyard.models.regimes import RegimeModel
from tapeyard.models.returns import MarketFactor, ReturnVectors
from tapeyard.models.similarity import (
    IVFIndex,
    cluster_by_similarity,
    find_nearest_peers,
)
from tapeyard.plans.learning import bar_models
from tapeyard.session import create_small_df
from tapeyard.sources.snapshot import Snapshot
from tests.snapshots import write_snapshot
from tests.support import (
    assert_same_rows,
    parse_time,
    data_folder,
    record,
    run_sql,
    values,
)

RETURNS_SQL = """
    SELECT symbol, exchange, datetime,
           ln(close_price / lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY datetime)) AS change
    FROM bar_data
    WHERE "interval" = 'd' AND datetime = datetime::DATE AND close_price > 0 AND close_price < 1e15
"""


def make_daily_bars(symbol: str, returns) -> list[dict]:
    closes = 100 * np.exp(np.cumsum([0, *returns]))
    base_bar = record(BARS, "00:00", symbol=symbol, interval="d")
    return [
        base_bar
        | {"datetime": parse_time("00:00") + timedelta(days=n), "close_price": c}
        for n, c in enumerate(closes)
    ]


def reference_return_vectors(folder: str) -> tuple[list[tuple], np.ndarray]:
    """Return the eligible instruments in sorted order and their L2-normalized return vectors."""
    returns = run_sql(RETURNS_SQL, folder).to_pandas()
    pivoted = returns.pivot(
        index=["symbol", "exchange"], columns="datetime", values="change"
    )
    eligible = (
        pivoted[(pivoted.count(axis=1) >= 30) & (pivoted.abs().sum(axis=1) > 0)]
        .fillna(0)
        .sort_index()
    )
    return list(eligible.index), eligible.to_numpy() / np.linalg.norm(
        eligible, axis=1, keepdims=True
    )


@pytest.fixture(scope="module")
def made_up_market(spark, tmp_path_factory):
    """Write a synthetic market snapshot.

    It contains sectors, a chain of correlated instruments, uncorrelated instruments, duplicate return series
    (a third of the market), and instruments and bars that must be filtered out.
    """
    noise = np.random.default_rng(0).normal(0, 0.01, (200, 60))
    returns = [noise[n % 5] + 0.5 * noise[10 + n] for n in range(50)]
    returns += (
        [noise[70 + n : 80 + n].sum(axis=0) for n in range(30)]
        + list(noise[120:140])
        + [noise[150]] * 50
    )
    rows = [
        bar
        for n, history in enumerate(returns)
        for bar in make_daily_bars(f"{n * 37 % 150:03d}", history)
    ]
    rows += (
        make_daily_bars("flat", [0] * 60)
        + make_daily_bars("young", noise[0, :29])
        + make_daily_bars("", noise[0, :30])
    )
    rows += [
        rows[0] | {"datetime": parse_time("12:00")},
        rows[0] | {"datetime": parse_time("2024-06-01"), "close_price": math.nan},
    ]
    return write_snapshot(tmp_path_factory.mktemp("market"), bar_data=rows)


@pytest.fixture(scope="module")
def made_up_vectors(spark, made_up_market):
    return ReturnVectors.of(Snapshot(spark, made_up_market).data(BARS))


@pytest.fixture(scope="module")
def small_cells(made_up_vectors):
    return IVFIndex(made_up_vectors, granularity=0.65, tile_vectors=8)


def assert_peer_recall(peers_df, folder: str) -> None:
    keys, vectors = reference_return_vectors(folder)
    similarity = vectors @ vectors.T - 9 * np.eye(len(keys))
    rows = values(
        peers_df,
        "symbol",
        "exchange",
        "place",
        "peer_symbol",
        "peer_exchange",
        "similarity",
    )
    assert [row[:3] for row in rows] == [
        (*key, rank) for key in keys for rank in range(1, 6)
    ]
    assert len({row[:2] + row[3:5] for row in rows}) == len(rows)
    scores = np.array([row[5] for row in rows]).reshape(-1, 5)
    assert scores.ravel() == pytest.approx(
        [similarity[keys.index(row[:2]), keys.index(row[3:5])] for row in rows]
    )
    assert (np.diff(scores) <= 0).all()
    assert (scores >= np.sort(similarity)[:, [-5]] - 1e-6).mean() >= 0.9


def assert_exact_groups(groups_df, folder: str) -> None:
    keys, vectors = reference_return_vectors(folder)
    reachable = adjacency = vectors @ vectors.T >= 0.7
    for _ in range(len(keys).bit_length()):
        reachable = reachable @ reachable
    expected = [
        (*key, edges.sum() - 1, component.sum(), *keys[component.argmax()])
        for key, edges, component in zip(keys, adjacency, reachable)
    ]
    assert values(groups_df, *groups_df.columns) == expected


def test_peer_recall_on_sample_market(spark):
    assert_peer_recall(
        bar_models.approx_similar_instruments(spark, data_folder("sf0.1")),
        data_folder("sf0.1"),
    )


def test_peer_recall_across_many_cells(small_cells, made_up_market):
    assert_peer_recall(
        find_nearest_peers(small_cells, small_cells.probes_for_peers()), made_up_market
    )


def test_vectors_probe_only_a_subset_of_cells(small_cells):
    for cells in (
        small_cells.closest_cells(small_cells.probes_for_peers()),
        small_cells.cells_within_reach(0.7),
    ):
        assert small_cells.members.agg(avg(size(cells))).first()[0] < 0.75 * len(
            small_cells.centres
        )


def test_small_market_returns_all_other_instruments_as_peers(spark, tmp_path):
    noise = np.random.default_rng(1).normal(0, 0.01, (3, 30))
    folder = write_snapshot(
        tmp_path,
        bar_data=[bar for n in range(3) for bar in make_daily_bars("abc"[n], noise[n])],
    )
    peers = values(
        bar_models.approx_similar_instruments(spark, folder), "symbol", "peer_symbol"
    )
    assert peers == [
        (symbol, peer) for symbol in "abc" for peer in "abc" if symbol != peer
    ]


def test_identical_instruments_form_one_group_with_full_peer_lists(spark, tmp_path):
    returns = np.random.default_rng(3).normal(0, 0.01, 30)
    folder = write_snapshot(
        tmp_path,
        bar_data=[
            bar for n in range(20) for bar in make_daily_bars(f"{n:02d}", returns)
        ],
    )
    index = IVFIndex(
        ReturnVectors.of(Snapshot(spark, folder).data(BARS)), tile_vectors=4
    )
    assert_exact_groups(cluster_by_similarity(index), folder)
    assert_peer_recall(find_nearest_peers(index, probes=1), folder)


def test_exact_groups_on_sample_market(spark):
    assert_exact_groups(
        bar_models.comovement_groups(spark, data_folder("sf0.1")), data_folder("sf0.1")
    )


def test_exact_groups_across_many_cells(small_cells, made_up_market):
    assert_exact_groups(cluster_by_similarity(small_cells), made_up_market)


def test_approximate_groups_have_high_link_recall_and_no_false_positives(spark):
    keys, vectors = reference_return_vectors(data_folder("sf0.1"))
    expected_link_counts = (vectors @ vectors.T >= 0.7).sum(axis=1) - 1
    rows = values(
        bar_models.approx_comovement_groups(spark, data_folder("sf0.1")),
        "symbol",
        "exchange",
        "link_count",
    )
    link_counts = np.array([row[2] for row in rows])
    assert [row[:2] for row in rows] == keys
    assert (
        link_counts <= expected_link_counts
    ).all() and link_counts.sum() >= 0.95 * expected_link_counts.sum()


def test_peers_are_independent_of_shuffle_partition_count(spark, configure):
    baseline = bar_models.approx_similar_instruments(
        spark, data_folder("sf0.1")
    ).toArrow()
    configure({"spark.sql.shuffle.partitions": 200})
    assert_same_rows(
        bar_models.approx_similar_instruments(spark, data_folder("sf0.1")), baseline
    )


def test_comparison_count_scales_subquadratically(spark):
    def count_comparisons(count: int) -> int:
        rng = np.random.default_rng(0)
        returns = rng.normal(size=(count // 25, 60)).repeat(25, axis=0) + rng.normal(
            0, 0.4, (count, 60)
        )
        rows = zip(
            rng.permutation(count).tolist(),
            returns / np.linalg.norm(returns, axis=1, keepdims=True),
        )
        index = IVFIndex(
            ReturnVectors(
                create_small_df(spark, rows, "id bigint, vector array<double>"),
                [],
                count,
            )
        )
        probes_df = index.visits(index.closest_cells(index.probes_for_peers()))
        return index.sizes[probes_df.toArrow()["cell"].to_numpy()].sum()

    assert count_comparisons(4000) < min(12 * count_comparisons(1000), 0.1 * 4000**2)


def test_running_probability_has_no_lookahead_bias(spark, tmp_path):
    rows_before_cutoff = run_sql(
        "FROM bar_data WHERE datetime < '2024-10-10'", data_folder("sf0.001")
    ).to_pylist()
    full_df, truncated_df = (
        bar_models.volatility_regimes(spark, folder).select(
            "symbol", "exchange", "trading_day", "running_probability"
        )
        for folder in (
            data_folder("sf0.001"),
            write_snapshot(tmp_path, bar_data=rows_before_cutoff),
        )
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(truncated_df, full_df.where("trading_day < '2024-10-10'"))


def test_market_factor_matches_first_singular_vector_at_any_width(
    spark, made_up_vectors, made_up_market, tmp_path
):
    _, vectors = reference_return_vectors(made_up_market)
    loadings = vectors @ np.linalg.svd(vectors).Vh[0]
    loadings *= np.sign(loadings.sum())
    result = (
        bar_models.market_factor_loadings(spark, made_up_market, tmp_path)
        .orderBy("symbol")
        .toPandas()
    )
    assert result["loading"].to_numpy() == pytest.approx(loadings, abs=1e-9)
    assert result["explained_share"].unique() == pytest.approx([np.mean(loadings**2)])

    saved_factor = [
        factor
        for _, factor in values(
            spark.read.parquet(f"{tmp_path}/market_factor"), "trading_day", "factor"
        )
    ]
    assert MarketFactor.fit(made_up_vectors, width=40).values == pytest.approx(
        saved_factor, abs=1e-8
    )


def test_recovers_regimes_regardless_of_instrument_volatility(spark, folder, tmp_path):
    rng = np.random.default_rng(2)
    is_turbulent = (np.arange(200) + 17 * np.arange(12)[:, None]) % 100 < 30
    returns = (
        rng.normal(size=is_turbulent.shape)
        * np.where(is_turbulent, 3, 1)
        * np.geomspace(0.001, 0.05, 12)[:, None]
    )
    rows = [
        bar
        for n, history in enumerate(returns)
        for bar in make_daily_bars(f"{n:02d}", history[: 200 - 5 * n])
    ]
    rows[50]["close_price"] *= 1000
    snapshot = write_snapshot(
        tmp_path / "input", bar_data=rows + make_daily_bars("flat", [0] * 50)
    )

    result = (
        bar_models.volatility_regimes(spark, snapshot, folder.path)
        .orderBy("symbol", "trading_day")
        .toPandas()
    )
    true_labels = np.concatenate(
        [days[: 200 - 5 * n] for n, days in enumerate(is_turbulent)]
    )
    assert np.mean((result["regime"] == "turbulent") == true_labels) > 0.93
    assert np.mean((result["running_probability"] > 0.5) == true_labels) > 0.85
    calm_vol, turbulent_vol = RegimeModel.load(folder / "volatility_regimes").volatility
    assert turbulent_vol / calm_vol == pytest.approx(3, rel=0.15)
