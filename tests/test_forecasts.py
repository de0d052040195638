"""Tests for forecasts, liquidity tiers and anomaly scores: holdout accuracy and absence of look-ahead bias."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from tapeyard import BARS, TICKS
from tapeyard.models.forecasts import (
    MidMoveModel,
    RangeModel,
    mid_move_examples,
    range_examples,
)
from tapeyard.models.regimes import RegimeModel, build_return_histories
from tapeyard.models.tiers import FEATURES, LiquidityTiers, compute_liquidity_features
from tapeyard.plans.learning import bar_models, tick_models
from tapeyard.sources.files import materialize
from tapeyard.sources.snapshot import Snapshot
from tests.snapshots import write_snapshot
from tests.support import (
    assert_same_rows,
    parse_time,
    data_folder,
    record,
    run_sql,
    sent,
    values,
)

VALID_BOOKS_SQL = """
    SELECT *, (bid_price_1 + ask_price_1) / 2 AS mid FROM tick_data
    WHERE COLUMNS('_1$') > 0 AND COLUMNS('_1$') < 1e15 AND bid_price_1 < ask_price_1
"""
MID_MOVES_SQL = f"""
    SELECT symbol, exchange, datetime, lead(mid) OVER later > mid AS went_up,
           bid_volume_1 / (bid_volume_1 + ask_volume_1) AS queue_share
    FROM ({VALID_BOOKS_SQL})
    WINDOW later AS (PARTITION BY symbol, exchange ORDER BY datetime)
    QUALIFY lead(datetime::DATE) OVER later = datetime::DATE AND abs(lead(mid) OVER later - mid) > 1e-9 * mid
        AND datetime >= '2024-11-08'
"""
DAILY_RANGES_SQL = """
    SELECT symbol, exchange, datetime, ln(high_price / low_price) AS actual_range,
           lag(actual_range) OVER earlier AS previous_range
    FROM bar_data
    WHERE "interval" = 'd' AND 0 < low_price AND low_price <= high_price AND high_price < 1e15
    WINDOW earlier AS (PARTITION BY symbol, exchange ORDER BY datetime)
    QUALIFY row_number() OVER earlier > 5 AND datetime >= '2024-10-01'
"""
LIQUIDITY_SQL = f"""
    SELECT symbol, exchange, ln(count(*)) AS log_ticks, ln(avg((ask_price_1 - bid_price_1) / mid)) AS log_spread,
           ln(avg(bid_volume_1 + ask_volume_1)) AS log_depth
    FROM ({VALID_BOOKS_SQL})
    GROUP BY ALL
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_mid_move_auc_meets_queue_imbalance_baseline_within_tolerance(spark, folder):
    scored_df = tick_models.next_mid_move_model(
        spark, data_folder("sf0.01"), folder.path
    )
    expected = run_sql(MID_MOVES_SQL, data_folder("sf0.01"))
    assert_same_rows(
        scored_df.drop("up_probability"), expected.drop_columns("queue_share")
    )
    result = scored_df.toPandas()
    baseline = expected.to_pandas()
    assert result["up_probability"].between(0, 1).all()
    auc = area_under_roc(result["up_probability"], result["went_up"])
    assert auc >= area_under_roc(baseline["queue_share"], baseline["went_up"]) - 0.03

    train_df = (
        Snapshot(spark, data_folder("sf0.01"))
        .data(TICKS)
        .where("datetime < TIMESTAMP_NTZ '2024-11-08'")
    )
    saved_model = MidMoveModel.load(folder / "next_mid_move")
    assert saved_model.weights == pytest.approx(
        MidMoveModel.fit(mid_move_examples(train_df)).weights, abs=1e-4
    )


def test_range_forecast_beats_previous_range_baseline(spark, folder):
    forecasts_df = bar_models.daily_range_forecast(
        spark, data_folder("sf0.01"), folder.path
    )
    assert_same_rows(
        forecasts_df.drop("forecast_range"),
        run_sql(DAILY_RANGES_SQL, data_folder("sf0.01")),
    )
    result = forecasts_df.toPandas()
    mse = (
        result[["forecast_range", "previous_range"]]
        .sub(result["actual_range"], axis=0)
        .pow(2)
        .mean()
    )
    assert mse["forecast_range"] < mse["previous_range"]

    train_df = (
        Snapshot(spark, data_folder("sf0.01"))
        .data(BARS)
        .where("datetime < TIMESTAMP_NTZ '2024-10-01'")
    )
    saved_model = RangeModel.load(folder / "daily_range")
    assert saved_model.weights == pytest.approx(
        RangeModel.fit(range_examples(train_df)).weights
    )


def test_edge_case_rows_produce_expected_examples_and_valid_predictions(
    spark, awkward_snapshot, as_if_huge
):
    moves = tick_models.next_mid_move_model(spark, awkward_snapshot).where(
        "up_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        moves.drop("up_probability"),
        run_sql(MID_MOVES_SQL, awkward_snapshot).drop_columns("queue_share"),
    )
    ranges = bar_models.daily_range_forecast(spark, awkward_snapshot).where(
        "forecast_range BETWEEN 0 AND 100"
    )
    assert_same_rows(
        ranges.drop("forecast_range"), run_sql(DAILY_RANGES_SQL, awkward_snapshot)
    )


def test_range_forecast_handles_collinear_features_from_constant_ranges(
    spark, tmp_path
):
    days = [str(parse_time("2024-06-01") + timedelta(days=n)) for n in range(130)]
    rows = [
        record(BARS, day, symbol=str(high), interval="d", high_price=high)
        for day in days
        for high in (1.0, 1.1)
    ]
    result = bar_models.daily_range_forecast(
        spark, write_snapshot(tmp_path, bar_data=rows)
    ).toPandas()
    assert len(result) == 16
    assert result["forecast_range"].to_numpy() == pytest.approx(
        result["actual_range"].to_numpy(), abs=1e-3
    )


@pytest.mark.parametrize(
    "kind, examples",
    [(TICKS, mid_move_examples), (BARS, range_examples)],
    ids=["mid", "range"],
)
def test_features_have_no_lookahead_bias(spark, kind, examples):
    df = Snapshot(spark, data_folder("sf0.001")).data(kind)
    truncated_df = examples(df.where("datetime < TIMESTAMP_NTZ '2024-11-05 10:00:00'"))
    assert not truncated_df.isEmpty()
    assert_same_rows(
        truncated_df, examples(df).join(truncated_df, TICKS.key, "left_semi")
    )


@pytest.mark.parametrize(
    "kind, examples, model",
    [(TICKS, mid_move_examples, MidMoveModel), (BARS, range_examples, RangeModel)],
    ids=["mid", "range"],
)
def test_fit_converges_on_small_sample_and_falls_back_on_insufficient_data(
    spark, kind, examples, model
):
    sample_df = materialize(
        examples(Snapshot(spark, data_folder("sf0.001")).data(kind))
        .orderBy(TICKS.key)
        .limit(50)
    )
    fitted = model.fit(sample_df)
    assert (
        list(fitted.weights) == model.FEATURES
        and fitted.converged
        and not fitted.fallback
    )
    assert (
        model.fit(sample_df.limit(1)).fallback
        and model.fit(sample_df.limit(0)).fallback == "no examples"
    )


def test_fit_reports_non_convergence_at_max_steps(spark):
    snapshot = Snapshot(spark, data_folder("sf0.01"))
    inputs = {
        MidMoveModel: mid_move_examples(snapshot.data(TICKS)),
        LiquidityTiers: compute_liquidity_features(snapshot.data(TICKS)),
        RegimeModel: build_return_histories(snapshot.data(BARS)),
    }
    for model, train_df in zip(inputs, map(materialize, inputs.values())):
        assert (
            model.fit(train_df).converged
            and not model.fit(train_df, max_steps=1).converged
        )


class TestLiquidityTiers:
    def test_tiers_are_converged_ordered_by_spread_and_deterministic(
        self, spark, folder
    ):
        tiers_df = tick_models.liquidity_tiers(
            spark, data_folder("sf0.01"), folder.path
        )
        assert_same_rows(
            tiers_df.drop("tier"), run_sql(LIQUIDITY_SQL, data_folder("sf0.01"))
        )
        result = tiers_df.toPandas()
        points = (result[FEATURES] - result[FEATURES].mean()) / result[FEATURES].std(
            ddof=0
        )
        centroids = points.groupby(result["tier"]).mean()
        assert (
            list(centroids.index) == [1, 2, 3, 4]
            and centroids["log_spread"].is_monotonic_increasing
        )
        nearest_tier = (
            np.linalg.norm(
                points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
            ).argmin(axis=1)
            + 1
        )
        assert np.mean(nearest_tier == result["tier"]) >= 0.98

        assert np.allclose(
            LiquidityTiers.load(folder / "liquidity_tiers").centres,
            centroids,
            atol=1e-3,
        )
        assert_same_rows(
            tick_models.liquidity_tiers(spark, data_folder("sf0.01")), tiers_df
        )

    @pytest.mark.parametrize(
        "asks, tiers", [([2, 2], [1, 1]), ([3, 2, 2, 4], [2, 1, 1, 3])]
    )
    def test_tier_count_is_capped_by_distinct_feature_vectors(
        self, spark, tmp_path, asks, tiers
    ):
        rows = [
            record(TICKS, "09:30", symbol=str(n), ask_price_1=float(ask))
            for n, ask in enumerate(asks)
        ]
        result = tick_models.liquidity_tiers(
            spark, write_snapshot(tmp_path, tick_data=rows)
        )
        assert [tier for _, tier in values(result, "symbol", "tier")] == tiers

    def test_no_tier_is_empty_with_many_duplicates_and_near_duplicates(
        self, spark, tmp_path
    ):
        asks = [2.0] * 300 + [2.00001, 2.001, 2.1, 900.0]
        rows = [
            record(TICKS, "09:30", symbol=f"{n:03d}", ask_price_1=ask)
            for n, ask in enumerate(asks)
        ]
        result = tick_models.liquidity_tiers(
            spark, write_snapshot(tmp_path, tick_data=rows)
        )
        tiers = [tier for _, tier in values(result, "symbol", "tier")]
        assert tiers == sorted(tiers) and set(tiers) == {1, 2, 3, 4}


class TestAnomalyScores:
    def test_flags_per_instrument_outliers_that_pass_validation(self, spark, tmp_path):
        rng = np.random.default_rng(0)

        def make_tick(symbol: str, second: int, spread: float) -> dict:
            time = parse_time("09:30") + timedelta(seconds=second)
            mid = 100 * (1 + rng.normal(0, 0.002))
            book = {
                "bid_price_1": mid - spread / 2,
                "ask_price_1": mid + spread / 2,
                "last_price": mid + spread / 2,
            }
            sizes = {
                name: rng.lognormal(3, 0.5)
                for name in ("bid_volume_1", "ask_volume_1", "last_volume")
            }
            received_at = time + timedelta(milliseconds=rng.uniform(20, 200))
            return (
                {
                    "clock": str(time),
                    "symbol": symbol,
                    "pre_close": 100.0,
                    "localtime": received_at,
                }
                | book
                | sizes
            )

        spreads = {"tight": 0.01, "wide": 2.0}
        history = [
            record(TICKS, **make_tick(sym, n, spread))
            for sym, spread in spreads.items()
            for n in range(200)
        ]
        normal_ticks = [
            make_tick(sym, 300 + n, spread)
            for sym, spread in spreads.items()
            for n in range(100)
        ]
        # Synthetic anomalies, keyed by the trait expected to flag them.
        anomalies = {
            "spread": make_tick("tight", 500, spreads["wide"]),
            "trade_from_quote": make_tick("tight", 501, 0.01) | {"last_price": 102.0},
            "day_move": make_tick("tight", 502, 0.01) | {"pre_close": 10.0},
            "trade_size": make_tick("wide", 503, 2.0) | {"last_volume": 1e6},
            "queue_size": make_tick("wide", 504, 2.0) | {"ask_volume_1": 1e6},
            "recording_delay": make_tick("wide", 505, 2.0)
            | {"localtime": parse_time("01:30")},
        }
        edge_cases = [
            make_tick("new", 0, 0.5),
            make_tick("new", 0, 0.5) | {"exchange": "ZZ"},
            make_tick(None, 0, 0.5),
        ]
        feed = [
            sent(TICKS, seq, **row)
            for seq, row in enumerate([*normal_ticks, *anomalies.values(), *edge_cases])
        ]
        snapshot = write_snapshot(
            tmp_path, tick_data=history, tick_feed=feed + feed[:5]
        )

        scores = (
            tick_models.tick_anomaly_scores(spark, snapshot).orderBy("seq").collect()
        )
        assert [row.seq for row in scores] == list(range(len(feed) - 1))
        assert [row.trait for row in scores if row.is_anomaly] == list(anomalies)
        assert [row.own_weight for row in scores[-3:]] == [200 / 205, 0, None]

    def test_short_instrument_history_affects_score(self, spark, tmp_path):
        sizes = {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0, "large": 100.0}
        history = [
            record(TICKS, f"09:3{n}", symbol=name, last_volume=sizes[name])
            for name in sizes
            for n in range(10)
        ]
        feed = [
            sent(TICKS, n, "10:00", symbol=name, last_volume=100.0)
            for n, name in enumerate(["large", "a", "new"])
        ]
        scores_df = tick_models.tick_anomaly_scores(
            spark, write_snapshot(tmp_path, tick_data=history, tick_feed=feed)
        )
        assert values(scores_df, "seq", "is_anomaly") == [
            (0, False),
            (1, True),
            (2, True),
        ]

    def test_anomaly_rate_is_low_on_sample_feed(self, spark):
        scores_df = tick_models.tick_anomaly_scores(spark, data_folder("sf0.01"))
        assert 0 < scores_df.agg(avg(col("is_anomaly").cast("int"))).first()[0] < 0.1
