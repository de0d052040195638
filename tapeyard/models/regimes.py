"""Calm and turbulent regimes: a two-state Markov switching model of daily volatility (Hamilton, 1989).

Instruments switch state independently but share one set of parameters, with returns normalised by a robust
per-instrument scale. A history has at most one return per date, so it fits in one array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    percentile,
    sort_array,
    struct,
    when,
)

from tapeyard.models.kernels import matrix_to_list_array, regime_posteriors
from tapeyard.models.returns import compute_log_returns
from tapeyard.models.saved import SavedModel
from tapeyard.records import INSTRUMENT_KEY

# Median absolute deviation of the standard normal distribution.
_NORMAL_MAD = 0.6745
# Window length for the rolling scale estimate, about one trading year.
_RUNNING_DAYS = 250
# Prevents a state from collapsing onto runs of unchanged closes.
_MIN_VOLATILITY = 0.25
_TOLERANCE = 5e-3
_TURBULENT_STATE = 1


def build_return_histories(bars: DataFrame, clip_limit: float = 6.0) -> DataFrame:
    """Return one row per instrument with any non-zero return, holding a `days` array sorted by date.

    Each element has the date, the log return, and that return normalised by a median-based scale estimated over
    the full history (`scaled`) and over a trailing window (`running`). Normalised returns are clipped to
    +/- `clip_limit` so that the model does not fit a state to a few erroneous closes.
    """
    abs_return = when(col("log_return") != 0, F.abs("log_return"))
    instrument_window = Window.partitionBy(INSTRUMENT_KEY)
    windows = {
        "scaled": instrument_window,
        "running": instrument_window.orderBy("trading_day").rowsBetween(
            1 - _RUNNING_DAYS, 0
        ),
    }
    scaled_returns = {
        name: col("log_return") * _NORMAL_MAD / percentile(abs_return, 0.5).over(window)
        for name, window in windows.items()
    }
    clip_template = (
        f"least(greatest(ifnull({{0}}, 0), -{clip_limit}), {clip_limit}) AS {{0}}"
    )
    clipped = (expr(clip_template.format(name)) for name in windows)
    days = sort_array(collect_list(struct("trading_day", "log_return", *clipped)))
    return (
        compute_log_returns(bars)
        .withColumns(scaled_returns)
        .filter("scaled IS NOT NULL")
        .groupBy(INSTRUMENT_KEY)
        .agg(days.alias("days"))
    )


@dataclass(frozen=True)
class RegimeModel(SavedModel):
    """Regime parameters: the `volatility` of the calm and turbulent states and daily `transition` probabilities."""

    volatility: list[float]
    transition: list[list[float]]
    converged: bool = False

    @classmethod
    def fit(cls, histories: DataFrame, max_steps: int = 100) -> RegimeModel:
        """Fit by expectation maximisation (EM) until convergence or for `max_steps` iterations.

        Each iteration is one Spark pass that collects eight sufficient statistics.
        """
        model = cls([0.8, 1.7], [[0.96, 0.04], [0.08, 0.92]])
        converged = False
        for _ in range(max_steps):
            previous = model
            model = model._improved(histories)
            parameter_pairs = zip(previous._arrays(), model._arrays())
            if converged := all(
                np.allclose(*pair, atol=_TOLERANCE) for pair in parameter_pairs
            ):
                break
        volatility, transition = model._arrays()
        order = volatility.argsort()
        return cls(
            volatility[order].tolist(), transition[order][:, order].tolist(), converged
        )

    def label(self, histories: DataFrame) -> DataFrame:
        """Assign a `regime` to each instrument and day.

        The label is based on `turbulent_probability`, which uses the full history and suits evaluating a backtest.
        `running_probability` uses only the returns up to that day and this model's parameters.
        """
        parameters = self._arrays()

        @arrow_udf(
            "struct<turbulent_probability: array<double>, running_probability: array<double>>"
        )
        def predict_probabilities(scaled: pa.Array, running: pa.Array) -> pa.Array:
            columns = []
            for name, returns in {"smoothed": scaled, "filtered": running}.items():
                posteriors = regime_posteriors(returns, *parameters)
                columns.append(
                    matrix_to_list_array(
                        posteriors[name][..., _TURBULENT_STATE].clip(0, 1),
                        posteriors["observed"],
                    )
                )
            return pa.StructArray.from_arrays(
                columns, ["turbulent_probability", "running_probability"]
            )

        scored = histories.withColumn(
            "chances", predict_probabilities("days.scaled", "days.running")
        )
        scored = scored.select(
            *INSTRUMENT_KEY, "days.trading_day", "days.log_return", "chances.*"
        )
        exploded = scored.select(
            *INSTRUMENT_KEY, inline(arrays_zip(*scored.columns[len(INSTRUMENT_KEY) :]))
        )
        return exploded.withColumn(
            "regime", expr("IF(turbulent_probability > 0.5, 'turbulent', 'calm')")
        )

    def _arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.volatility), np.array(self.transition)

    def _improved(self, histories: DataFrame) -> RegimeModel:
        parameters = self._arrays()
        stat_columns = [f"sum_{i}" for i in range(8)]

        def compute_sufficient_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                posteriors = regime_posteriors(batch["scaled"], *parameters)
                state_counts = posteriors["smoothed"][posteriors["observed"]].sum(
                    axis=0
                )
                yield pa.record_batch(
                    list(
                        np.vstack(
                            [state_counts, posteriors["squares"], posteriors["moves"]]
                        ).reshape(8, 1)
                    ),
                    stat_columns,
                )

        schema = ", ".join(f"{name} double" for name in stat_columns)
        partial_stats = histories.select("days.scaled").mapInArrow(
            compute_sufficient_stats, schema
        )
        totals = partial_stats.agg(
            *(coalesce(F.sum(name), lit(0.0)) for name in stat_columns)
        ).first()
        # Add one pseudo-observation per state, based on the current parameters, so an unvisited state stays defined.
        prior = np.vstack([np.ones(2), parameters[0] ** 2, parameters[1]])
        state_counts, sum_squares, *transition_counts = (
            np.reshape(totals, (4, 2)) + prior
        )
        volatility = np.sqrt(sum_squares / state_counts).clip(min=_MIN_VOLATILITY)
        return RegimeModel(
            volatility.tolist(),
            (
                transition_counts / np.sum(transition_counts, axis=1, keepdims=True)
            ).tolist(),
        )
