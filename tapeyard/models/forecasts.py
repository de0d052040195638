"""Linear forecasts of the next mid price move and of the next daily range.

Features are point-in-time, with no lookahead. MLlib fits the weights, and scoring is a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    signum,
    size,
    sort_array,
    stddev_pop,
    when,
)

from tapeyard.functions.clock import date_of
from tapeyard.functions.prices import (
    book_depth,
    has_top_of_book_volume,
    is_positive,
    log_ratio,
    mid_price,
)
from tapeyard.models.saved import SavedModel
from tapeyard.operators.timeline import Timeline
from tapeyard.records import INSTRUMENT_KEY, TICKS

# Relative mid price changes below this threshold are treated as rounding error.
_MIN_MOVE = 1e-9
_WEEK, _MONTH, _QUARTER = 5, 22, 66


@dataclass(frozen=True)
class _LinearModel(SavedModel):
    """Base class for linear models. If fitting is impossible, `fallback` holds the reason and the weights are heuristic."""

    weights: dict[str, float]
    intercept: float = 0.0
    converged: bool = True
    fallback: str | None = None

    @classmethod
    def _fitted(
        cls, estimator: Estimator, examples: DataFrame, features: list[str], label: str
    ) -> Self:
        feature_vector = array_to_vector(array(features)).alias("features")
        model = estimator.fit(
            examples.select(feature_vector, col(label).cast("double").alias("label"))
        )
        converged = model.summary.totalIterations < estimator.getMaxIter()
        return cls(
            dict(zip(features, model.coefficients.toArray().tolist())),
            model.intercept,
            converged,
        )

    def _sum(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def mid_move_examples(ticks: DataFrame) -> DataFrame:
    """Build features and the `went_up` label for valid quotes whose mid price changes at the next one on the same date."""

    def compute_imbalance(bid_volume: Column, ask_volume: Column) -> Column:
        return (bid_volume - ask_volume) / (bid_volume + ask_volume)

    trade_side = when(
        is_positive("last_price"), signum(col("last_price") - mid_price())
    ).otherwise(0.0)
    book_features = ticks.filter(has_top_of_book_volume()).select(
        *TICKS.key,
        date_of("datetime").alias("tick_date"),
        mid_price().alias("mid"),
        compute_imbalance(col("bid_volume_1"), col("ask_volume_1")).alias(
            "queue_imbalance"
        ),
        compute_imbalance(book_depth("bid"), book_depth("ask")).alias(
            "depth_imbalance"
        ),
        trade_side.alias("trade_side"),
    )

    def compute_moves(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_move": coalesce(
                signum(col("mid") - lag("mid").over(window)), lit(0.0)
            ),
            "next_move": lead("mid").over(window) - col("mid"),
        }

    with_moves = Timeline.of(book_features, [*INSTRUMENT_KEY, "tick_date"]).sliding(
        compute_moves, before=1, after=1
    )
    examples = with_moves.filter(F.abs("next_move") > _MIN_MOVE * col("mid"))
    return examples.select(
        *TICKS.key, *MidMoveModel.FEATURES, (col("next_move") > 0).alias("went_up")
    )


class MidMoveModel(_LinearModel):
    """Logistic regression on order book pressure. All features lie between -1 and 1 for every instrument."""

    FEATURES = ["queue_imbalance", "depth_imbalance", "trade_side", "last_move"]

    @classmethod
    def fit(cls, examples: DataFrame, max_steps: int = 200) -> MidMoveModel:
        count, up_count = examples.agg(F.count("*"), count_if("went_up")).first()
        if up_count in (0, count):
            return cls(
                {"queue_imbalance": 1.0},
                fallback="one class" if count else "no examples",
            )
        return cls._fitted(
            LogisticRegression(regParam=1e-3, maxIter=max_steps),
            examples,
            cls.FEATURES,
            "went_up",
        )

    def up_probability(self) -> Column:
        return 1 / (1 + exp(-self._sum()))


def range_examples(bars: DataFrame) -> DataFrame:
    """Build lagged features and the `actual_range` label for valid daily bars with at least a week of history."""
    is_valid = is_positive("low_price", "high_price") & expr(
        "`interval` = 'd' AND high_price >= low_price"
    )
    actual_range = log_ratio("high_price", "low_price").alias("actual_range")
    ranges = bars.filter(is_valid).select(*INSTRUMENT_KEY, "datetime", actual_range)

    def compute_lagged_features(window: WindowSpec) -> dict[str, Column]:
        lookbacks = {
            "previous_range": 1,
            "week_mean": _WEEK,
            "month_mean": _MONTH,
            "quarter_mean": _QUARTER,
        }
        means = {
            name: avg("actual_range").over(window.rowsBetween(-lookback, -1))
            for name, lookback in lookbacks.items()
        }
        return means | {
            "week": sort_array(
                collect_list("actual_range").over(window.rowsBetween(-_WEEK, -1))
            )
        }

    examples = (
        Timeline.of(ranges, INSTRUMENT_KEY)
        .sliding(compute_lagged_features, before=_QUARTER)
        .filter(size("week") == _WEEK)
    )
    return examples.withColumn("week_median", get("week", _WEEK // 2)).drop("week")


class RangeModel(_LinearModel):
    """Least squares regression on the ranges of the past day, week, month and quarter, based on Corsi's HAR model.

    The weekly median provides a feature that is robust to a single erroneous high or low.
    """

    FEATURES = [
        "previous_range",
        "week_median",
        "week_mean",
        "month_mean",
        "quarter_mean",
    ]

    @classmethod
    def fit(cls, examples: DataFrame) -> RangeModel:
        count, label_stddev = examples.agg(
            F.count("*"), stddev_pop("actual_range")
        ).first()
        if not count or label_stddev < _MIN_MOVE:
            return cls(
                {"month_mean": 1.0},
                fallback="constant range" if count else "no examples",
            )
        # MLlib scales the penalty by the label's standard deviation. This small penalty only keeps the normal equations solvable.
        least_squares = LinearRegression(solver="normal", regParam=1e-3 * label_stddev)
        return cls._fitted(least_squares, examples, cls.FEATURES, "actual_range")

    def forecast(self) -> Column:
        return greatest(self._sum(), lit(0.0))
