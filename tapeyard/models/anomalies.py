"""Detect anomalous ticks by scoring them against per-instrument baselines.

Fixed rules catch impossible ticks. They cannot tell that a spread of 2 percent is normal for one option but
extreme for an index future, or that a recorder's clock has jumped. Historical quantiles can, and unlike
means they are robust to outliers in the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    zip_with,
)

from tapeyard.functions.clock import SECOND, micros_between
from tapeyard.functions.prices import (
    has_top_of_book_volume,
    is_positive,
    has_valid_quote,
    log_ratio,
    mid_price,
    relative_spread,
)
from tapeyard.operators.keyed import lookup_join
from tapeyard.records import INSTRUMENT_KEY
from tapeyard.sources.files import materialize

# Distance from the median to the 5th and 95th percentiles of a normal distribution, in standard deviations.
_TAIL_Z_SCORE = 1.645
_PERCENTILE_ACCURACY = 200


@dataclass(frozen=True)
class _Feature:
    """A per-tick feature expression, null where undefined, and a floor on its estimated standard deviation."""

    value: Column
    least_deviation: float


def _build_features() -> dict[str, _Feature]:
    is_traded = is_positive("last_price")
    day_move = log_ratio("last_price", "pre_close")
    spreads_from_mid = (col("last_price") - mid_price()) / (
        col("ask_price_1") - col("bid_price_1")
    )
    return {
        "day_move": _Feature(
            when(is_traded & is_positive("pre_close"), day_move), 0.02
        ),
        "trade_from_quote": _Feature(
            when(is_traded & has_valid_quote(), spreads_from_mid), 1.0
        ),
        "spread": _Feature(when(has_valid_quote(), log(relative_spread())), 0.35),
        "queue_size": _Feature(
            when(
                has_top_of_book_volume(), log(col("bid_volume_1") + col("ask_volume_1"))
            ),
            0.5,
        ),
        "trade_size": _Feature(
            when(is_positive("last_volume"), log("last_volume")), 0.5
        ),
        "recording_delay": _Feature(
            asinh(micros_between("datetime", "localtime") / SECOND), 0.5
        ),
    }


def fit_baselines(ticks: DataFrame) -> DataFrame:
    """Compute each feature's 5th, 50th and 95th percentiles and non-null `_count` per instrument.

    Rows with a null `symbol` are exchange-level baselines: the median of the instrument medians, with tails
    wide enough to cover those of most instruments.
    """
    features = _build_features()
    feature_values = ticks.select(
        *INSTRUMENT_KEY,
        *(feature.value.alias(name) for name, feature in features.items()),
    )
    baselines = materialize(
        feature_values.groupBy(INSTRUMENT_KEY).agg(
            *(
                percentile_approx(name, [0.05, 0.5, 0.95], _PERCENTILE_ACCURACY).alias(
                    name
                )
                for name in features
            ),
            *(count(name).alias(f"{name}_count") for name in features),
        )
    )

    def pool_percentiles(name: str) -> Column:
        percentiles = (
            percentile_approx(col(name)[i], quantile, _PERCENTILE_ACCURACY)
            for i, quantile in enumerate([0.25, 0.5, 0.75])
        )
        return array(*percentiles).alias(name)

    return baselines.unionByName(
        baselines.groupBy("exchange").agg(*map(pool_percentiles, features)),
        allowMissingColumns=True,
    )


def score_ticks(
    ticks: DataFrame,
    baselines: DataFrame,
    keep: list[str],
    threshold: float = 6.0,
    exchange_weight: float = 5.0,
) -> DataFrame:
    """Return the `keep` columns and each tick's largest absolute robust z-score across all features.

    An instrument's percentiles are blended with its exchange's, which are weighted as `exchange_weight` observations.
    Adds `score`, the top-scoring feature (`trait`), the instrument's weight in the blend (`own_weight`) and `is_anomaly`.
    The first three are null if all of a tick's features are null or its exchange has no history.
    """
    features = _build_features()

    def build_baseline_array(
        instrument_weight: Callable[[str], Column], suffix: str
    ) -> Column:
        return array(
            *(
                _blend_baseline(name, feature, instrument_weight(name), suffix)
                for name, feature in features.items()
            )
        )

    def score_feature(value: Column, baseline: Column) -> Column:
        residual = value - baseline["median"]
        score = greatest(residual / baseline["above"], -residual / baseline["below"])
        metadata = (baseline[name].alias(name) for name in ("trait", "own_weight"))
        return when(residual.isNotNull(), struct(score.alias("score"), *metadata))

    exchanges = baselines.filter("symbol IS NULL")
    pooled = exchanges.select(
        "exchange", *(col(name).alias(f"{name}_pooled") for name in features)
    )
    blended = build_baseline_array(
        lambda name: col(f"{name}_count") / (col(f"{name}_count") + exchange_weight),
        "_pooled",
    )
    instrument_baselines = lookup_join(baselines, pooled, ["exchange"]).select(
        *INSTRUMENT_KEY, blended.alias("by_instrument")
    )
    exchange_baselines = exchanges.select(
        "exchange", build_baseline_array(lambda _: lit(0.0), "").alias("by_exchange")
    )

    feature_values = ticks.select(
        *keep, array(*(feature.value for feature in features.values())).alias("traits")
    )
    joined = lookup_join(
        lookup_join(feature_values, instrument_baselines, INSTRUMENT_KEY, "left"),
        exchange_baselines,
        ["exchange"],
        "left",
    )
    feature_scores = zip_with(
        "traits", coalesce("by_instrument", "by_exchange"), score_feature
    )
    scored = joined.withColumn("worst", array_max(feature_scores)).select(
        *keep, "worst.*"
    )
    return scored.withColumn(
        "is_anomaly", coalesce(col("score") > threshold, lit(False))
    )


def _blend_baseline(
    name: str, feature: _Feature, instrument_weight: Column, pooled_suffix: str
) -> Column:
    """Return a feature's blended median with separate lower and upper deviations, since sizes and delays are skewed."""
    pooled = col(name + pooled_suffix)
    low, median, high = (
        instrument_weight * coalesce(name, pooled)[i]
        + (1 - instrument_weight) * pooled[i]
        for i in range(3)
    )
    deviations = (
        greatest(tail_width / _TAIL_Z_SCORE, lit(feature.least_deviation)).alias(side)
        for side, tail_width in {"below": median - low, "above": high - median}.items()
    )
    return struct(
        lit(name).alias("trait"),
        instrument_weight.alias("own_weight"),
        median.alias("median"),
        *deviations,
    )
