"""Models on daily bars. Fitted models are saved under `root`, with a new version for each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeyard.functions.clock import timestamp_ntz_literal
from tapeyard.models.forecasts import RangeModel, range_examples
from tapeyard.models.regimes import RegimeModel, build_return_histories
from tapeyard.models.returns import MarketFactor, ReturnVectors
from tapeyard.models.similarity import (
    IVFIndex,
    cluster_by_similarity,
    find_nearest_peers,
)
from tapeyard.plans.workspace import resolve_output_folder
from tapeyard.records import BARS, INSTRUMENT_KEY
from tapeyard.sources.files import VersionedFolder, materialize, staged
from tapeyard.sources.snapshot import Snapshot


def approx_similar_instruments(
    spark: SparkSession, folder: str, probes: int | None = None
) -> DataFrame:
    """Find each instrument's five approximate nearest neighbours by daily returns, for hedging and pairs trading.

    Each query searches `probes` IVF cells. The default is calibrated for 97% recall of the true neighbours.
    """
    index = IVFIndex(ReturnVectors.of(Snapshot(spark, folder).data(BARS)))
    return find_nearest_peers(index, probes or index.probes_for_peers())


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster instruments linked directly or transitively by correlation, to find concentration risk and duplicates."""
    # An exact search probes most cells, so larger cells reduce how often each vector is replicated.
    return cluster_by_similarity(
        IVFIndex(
            ReturnVectors.of(Snapshot(spark, folder).data(BARS)), granularity=1 / 3
        )
    )


def approx_comovement_groups(
    spark: SparkSession, folder: str, probes: int | None = None
) -> DataFrame:
    """Cluster correlated instruments using approximate search, for datasets too large to compare every pair.

    Each query searches `probes` IVF cells. The default is calibrated for 99% recall of the correlated pairs.
    """
    index = IVFIndex(ReturnVectors.of(Snapshot(spark, folder).data(BARS)))
    return cluster_by_similarity(index, probes=probes or index.probes_for_links())


def market_factor_loadings(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Fit and save the dominant common factor of daily returns, and return each instrument's factor loading."""
    vectors = ReturnVectors.of(Snapshot(spark, folder).data(BARS))
    factor = MarketFactor.fit(vectors)
    VersionedFolder(resolve_output_folder(spark, root) / "market_factor").next().hold(
        factor.by_date(spark)
    )
    metrics = {
        "loading": factor.loading(),
        "explained_share": lit(factor.explained_share),
    }
    return vectors.rows.withColumns(metrics).select(
        *INSTRUMENT_KEY, "return_count", *metrics
    )


def daily_range_forecast(
    spark: SparkSession, folder: str, root: str | None = None, split: str = "2024-10-01"
) -> DataFrame:
    """Train a next-day high-low range model on bars before `split`, and return forecasts for the remaining bars."""
    examples = materialize(range_examples(Snapshot(spark, folder).data(BARS)))
    is_train = col("datetime") < timestamp_ntz_literal(datetime.fromisoformat(split))
    model = RangeModel.fit(examples.filter(is_train))
    model.save(resolve_output_folder(spark, root) / "daily_range")
    forecast = model.forecast().alias("forecast_range")
    return examples.filter(~is_train).select(
        *INSTRUMENT_KEY, "datetime", "actual_range", "previous_range", forecast
    )


def volatility_regimes(
    spark: SparkSession, folder: str, root: str | None = None, split: str = "2024-10-01"
) -> DataFrame:
    """Label each instrument's days as calm or turbulent, so that sweep results can be evaluated per regime.

    The model is trained on bars before `split`, so `running_probability` has no look-ahead bias from then on.
    """
    bars = Snapshot(spark, folder).data(BARS)
    train_bars = bars.filter(
        col("datetime") < timestamp_ntz_literal(datetime.fromisoformat(split))
    )
    with staged(build_return_histories(train_bars)) as histories:
        model = RegimeModel.fit(histories)
    model.save(resolve_output_folder(spark, root) / "volatility_regimes")
    return model.label(build_return_histories(bars))
