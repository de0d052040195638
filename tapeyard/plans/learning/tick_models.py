"""Models on ticks. Fitted models are saved under `root`, with a new version for each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeyard.functions.clock import timestamp_ntz_literal
from tapeyard.models.anomalies import fit_baselines, score_ticks
from tapeyard.models.forecasts import MidMoveModel, mid_move_examples
from tapeyard.models.tiers import LiquidityTiers, compute_liquidity_features
from tapeyard.operators.validation import to_store_time
from tapeyard.plans.workspace import resolve_output_folder
from tapeyard.records import TICKS
from tapeyard.sources.files import VersionedFolder, materialize
from tapeyard.sources.snapshot import Snapshot


def liquidity_tiers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Cluster instruments into four tiers by tick activity, spread and queue size; tier 1 has the tightest spread."""
    features = materialize(
        compute_liquidity_features(Snapshot(spark, folder).data(TICKS))
    )
    model = LiquidityTiers.fit(features)
    model.save(resolve_output_folder(spark, root) / "liquidity_tiers")
    return features.withColumn("tier", model.tier())


def next_mid_move_model(
    spark: SparkSession, folder: str, root: str | None = None, split: str = "2024-11-08"
) -> DataFrame:
    """Train on order books before `split` to predict whether the next mid-price move is up, and score later ticks."""
    examples = materialize(mid_move_examples(Snapshot(spark, folder).data(TICKS)))
    is_train = col("datetime") < timestamp_ntz_literal(datetime.fromisoformat(split))
    model = MidMoveModel.fit(examples.filter(is_train))
    model.save(resolve_output_folder(spark, root) / "next_mid_move")
    return examples.filter(~is_train).select(
        *TICKS.key, "went_up", model.up_probability().alias("up_probability")
    )


def tick_anomaly_scores(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Fit per-instrument baselines on stored ticks, and return deduplicated scores for feed rows with non-null keys."""
    snapshot = Snapshot(spark, folder)
    version = VersionedFolder(
        resolve_output_folder(spark, root) / "tick_baselines"
    ).next()
    baselines = version.hold(fit_baselines(snapshot.data(TICKS)))
    incoming = to_store_time(
        snapshot.feed(TICKS).dropna(subset=TICKS.key), snapshot.zone
    )
    return score_ticks(incoming, baselines, keep=["seq", *TICKS.key]).distinct()
