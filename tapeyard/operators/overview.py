"""Compute overviews (row count and first and last timestamp per series) and update them after saves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapeyard.operators.keyed import upsert_by_key

_STAT_COLUMNS = ["count", "start_dt", "end_dt"]


def describe_series(df: DataFrame, series_cols: list[str]) -> DataFrame:
    """Compute the actual row count and time range per series. `df` must not contain duplicate keys."""
    return df.groupBy(series_cols).agg(
        count("*").alias("count"),
        F.min("datetime").alias("start_dt"),
        F.max("datetime").alias("end_dt"),
    )


def describe_by_position(
    df: DataFrame, series_cols: list[str], order_col: str
) -> DataFrame:
    """Compute an overview without deduplicating, taking time bounds from the first and last row by `order_col`."""
    return df.groupBy(series_cols).agg(
        count("*").alias("count"),
        min_by("datetime", order_col).alias("start_dt"),
        max_by("datetime", order_col).alias("end_dt"),
    )


def appended(
    overview: DataFrame, saved_stats: DataFrame, series_cols: list[str]
) -> DataFrame:
    """Update the overview with `saved_stats` from a streaming append, reporting the `action` taken per series.

    Stored rows are not read: appended rows are assumed to be newer than all of them. As a result, replayed rows
    are double-counted and late rows move `end_dt` backwards.
    """
    stat_exprs = [
        col("listed.count") + col("saved.count"),
        col("listed.start_dt"),
        col("saved.end_dt"),
    ]
    return _update_stats(
        _join_overviews(series_cols, listed=overview, saved=saved_stats),
        series_cols,
        "appended",
        stat_exprs,
    )


def refreshed(
    overview: DataFrame,
    saved_stats: DataFrame,
    counts: DataFrame,
    series_cols: list[str],
) -> DataFrame:
    """Update the overview with `saved_stats` from a bulk save, reporting the `action` taken per series.

    Series already in the overview take their actual post-save `count` from `counts`. Their time bounds never shrink.
    """
    recounts = counts.withColumnRenamed("count", "recount")
    stat_exprs = [
        col("recount"),
        least("listed.start_dt", "saved.start_dt"),
        greatest("listed.end_dt", "saved.end_dt"),
    ]
    joined = _join_overviews(series_cols, listed=overview, saved=saved_stats).join(
        recounts, series_cols, "left"
    )
    return _update_stats(joined, series_cols, "refreshed", stat_exprs)


def refresh_overview_stats(
    overview: DataFrame, actual_stats: DataFrame, series_cols: list[str]
) -> DataFrame:
    """Upsert `actual_stats` into the overview, leaving rows for series without data unchanged."""
    return upsert_by_key(overview, actual_stats, series_cols)


def detect_drift(
    overview: DataFrame, stored: DataFrame, series_cols: list[str]
) -> DataFrame:
    """Compare recorded and actual statistics per series, classifying any mismatch in `status`."""
    count_differs = F.expr("listed.count != actual.count")
    bounds_differ = F.expr(
        "listed.start_dt != actual.start_dt OR listed.end_dt != actual.end_dt"
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("actual").isNull(), "orphan")
        .when(count_differs & bounds_differ, "wrong_both")
        .when(count_differs, "wrong_count")
        .when(bounds_differ, "wrong_bounds")
        .otherwise("ok")
    )
    return _join_overviews(
        series_cols, listed=overview, actual=describe_series(stored, series_cols)
    ).select(
        *series_cols,
        col("listed.count").alias("listed_count"),
        col("listed.start_dt").alias("listed_start"),
        col("listed.end_dt").alias("listed_end"),
        coalesce("actual.count", lit(0)).alias("true_count"),
        col("actual.start_dt").alias("true_start"),
        col("actual.end_dt").alias("true_end"),
        status.alias("status"),
    )


def _join_overviews(series_cols: list[str], **overviews: DataFrame) -> DataFrame:
    """Full outer join two overviews by series, with each side's statistics in a struct that is null if unmatched."""
    left, right = (
        df.select(*series_cols, struct(_STAT_COLUMNS).alias(name))
        for name, df in overviews.items()
    )
    return left.join(right, series_cols, "full")


def _update_stats(
    joined: DataFrame, series_cols: list[str], action: str, stat_exprs: list[Column]
) -> DataFrame:
    """Apply `stat_exprs` to series in both the overview and the save. New series are initialized from the save."""
    is_new = col("listed").isNull()
    is_untouched = col("saved").isNull()
    merged_stats = struct(
        *(expr.alias(name) for name, expr in zip(_STAT_COLUMNS, stat_exprs))
    )
    return joined.select(
        *series_cols,
        when(is_new | is_untouched, coalesce("listed", "saved"))
        .otherwise(merged_stats)
        .alias("figures"),
        when(is_new, "seeded")
        .when(is_untouched, "untouched")
        .otherwise(action)
        .alias("action"),
    ).select(*series_cols, "figures.*", "action")
