"""Reports on the contents of a feed of save batches and the effect of writing it to the store.

In a feed, `seq` is the send order and `batch_id` identifies a row's save call. Rows with the same `seq` are
duplicate deliveries of one row. Timestamps must already be in the store's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tapeyard.functions.clock import micros_between
from tapeyard.functions.prices import matching_labels
from tapeyard.operators.keyed import latest_per_key, lookup_join
from tapeyard.operators.timeline import Timeline, max_before, min_after, sum_before
from tapeyard.records import RecordKind
from tapeyard.sources.files import materialize


def get_delivered_keys(feed: DataFrame, kind: RecordKind) -> DataFrame:
    """Return deduplicated envelope and key columns with a `deliveries` count, dropping rows with incomplete keys."""
    valid_rows = feed.dropna(subset=kind.key)
    return valid_rows.groupBy("seq", "batch_id", "is_stream", *kind.key).agg(
        F.count("*").alias("deliveries")
    )


def batch_summaries(feed: DataFrame, kind: RecordKind) -> DataFrame:
    """Summarize each batch per series: counts, first and last timestamps sent, and min and max timestamps.

    A batch is `well_formed` if it contains a single series whose timestamps strictly increase in send order.
    """
    group_cols = ["batch_id", *kind.series]
    summaries = (
        Timeline.of(feed, group_cols, ["seq"])
        .then(get_delivered_keys(feed, kind))
        .previous("datetime")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("datetime").alias("key_count"),
            min_by("datetime", "seq").alias("first_dt"),
            max_by("datetime", "seq").alias("last_dt"),
            F.min("datetime").alias("min_dt"),
            F.max("datetime").alias("max_dt"),
            expr("count_if(datetime <= previous_datetime) = 0 AS is_rising"),
        )
    )
    batch_series = feed.dropna(subset=kind.key).select(group_cols).distinct()
    multi_series_batches = (
        batch_series.groupBy("batch_id")
        .agg(F.count("*").alias("series_count"))
        .filter("series_count > 1")
    )
    joined = lookup_join(summaries, multi_series_batches, ["batch_id"], "left")
    well_formed = expr("is_rising AND series_count IS NULL")
    return joined.withColumn("well_formed", well_formed).drop(
        "is_rising", "series_count"
    )


def summarize_late_arrivals(feed: DataFrame, kind: RecordKind) -> DataFrame:
    """Count redeliveries, duplicate keys and late rows (older than a previously sent row) per series."""
    timeline = Timeline.of(feed, kind.series, ["seq"]).then(
        get_delivered_keys(feed, kind)
    )
    lateness_us = greatest(micros_between("datetime", "newest_dt"), lit(0))
    return (
        timeline.running(newest_dt=max_before(col("datetime")))
        .groupBy(kind.series)
        .agg(
            F.count("*").alias("sent"),
            (F.sum("deliveries") - F.count("*")).alias("redelivered"),
            (F.count("*") - count_distinct("datetime")).alias("repeated_keys"),
            count_if(lateness_us > 0).alias("late_rows"),
            F.max(lateness_us).alias("max_lateness_us"),
        )
    )


def preview_upsert(
    stored: DataFrame, accepted: DataFrame, kind: RecordKind
) -> DataFrame:
    """Count the `accepted` rows per series that an upsert would treat as superseded, inserted, unchanged or changed.

    `erasing` counts the updates that would overwrite a stored value with null.
    """
    sent_counts = (
        get_delivered_keys(accepted, kind)
        .groupBy(kind.series)
        .agg(F.count("*").alias("sent"))
    )
    latest_records = latest_per_key(accepted, kind.key, "seq").select(
        *kind.key, struct(kind.values).alias("new")
    )
    joined = latest_records.join(
        stored.select(*kind.key, struct(kind.values).alias("old")), kind.key, "left"
    )
    nullable_cols = [name for name in kind.values if name not in kind.required]
    null_overwrite_sql = (
        " OR ".join(
            f"new.`{name}` IS NULL AND old.`{name}` IS NOT NULL"
            for name in nullable_cols
        )
        or "false"
    )
    # Within a struct, null equals null and NaN equals NaN.
    outcome_counts = joined.groupBy(kind.series).agg(
        F.count("*").alias("winners"),
        expr("count_if(old IS NULL) AS inserted"),
        expr("count_if(old = new) AS unchanged"),
        expr("count_if(old != new) AS changed"),
        expr(f"count_if({null_overwrite_sql}) AS erasing"),
    )
    metric_exprs = [
        "sent",
        "sent - winners AS superseded",
        "inserted",
        "unchanged",
        "changed",
        "erasing",
    ]
    return sent_counts.join(outcome_counts, kind.series).select(
        *kind.series, *map(expr, metric_exprs)
    )


def build_revision_history(
    stored: DataFrame, feed: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return every version of the records changed by a valid `feed`, starting with the stored version, if any.

    Each version is valid from `from_seq` until `to_seq`. Resending unchanged values does not create a new version.
    """
    values = struct(kind.values).alias("content")
    null_seq = lit(None).cast("long").alias("seq")
    stored_versions = stored.join(
        feed.select(kind.key).distinct(), kind.key, "left_semi"
    ).select(*kind.key, null_seq, values)
    # The stored version has a null seq, so it sorts first.
    timeline = Timeline.of(feed, kind.key, ["seq"]).then(
        stored_versions.union(feed.select(*kind.key, "seq", values).distinct())
    )
    changes = timeline.previous("content").filter("NOT (content <=> previous_content)")
    versions = timeline.then(changes).running(
        earlier=sum_before(lit(1)), to_seq=min_after(col("seq"))
    )
    content = col("content")
    previous_content = col("previous_content")
    changed_cols = matching_labels(
        {
            name: ~content[name].eqNullSafe(previous_content[name])
            for name in kind.values
        }
    )
    return versions.filter("earlier > 0 OR to_seq IS NOT NULL").select(
        *(name if name in kind.key else f"content.{name}" for name in kind.columns),
        (col("earlier") + 1).cast("int").alias("version"),
        col("seq").alias("from_seq"),
        "to_seq",
        when(previous_content.isNull(), "")
        .otherwise(array_join(changed_cols, ","))
        .alias("changed_columns"),
    )


def build_positional_overview(
    stored: DataFrame, overview: DataFrame, feed: DataFrame, kind: RecordKind
) -> DataFrame:
    """Build the overview that results from assuming each batch in `feed` is a single sorted series.

    Each batch is attributed entirely to the series of its first row, with its first and last rows' timestamps as
    bounds. It *seeds* a series missing from the overview, *appends* if marked as streaming, and otherwise
    *recounts*. This reproduces overviews inherited from recorders that use the same logic.

    Batches do not need to be applied sequentially: the count depends only on the last recount and the batches
    after it, and the end time only on the last seed or append and the recounts after it.
    """
    series_cols = kind.series
    delivered_keys = get_delivered_keys(feed, kind)
    batches = _attribute_calls_to_series(delivered_keys, overview, series_cols)
    last_operations = materialize(
        batches.groupBy(series_cols).agg(
            expr("max(IF(is_recount, batch_id, NULL)) AS last_recount"),
            expr("max(IF(is_recount, NULL, turn)) AS last_append"),
        )
    )
    series_stats = (
        lookup_join(batches, last_operations, series_cols)
        .groupBy(series_cols)
        .agg(
            expr(
                "sum(IF(last_recount IS NULL OR batch_id > last_recount, n, 0)) AS added"
            ),
            expr("min(IF(is_recount OR is_seed, first_dt, NULL)) AS start_dt"),
            expr("max(IF(turn >= last_append, last_dt, NULL)) AS end_dt"),
        )
    )

    all_keys = delivered_keys.select(*kind.key, "batch_id").unionByName(
        stored.select(kind.key), allowMissingColumns=True
    )
    recounted_series = last_operations.filter("last_recount IS NOT NULL").select(
        *series_cols, "last_recount"
    )
    keys_at_recount = lookup_join(all_keys, recounted_series, series_cols).filter(
        "batch_id IS NULL OR batch_id <= last_recount"
    )
    recounts = keys_at_recount.groupBy(series_cols).agg(
        count_distinct("datetime").alias("recount")
    )
    count = expr("coalesce(recount, 0) + added AS count")
    return series_stats.join(recounts, series_cols, "left").select(
        *series_cols, count, "start_dt", "end_dt"
    )


def _attribute_calls_to_series(
    delivered_keys: DataFrame, overview: DataFrame, series_cols: list[str]
) -> DataFrame:
    """Attribute each batch to a series, with `turn`, `n`, `first_dt`, `last_dt`, `is_seed` and `is_recount`.

    An existing overview row acts as the seed batch: its `turn` holds a null `batch_id`, which sorts first.
    """
    batches = delivered_keys.groupBy("batch_id").agg(
        min_by(
            struct(*series_cols, "is_stream", col("datetime").alias("first_dt")), "seq"
        ).alias("head"),
        max_by("datetime", "seq").alias("last_dt"),
        F.count("*").alias("n"),
    )
    batches = materialize(batches.select("head.*", "batch_id", "last_dt", "n"))
    overview_seeds = overview.withColumnsRenamed(
        {"start_dt": "first_dt", "end_dt": "last_dt", "count": "n"}
    )
    all_batches = batches.unionByName(
        overview_seeds, allowMissingColumns=True
    ).withColumn("turn", struct("batch_id"))
    seeds = all_batches.groupBy(series_cols).agg(F.min("turn").alias("seed"))
    operation_flags = {
        "is_seed": expr("turn = seed"),
        "is_recount": expr("turn != seed AND NOT is_stream"),
    }
    return lookup_join(all_batches, seeds, series_cols).withColumns(operation_flags)
