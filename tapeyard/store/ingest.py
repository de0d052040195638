"""Bulk ingestion from feeds, JSON files and other time zones, quarantining bad input instead of failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tapeyard.functions.clock import convert_zone
from tapeyard.operators.keyed import lookup_join
from tapeyard.operators.validation import (
    to_store_time,
    refused_batches,
    rejection_reason,
    split_rejected_batches,
    split_by_reason,
)
from tapeyard.session import run_concurrently
from tapeyard.sources.files import materialize, scratch_scope, staged
from tapeyard.sources.json_lines import parse_lines
from tapeyard.store.history import Feed, History
from tapeyard.store.quarantine import Quarantine

# All save-call journals share one feed. Only resubmitted rows must have a higher `seq` than the stored one.
SAVE_CALLS_FEED = Feed("save calls", only_newer=False)
# Maximum number of rejected batches to broadcast. Above this, the join shuffles the entire feed.
_BROADCAST_BATCHES = 500_000


def validate_feed(
    history: History, feed: DataFrame, exchanges: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Split `feed` into accepted rows, converted to store time, and the rows of rejected batches."""
    rejections_df = materialize(
        refused_batches(feed, history.kind, history.exchanges.narrowed_to(exchanges))
    )
    can_broadcast = rejections_df.count() <= _BROADCAST_BATCHES
    accepted_df, rejected_df = split_rejected_batches(
        feed, broadcast(rejections_df) if can_broadcast else rejections_df
    )
    return to_store_time(accepted_df, history.zone), rejected_df


def save_feed(
    history: History,
    feed: DataFrame,
    exchanges: Sequence[str] | None = None,
    delivery: str | None = None,
) -> None:
    """Apply a journal of save calls in a single upsert.

    `feed` has the kind's `feed_schema`. As in `History.save`, a call (`batch_id`) with any invalid row is
    rejected entirely. Its rows go to the "refused_batches" quarantine. The highest `seq` wins per key.
    """
    with history.writing(), scratch_scope():
        accepted_df, rejected_df = validate_feed(history, feed, exchanges)
        run_concurrently(
            history.spark,
            lambda: history.commit(accepted_df, "seq", SAVE_CALLS_FEED),
            lambda: Quarantine(history, "refused_batches").put(rejected_df, delivery),
        )


def resubmit(history: History) -> None:
    """Revalidate quarantined batches and live rows, e.g. after allowing an exchange, and save those that pass.

    A row never overwrites one from the same feed with a higher `seq`. Failures stay quarantined with their reason.
    """
    kind = history.kind

    def commit_revalidated(
        quarantine: Quarantine, checked_df: DataFrame, feed: str
    ) -> None:
        with staged(checked_df) as staged_df:
            history.commit(
                to_store_time(staged_df.filter("reason IS NULL"), history.zone),
                "seq",
                Feed(feed),
            )
            quarantine.revise(staged_df)

    batch_quarantine = Quarantine(history, "refused_batches")
    row_quarantine = Quarantine(history, "invalid_rows")
    with history.writing():
        exchanges = history.exchanges.read()
        batch_key = ["delivery", "batch_id"]
        if not batch_quarantine.read().isEmpty():
            retry_df = batch_quarantine.read().drop("invalid_seq", "reason")
            commit_revalidated(
                batch_quarantine,
                lookup_join(
                    retry_df,
                    refused_batches(retry_df, kind, exchanges, batch_key),
                    batch_key,
                    "left",
                ),
                SAVE_CALLS_FEED.name,
            )
        for (feed,) in sorted(
            row_quarantine.read("feed string")
            .select("feed")
            .dropna()
            .distinct()
            .collect()
        ):
            retry_df = row_quarantine.read().filter(col("feed") == feed)
            commit_revalidated(
                row_quarantine,
                retry_df.withColumn("reason", rejection_reason(kind, exchanges)),
                feed,
            )


def import_lines(
    history: History,
    lines: DataFrame,
    exchanges: Sequence[str] | None = None,
    delivery: str | None = None,
) -> None:
    """Upsert the records in JSON `lines` (`line_id`, `file_name`, `payload`), keeping the last line per key.

    Lines that fail parsing or validation go to the "invalid_lines" quarantine.
    """
    kind = history.kind
    source_cols = ["line_id", "file_name", "payload"]
    exchanges = history.exchanges.narrowed_to(exchanges)
    with history.writing(), staged(
        parse_lines(lines.select(source_cols), kind, history.zone, exchanges)
    ) as parsed_df:
        valid_df, invalid_df = split_by_reason(parsed_df)
        run_concurrently(
            history.spark,
            lambda: history.commit(valid_df, "line_id"),
            lambda: Quarantine(history, "invalid_lines").put(
                invalid_df.select(*source_cols, "reason"), delivery
            ),
        )


def copy_from_zone(
    target: History, rows: DataFrame, source_zone: str, delivery: str | None = None
) -> DataFrame:
    """Convert records from local time in `source_zone` to the target store's time zone and save them.

    A DST fall-back in the target zone can map two records to one key. The later one is kept and the other goes to
    the "zone_collisions" quarantine. Return each new key with the kept record's `source_dt` and `merged_rows`.
    """
    kind = target.kind
    target_time = convert_zone("datetime", source_zone, target.zone)
    converted_df = rows.withColumns(
        {"source_dt": col("datetime"), "datetime": target_time}
    )
    key_window = Window.partitionBy(kind.key)
    annotated_df = materialize(
        converted_df.withColumns(
            {
                "winner_dt": F.max("source_dt").over(key_window),
                "merged_rows": count("*").over(key_window),
            }
        )
    )
    latest_df = annotated_df.filter("source_dt = winner_dt")
    superseded_df = annotated_df.filter("source_dt != winner_dt").withColumn(
        "reason", lit("repeated hour")
    )
    quarantine = Quarantine(target, "zone_collisions")
    with target.writing():
        run_concurrently(
            target.spark,
            lambda: target.commit(latest_df),
            lambda: quarantine.put(superseded_df, delivery),
        )
    return latest_df.select(*kind.key, "source_dt", "merged_rows")
