"""Replay of a journal of upserts and series deletes to bring a restored store up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tapeyard.operators.keyed import latest_per_key, lookup_join, upsert_by_key
from tapeyard.operators.validation import to_store_time, split_rows
from tapeyard.session import run_concurrently
from tapeyard.sources.files import staged
from tapeyard.store.history import History, with_empty_feed_seqs
from tapeyard.store.quarantine import Quarantine


class JournalReplay:
    """Replays `feed` in `seq` order, applying each of `deletes` right after the feed row with its `after_seq`.

    Events are applied in batches. Within a step, only the last delete per series and the latest subsequent row
    per key matter, so each step rewrites the affected partitions once. An interrupted step is safe to rerun,
    and completed steps are checkpointed in the store under the journal's `name`.
    """

    def __init__(
        self,
        history: History,
        feed: DataFrame,
        deletes: DataFrame,
        exchanges: Sequence[str] | None = None,
        name: str = "journal",
    ):
        self.history = history
        self.feed = feed
        self.deletes = deletes.select(
            *history.kind.series, col("after_seq").alias("seq")
        )
        self.exchanges = exchanges
        self.name = name
        self.progress = history.root / "progress" / f"{history.kind.name}_{name}"

    def applied_through(self) -> int | None:
        """Return the highest checkpointed `seq`, or None if no step has completed."""
        return max(
            (
                self.progress.read_note(file_name)["seq"]
                for file_name in self.progress.names("*.json")
            ),
            default=None,
        )

    def extent(self) -> tuple[int, int]:
        """Return the minimum and maximum `seq` in the journal."""
        events_df = self.feed.select("seq").unionByName(self.deletes.select("seq"))
        min_seq, max_seq = events_df.agg(F.min("seq"), F.max("seq")).first()
        return min_seq or 0, max_seq or 0

    def advance(self, through: int | None = None) -> None:
        """Apply pending events up to and including `through` (by default all), then rebuild the overview."""
        history = self.history
        through = self.extent()[1] if through is None else through
        with history.writing(), history.counts.changing():
            applied_seq = self.applied_through()
            if applied_seq is not None and through <= applied_seq:
                return
            seq_filter = (
                f"seq <= {through}"
                if applied_seq is None
                else f"seq > {applied_seq} AND seq <= {through}"
            )
            exchanges = history.exchanges.narrowed_to(self.exchanges)
            valid_df, invalid_df = split_rows(
                self.feed.filter(seq_filter), history.kind, exchanges
            )
            # A null feed excludes these rows from resubmission, which could otherwise undo a later delete.
            invalid_df = invalid_df.withColumn("feed", lit(None).cast("string"))
            delivery = (
                f"{self.name}-after-{'start' if applied_seq is None else applied_seq}"
            )
            run_concurrently(
                history.spark,
                lambda: self._apply(
                    to_store_time(valid_df, history.zone),
                    self.deletes.filter(seq_filter),
                ),
                lambda: Quarantine(history, "invalid_rows").put(invalid_df, delivery),
            )
            history.rebuild_overview(drop_orphans=True)
            self.progress.write_note(f"through-{through}.json", {"seq": through})

    def _apply(self, upserts_df: DataFrame, deletes_df: DataFrame) -> None:
        kind = self.history.kind
        table = self.history.table
        last_deletes_df = deletes_df.groupBy(kind.series).agg(
            F.max("seq").alias("deleted_after")
        )
        effective_df = lookup_join(
            upserts_df, last_deletes_df, kind.series, "left"
        ).filter("deleted_after IS NULL OR seq > deleted_after")
        with staged(
            with_empty_feed_seqs(
                latest_per_key(effective_df, kind.key, "seq").select(kind.columns)
            )
        ) as latest_df:
            to_delete_df = self.history.rows_of(last_deletes_df)
            affected_partitions = table.partitions_of(
                to_delete_df.select(kind.key).unionByName(latest_df.select(kind.key))
            )
            retained_df = lookup_join(
                table.read(affected_partitions),
                last_deletes_df,
                kind.series,
                "left_anti",
            )
            table.replace(
                affected_partitions, upsert_by_key(retained_df, latest_df, kind.key)
            )
