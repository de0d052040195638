"""Streaming ingestion of a live feed into the store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tapeyard.operators.validation import to_store_time, split_rows
from tapeyard.session import run_concurrently
from tapeyard.store.history import Feed, History
from tapeyard.store.quarantine import Quarantine
from tapeyard.streaming.batches import foreach_batch_writer


@dataclass
class Recorder:
    """Upserts a stream with the record kind's `feed_schema` and keeps the overview up to date.

    Each row is stored with its `seq` under the feed's `name`. Within a feed, the highest `seq` per key therefore
    wins regardless of which micro-batch it arrives in, and the stream is stateless. A feed whose `seq` resets
    needs a new name. Across feeds and batch saves, the last write wins. Invalid rows are quarantined
    individually in "invalid_rows", so a bad row does not block a live feed.

    Every saved series gets an exact row count and extended time bounds. With `recount=False` the overview is only
    incremented, which double-counts corrections and replays. Each micro-batch acquires the lease with a timeout of
    `patience` seconds, and other writers can acquire it between batches. A recorder that was killed during a
    micro-batch can be restarted once the store has been unlocked.
    """

    history: History
    exchanges: Sequence[str] | None = None
    name: str = "live"
    recount: bool = True
    patience: float = 600.0

    def follow(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer, checkpointed in the store under the recorder's `name`."""
        checkpoint = (
            self.history.root / "checkpoints" / f"{self.history.kind.name}_{self.name}"
        )
        return foreach_batch_writer(feed, checkpoint, self.record)

    def record(self, batch: DataFrame, number: int) -> None:
        """Save one micro-batch. The batch may be retried with the same batch ID (`number`)."""
        history = self.history
        quarantine = Quarantine(self.history, "invalid_rows")
        with history.writing(self.patience):
            valid, invalid = split_rows(
                batch, history.kind, history.exchanges.narrowed_to(self.exchanges)
            )
            records = to_store_time(valid, history.zone)
            run_concurrently(
                history.spark,
                lambda: history.commit(
                    records, "seq", Feed(self.name), stream=not self.recount
                ),
                lambda: quarantine.put(
                    invalid.withColumn("feed", lit(self.name)), f"{self.name}-{number}"
                ),
            )
