"""Persistent log of the rows a streaming job has processed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tapeyard.functions.clock import MINUTE, floor_to_interval, add_micros
from tapeyard.operators.keyed import latest_per_key, lookup_join
from tapeyard.records import INSTRUMENT_KEY, TICKS
from tapeyard.sources.table import ScanBounds, TimePartitionedTable


def get_distinct_minutes(df: DataFrame, *offsets: int) -> DataFrame:
    """Return the distinct (instrument, minute) pairs in `df`, including those shifted by `offsets` minutes."""
    starts = array(
        *(
            add_micros(floor_to_interval("datetime", MINUTE), offset * MINUTE)
            for offset in (0, *offsets)
        )
    )
    return df.select(*INSTRUMENT_KEY, explode(starts).alias("datetime")).distinct()


@dataclass(frozen=True)
class FeedLog:
    """An append-only table of feed rows: key, `seq`, `micro_batch` ID and selected value columns.

    Rows can arrive arbitrarily late, so a state store would have to retain every tick indefinitely. The log is
    stored as partitioned Parquet instead, and each micro-batch reads only the partitions and time range within
    its scan bounds. A retried micro-batch appends duplicate rows, which both read methods tolerate.
    """

    table: TimePartitionedTable

    def append(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch.withColumn("micro_batch", lit(batch_id)))

    def unseen(
        self, batch: DataFrame, bounds: ScanBounds, batch_id: int, dedup_key: list[str]
    ) -> DataFrame:
        """Return the distinct `dedup_key` values in `batch` not seen in an earlier micro-batch.

        `dedup_key` must include the table's key columns.
        """
        previous_rows = self.table.read_extent(bounds).filter(
            col("micro_batch") < batch_id
        )
        return (
            batch.select(dedup_key)
            .distinct()
            .join(previous_rows, dedup_key, "left_anti")
        )

    def current_in(self, minutes: DataFrame, bounds: ScanBounds) -> DataFrame:
        """Return the highest-`seq` row per key in the given (instrument, minute) pairs, with a `minute` column."""
        log_rows = self.table.read_extent(bounds).withColumn(
            "minute", floor_to_interval("datetime", MINUTE)
        )
        lookup = minutes.withColumnRenamed("datetime", "minute")
        return latest_per_key(
            lookup_join(log_rows, lookup, [*INSTRUMENT_KEY, "minute"], "left_semi"),
            TICKS.key,
            "seq",
        )
