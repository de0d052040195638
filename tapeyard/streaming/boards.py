"""Live tables with a few rows per instrument: the latest quote, the overview and the recording spans."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tapeyard.functions.clock import MINUTE, floor_to_interval
from tapeyard.operators.keyed import lookup_join
from tapeyard.operators.overview import describe_series
from tapeyard.operators.ranges import chain_ranges
from tapeyard.operators.timeline import Timeline
from tapeyard.operators.validation import split_rows
from tapeyard.records import INSTRUMENT_KEY, TICKS, TOP_OF_BOOK
from tapeyard.session import run_concurrently
from tapeyard.sources.files import staged
from tapeyard.sources.table import Table, get_bucket_ids
from tapeyard.streaming.live_table import LiveTable

_QUOTE_COLUMNS = ["last_price", *TOP_OF_BOOK, "volume"]


class QuoteBoard(LiveTable):
    """The latest quote per instrument. Late ticks never overwrite it, but corrections to that quote do."""

    @cached_property
    def table(self) -> Table:
        columns = {"datetime": "timestamp_ntz", "seq": "bigint"} | dict.fromkeys(
            _QUOTE_COLUMNS, "double"
        )
        return self._by_instrument("quotes", columns)

    def follow(self, ticks: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts updates from a streaming aggregation with one state row per instrument."""
        latest = F.max(struct("datetime", "seq", *_QUOTE_COLUMNS)).alias("quote")
        quotes = (
            self._keyed(ticks, *_QUOTE_COLUMNS)
            .groupBy(INSTRUMENT_KEY)
            .agg(latest)
            .select(*INSTRUMENT_KEY, "quote.*")
        )
        return self._writer(quotes, output_mode="update")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with staged(batch, self.spark) as quotes:
            self.table.upsert(quotes)


class _IncrementalAggregate(LiveTable):
    """Base class for per-instrument counts and time bounds that must aggregate each new row exactly once.

    Incoming rows are deduplicated against a log. Result rows store the ID of the last micro-batch merged into them,
    and an instrument's rows are replaced together, so a retried micro-batch skips instruments it already updated.
    """

    # The columns that make up the deduplication key.
    identity: list[str]
    extra_columns: dict[str, str] = {}
    logged = {"log": []}

    @cached_property
    def table(self) -> Table:
        columns = {
            "count": "bigint",
            "start_dt": "timestamp_ntz",
            "end_dt": "timestamp_ntz",
            "micro_batch": "bigint",
        }
        return self._by_instrument("tallies", columns | self.extra_columns)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        log = self.logs["log"]
        bounds = log.table.extent_of(batch)
        existing = self.table.read_buckets(get_bucket_ids(bounds.partitions))
        batch_keys = batch.select(INSTRUMENT_KEY).distinct()
        affected, unaffected = (
            existing.join(batch_keys, INSTRUMENT_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        processed_keys = (
            existing.filter(col("micro_batch") >= batch_id)
            .select(INSTRUMENT_KEY)
            .distinct()
        )
        new_rows = lookup_join(
            log.unseen(batch, bounds, batch_id, self.identity),
            processed_keys,
            INSTRUMENT_KEY,
            "left_anti",
        )
        merged = self._merge(
            affected.unionByName(
                self._summarize(new_rows).withColumn("micro_batch", lit(batch_id))
            )
        )
        merged = merged.select(unaffected.columns).unionByName(unaffected)
        run_concurrently(
            self.spark,
            lambda: self.table.overwrite(merged),
            lambda: log.append(batch, batch_id),
        )

    @abstractmethod
    def _summarize(self, new_rows: DataFrame) -> DataFrame:
        """Compute partial aggregates from the new rows only."""

    @abstractmethod
    def _merge(self, aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""


class LiveOverview(_IncrementalAggregate):
    """The tick overview in append mode: counts each valid input row once, without reading stored ticks.

    A series starts at the timestamp of its first row by `seq` and ends at that of its last. A series from the
    initial overview keeps its start time.
    """

    identity = [*TICKS.key, "seq"]
    extra_columns = {"first_seq": "bigint", "last_seq": "bigint"}

    def start_from(self, overview: DataFrame) -> None:
        """Initialize the table from an existing overview, unless it already has data."""
        # Nulls sort before any seq, so an initial row is always the earliest in its series.
        null_columns = dict.fromkeys(["micro_batch", *self.extra_columns], lit(None))
        with self._writing():
            if not self.table.has_files():
                self.table.overwrite(overview.withColumns(null_columns))

    def follow(
        self, ticks: DataFrame, exchanges: Sequence[str] | None = None
    ) -> DataStreamWriter:
        valid, _ = split_rows(ticks, TICKS, exchanges)
        return self._writer(self._keyed(valid))

    def read(self) -> DataFrame:
        return self.table.read().select(TICKS.overview_schema.names)

    def _summarize(self, new_rows: DataFrame) -> DataFrame:
        bounds = [
            "datetime AS start_dt",
            "datetime AS end_dt",
            "seq AS first_seq",
            "seq AS last_seq",
        ]
        return new_rows.selectExpr(*INSTRUMENT_KEY, "1L AS count", *bounds)

    def _merge(self, aggregates: DataFrame) -> DataFrame:
        merged = aggregates.groupBy(INSTRUMENT_KEY).agg(
            F.sum("count").alias("count"),
            F.min(struct("first_seq", "start_dt")).alias("first"),
            F.max(struct("last_seq", "end_dt")).alias("last"),
            F.max("micro_batch").alias("micro_batch"),
        )
        return merged.select("*", "first.*", "last.*")


class RecordingSpans(_IncrementalAggregate):
    """Sessionizes each instrument's ticks into spans with gaps of at most `max_gap` microseconds.

    A late tick can extend a span or merge two. Spans are more than `max_gap` apart, and new ticks are pre-aggregated
    to one range per `max_gap`, so the number of rows merged per instrument is bounded by the time range covered.
    """

    identity = TICKS.key
    max_gap = 5 * MINUTE

    def follow(self, ticks: DataFrame) -> DataStreamWriter:
        return self._writer(self._keyed(ticks))

    def read(self) -> DataFrame:
        renames = {
            "start_dt": "span_start",
            "end_dt": "span_end",
            "count": "tick_count",
        }
        return (
            self.table.read()
            .select(*INSTRUMENT_KEY, *renames)
            .withColumnsRenamed(renames)
        )

    def _summarize(self, new_rows: DataFrame) -> DataFrame:
        binned = new_rows.withColumn(
            "slot", floor_to_interval("datetime", self.max_gap)
        )
        return describe_series(binned, [*INSTRUMENT_KEY, "slot"]).drop("slot")

    def _merge(self, aggregates: DataFrame) -> DataFrame:
        sessionized = chain_ranges(
            Timeline(aggregates, INSTRUMENT_KEY, ["start_dt"]), self.max_gap
        )
        return sessionized.groupBy(
            *INSTRUMENT_KEY, col("chain_start").alias("start_dt")
        ).agg(
            F.max("end_dt").alias("end_dt"),
            F.sum("count").alias("count"),
            F.max("micro_batch").alias("micro_batch"),
        )
