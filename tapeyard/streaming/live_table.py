"""Base class for streaming jobs that derive a table from live feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapeyard.operators.validation import to_store_time
from tapeyard.records import INSTRUMENT_KEY, TICKS
from tapeyard.sources.files import Folder
from tapeyard.sources.table import GRAINS, Table, TimePartitionedTable
from tapeyard.store.lease import Lease
from tapeyard.store.upkeep import compact_table
from tapeyard.streaming.batches import foreach_batch_writer
from tapeyard.streaming.feed_log import FeedLog

_SETTINGS_FILE = "settings.json"
# How long a micro-batch or compaction waits for the other to release the lease.
_LEASE_TIMEOUT_SECONDS = 600


class LiveTable(ABC):
    """A materialized table updated by a stream, with its checkpoint and logs in the same `folder`.

    A subclass's `follow` returns the stream writer, and `read` returns the current result, which is independent of
    arrival order and micro-batch boundaries. `zone`, `buckets` and `period` only apply to a new folder; an
    existing one keeps the settings it was created with.
    """

    # Maps each log name to the value columns it stores.
    logged: dict[str, list[str]] = {}

    def __init__(
        self, folder: Folder, zone: str, buckets: int = 16, period: str = "day"
    ):
        if not folder.has(_SETTINGS_FILE):
            folder.write_note(
                _SETTINGS_FILE,
                {"zone": zone, "buckets": buckets, "grain": GRAINS[period]},
            )
        settings = folder.read_note(_SETTINGS_FILE)
        self.spark = folder.spark
        self.folder = folder
        self.lease = Lease(folder, "table")
        self.zone = settings["zone"]
        self.buckets = settings["buckets"]
        self.grain = settings["grain"]

    @property
    @abstractmethod
    def table(self) -> Table:
        """The output table."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table. The batch may be retried with the same `batch_id`."""

    def read(self) -> DataFrame:
        return self.table.read()

    def compact(self) -> int:
        """Compact small files between micro-batches and return the number of partitions compacted."""
        with self._writing():
            return sum(map(compact_table, self._tables))

    @cached_property
    def logs(self) -> dict[str, FeedLog]:
        metadata_cols = {"seq": "bigint", "micro_batch": "bigint"}
        schemas = {
            name: metadata_cols | dict.fromkeys(value_cols, "double")
            for name, value_cols in self.logged.items()
        }
        return {
            name: FeedLog(self._by_time(name, columns))
            for name, columns in schemas.items()
        }

    @property
    def _tables(self) -> list[Table]:
        return [self.table, *(log.table for log in self.logs.values())]

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with self.lease.held(_LEASE_TIMEOUT_SECONDS):
            for table in self._tables:
                table.recover()
            yield

    def _writer(
        self, stream: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        def apply_with_lease(batch: DataFrame, batch_id: int) -> None:
            with self._writing():
                self.apply(batch, batch_id)

        return foreach_batch_writer(
            stream, self.folder / "checkpoint", apply_with_lease, output_mode
        )

    def _keyed(self, feed: DataFrame, *value_cols: str) -> DataFrame:
        """Drop rows with any null key column and select key, `seq` and `value_cols`, in the table's time zone."""
        return to_store_time(feed.dropna(subset=TICKS.key), self.zone).select(
            *TICKS.key, "seq", *value_cols
        )

    def _by_instrument(self, name: str, columns: dict[str, str]) -> Table:
        return Table(
            self.folder / name,
            _build_instrument_schema(columns),
            INSTRUMENT_KEY,
            self.buckets,
        )

    def _by_time(self, name: str, columns: dict[str, str]) -> TimePartitionedTable:
        schema = _build_instrument_schema({"datetime": "timestamp_ntz"} | columns)
        return TimePartitionedTable(
            self.folder / name, schema, TICKS.key, self.buckets, self.grain
        )


def _build_instrument_schema(columns: dict[str, str]) -> StructType:
    """Build a schema of the instrument key followed by `columns`, a mapping of name to type."""
    column_types = dict.fromkeys(INSTRUMENT_KEY, "string") | columns
    return StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
