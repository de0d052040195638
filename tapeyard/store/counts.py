"""Exact record counts per series, persisted to avoid recounting on every save."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tapeyard.records import RecordKind
from tapeyard.sources.files import Folder, WorkFolder, staged
from tapeyard.sources.table import Partition, Table

_KEPT, _SETTLED = "kept.json", "settled.json"


class SeriesCounts:
    """Record counts stored separately from the overview, which is not guaranteed to be accurate.

    Every change to the records creates a marker that is removed once the counts are updated. A leftover marker
    indicates a partial failure and triggers a single full recount the next time the counts are needed.
    """

    def __init__(self, folder: Folder, records: Table, kind: RecordKind):
        self.records = records
        self.series = kind.series
        self.table = Table(
            folder / "table",
            kind.series_schema.add("count", "long"),
            kind.series,
            records.buckets,
        )
        self.marks = folder / "marks"

    @property
    def is_current(self) -> bool:
        return self.marks.has(_KEPT) and not self._open_marks()

    def read(self, buckets: Collection[int]) -> DataFrame:
        """Return the counts for the series in `buckets`. An empty series has a count of 0 or no row."""
        if not self.is_current:
            with staged(self.records.read().groupBy(self.series).count()) as counts_df:
                self.reset(counts_df)
        return self.table.read_buckets(buckets)

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Mark a change as in progress. The enclosed block must update both the records and their counts."""
        marker = WorkFolder(self.marks, "change")
        yield
        marker.discard()

    def add(self, inserted_df: DataFrame, buckets: Collection[int]) -> None:
        combined_df = self.table.read_buckets(buckets).unionByName(
            inserted_df.select(*self.series, lit(1).alias("count"))
        )
        self.table.overwrite(
            combined_df.groupBy(self.series)
            .agg(F.sum("count").alias("count"))
            .filter("count > 0")
        )

    def forget(self, deleted_df: DataFrame, buckets: Collection[int]) -> None:
        zero_counts_df = deleted_df.select(*self.series, lit(0).alias("left"))
        joined_df = self.table.read_buckets(buckets).join(
            zero_counts_df, self.series, "left"
        )
        self.table.overwrite(joined_df.withColumn("count", coalesce("left", "count")))

    def reset(self, counts_df: DataFrame) -> None:
        """Replace the stored counts with the result of a full recount."""
        with self.changing():
            self.table.replace(
                [Partition(bucket) for bucket in range(self.table.buckets)], counts_df
            )
        self.declare_current()

    def declare_current(self) -> None:
        for marker in self._open_marks():
            marker.write_note(_SETTLED, {})
        if not self.marks.has(_KEPT):
            self.marks.write_note(_KEPT, {})

    def _open_marks(self) -> list[Folder]:
        return [
            self.marks / name
            for name in self.marks.names("change-*")
            if not self.marks.has(f"{name}/{_SETTLED}")
        ]
