"""Keyed tables stored as plain partitioned Parquet.

Data is partitioned by `bucket=N` or `period=P/bucket=N`. The bucket is a hash of the instrument, so the partition
count does not grow with the number of instruments and symbols never appear in file paths. Every write is a
standard Spark append or a dynamic partition overwrite of only the affected partitions.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import datetime
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tapeyard.functions.clock import HOUR, to_micros, timestamp_ntz_literal
from tapeyard.operators.keyed import lookup_join, upsert_by_key
from tapeyard.operators.sizing import estimate_range_partitions, estimate_row_bytes
from tapeyard.session import (
    ALLOW_UNSAFE_RENAMES,
    MERGE_BYTES,
    REWRITE_BYTES,
    clone_session,
    create_small_df,
)
from tapeyard.sources.addresses import (
    ROW_ADDRESS_COLUMNS,
    with_row_address,
    drop_by_address,
)
from tapeyard.sources.files import Folder, materialize, scratch_scope

# A period is the time as yyyyMMddHH, integer-divided by its grain: 2024111209, 20241112, 202411 or 2024.
HOURLY = 1
DAILY = 100
MONTHLY = 10_000
YEARLY = 1_000_000
GRAINS = {"hour": HOURLY, "day": DAILY, "month": MONTHLY, "year": YEARLY}

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECOVERY_MARKER_FILE = "_recovered.json"
# Maximum number of time ranges in a scan filter. Above this, the closest ranges are merged.
_MAX_TIME_RANGES = 8
# Maximum total size of the partitions batched into one rewrite job, which bounds the row addresses it broadcasts.
_PORTION_BYTES = 8 << 30
# Keep input splits small: a rewrite task also sorts its split, which takes roughly 10x the on-disk size.
_SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}
# Splits align to row group boundaries, so row groups must be small too.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 100_000}

# Override session settings that could cause data loss during a rewrite: overwriting the whole table,
# skipping an unreadable file, or using a commit protocol that `Table.recover` does not support.
_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.algorithm.version": 1,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class Partition(NamedTuple):
    bucket: int
    period: int | None = None


class ScanBounds(NamedTuple):
    """The partitions and inclusive `micros` ranges to scan for a set of rows.

    `size` is the estimated in-memory size of the rows in bytes, if they were available to measure.
    """

    partitions: set[Partition]
    stretches: list[tuple[int, int]]
    size: int = 0


def get_bucket_ids(partitions: Iterable[Partition]) -> set[int]:
    return {partition.bucket for partition in partitions}


class Table:
    """A table partitioned by instrument bucket, for overviews and other rows without an event time.

    Partition sets are held on the driver. Their size is bounded by the bucket and period counts, not the row count.
    """

    partition_fields = [StructField("bucket", IntegerType())]
    index_fields: list[StructField] = []

    def __init__(
        self, folder: Folder, schema: StructType, key: list[str], buckets: int
    ):
        if set(folder.path) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read {folder.path} as a pattern and not find the table again"
            )
        if not (
            folder.read_only
            or folder.renames_atomically
            or ALLOW_UNSAFE_RENAMES.read(folder.spark)
        ):
            raise ValueError(
                f"a killed write could lose rows at {folder.path}; see {ALLOW_UNSAFE_RENAMES.name}"
            )
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.partition_columns = [field.name for field in self.partition_fields]
        self._stored_schema = StructType(
            schema.fields + self.index_fields + self.partition_fields
        )

    def has_files(self) -> bool:
        return self.folder.has(f"{self.partition_columns[0]}=*")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table's current rows, or only those in `partitions` without listing other directories."""
        return self._scan(
            None if partitions is None else _build_partition_globs(partitions)
        ).select(self.schema.names)

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read all rows for the instruments in `buckets`."""
        if len(buckets) == self.buckets:
            return self.read()
        prefix = "".join(f"{name}=*/" for name in self.partition_columns[:-1])
        return self._scan(
            [f"{prefix}bucket={_glob_alternatives(buckets)}"] if buckets else []
        ).select(self.schema.names)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to `rows`."""
        return rows.withColumn("bucket", self._bucket)

    def bucket_of(self, symbol: str, exchange: str) -> int:
        """Return the bucket ID of one instrument without triggering a Spark job."""
        instrument_df = create_small_df(
            self.spark, [[symbol, exchange]], "symbol string, exchange string"
        )
        return instrument_df.select(self._bucket).first()[0]

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the buckets that can contain the instruments in `rows`."""
        return (
            {0}
            if self.buckets == 1
            else set(rows.agg(collect_set(self._bucket)).first()[0])
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        partitions_df = self.placed(rows).select(self.partition_columns).distinct()
        return {Partition(**row.asDict()) for row in partitions_df.collect()}

    def split(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Add partition columns and split `rows` into those inside and outside `partitions`."""
        df = self.placed(rows)
        partitions_df = self._places(partitions)
        join_keys = self.partition_columns
        return df.join(partitions_df, join_keys, "left_semi"), df.join(
            partitions_df, join_keys, "left_anti"
        )

    def footprint(self) -> dict[Partition, tuple[int, int]]:
        """Return the data file count and total bytes per partition, without opening any files."""
        return self._per_partition(count("*"), F.sum("length"))

    def fingerprints(self) -> dict[Partition, int]:
        """Return a hash per partition that changes on every write to it, without opening any files."""
        file_names_hash = bit_xor(xxhash64(substring_index("path", "/", -1)))
        return {
            partition: fingerprint
            for partition, (fingerprint,) in self._per_partition(
                file_names_hash
            ).items()
        }

    def append(self, rows: DataFrame, *, bulk: bool = False) -> None:
        """Append `rows` as new files without checking for existing keys.

        With `bulk`, `rows` is evaluated multiple times to bound the per-task sort size regardless of input size.
        """
        self.write_arranged(self._balanced(rows, bulk), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Write `rows`, overwriting only the partitions they belong to."""
        self.write_arranged(self._balanced(rows), "overwrite")

    def replace(self, partitions: Collection[Partition], rows: DataFrame) -> None:
        """Like `overwrite`, but also clear any of `partitions` that receive no rows."""
        populated_partitions = self.partitions_of(rows)
        if populated_partitions:
            self.overwrite(rows)
        self.clear(self._existing(set(partitions) - populated_partitions))

    def copy_from(self, source: Table, partitions: Collection[Partition]) -> None:
        """Replace `partitions` with those of `source`, which must have the same columns, buckets and periods."""
        if not source._has_large_files(partitions):
            self.replace(partitions, source.read(partitions))
            return
        source_df = source._scan_by_file(partitions)
        if populated_partitions := self.partitions_of(source_df):
            self._write_by_file(source_df, self.read([]))
        self.clear(self._existing(set(partitions) - populated_partitions))

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate `partitions`. Dynamic overwrite skips empty ones, so each gets a null row that scans ignore."""
        if partitions:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            ]
            self.write_arranged(
                self._places(partitions).selectExpr(*null_exprs, "*"), "overwrite"
            )

    def add(self, rows: DataFrame) -> None:
        """Upsert `rows`, using a single-pass append if the table has no files yet."""
        if self.has_files():
            self.upsert(rows)
        else:
            self.append(rows)

    def upsert(
        self,
        rows: DataFrame,
        affected_partitions: set[Partition] | None = None,
        matched_df: DataFrame | None = None,
        *,
        bulk: bool = False,
    ) -> None:
        """Upsert `rows`, replacing matched rows in full. `rows` must have unique keys and is evaluated multiple times.

        If known, pass the partitions of `rows` as `affected_partitions`, and the key and current row address of
        each row to replace as `matched_df`. The upsert is idempotent, even after a partial failure.
        See `append` for `bulk`.
        """
        to_rewrite = affected_partitions = (
            self.partitions_of(rows)
            if affected_partitions is None
            else affected_partitions
        )
        max_bytes = REWRITE_BYTES.read(self.spark)
        if matched_df is None and self._exceeds(affected_partitions, max_bytes):
            # Scanning the keys is much cheaper than a rewrite, and most live rows are plain inserts.
            matched_df = with_row_address(self.read(affected_partitions)).join(
                rows, self.key, "left_semi"
            )
        if matched_df is not None:
            matched_partitions = self.partitions_of(matched_df)
            if not matched_partitions:
                self.append(rows, bulk=bulk)
                return
            if self._exceeds(affected_partitions - matched_partitions, max_bytes):
                rows, append_df = self.split(rows, to_rewrite := matched_partitions)
                self.append(append_df, bulk=bulk)
        if matched_df is not None and self._has_large_files(to_rewrite):
            self._rewrite(to_rewrite, matched_df, rows, bulk)
        elif to_rewrite:
            self.overwrite(upsert_by_key(self.read(to_rewrite), rows, self.key))

    def remove(
        self, keys_df: DataFrame, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Delete rows matching `keys_df`, whose rows must be distinct and each identify an instrument.

        Only partitions with matches are rewritten. Returns the matched keys with their `count` of deleted rows.
        Pass the `buckets` of `keys_df` if known.
        """
        join_keys = keys_df.columns
        partition_columns = self.partition_columns
        existing_df = self.read_buckets(
            self.buckets_of(keys_df) if buckets is None else buckets
        )
        joined_df = lookup_join(
            existing_df,
            keys_df.withColumn("found", struct(join_keys)),
            join_keys,
            "left",
        )
        counts_df = materialize(
            self.placed(joined_df)
            .groupBy(struct(partition_columns).alias("place"), "found")
            .count()
        )
        stats_df = counts_df.groupBy("place").agg(
            count("found").alias("hits"), bool_or(isnull("found"))
        )
        has_remaining_rows = {
            Partition(**row.asDict()): has_rows
            for row, _, has_rows in stats_df.filter("hits > 0").collect()
        }
        to_rewrite = {
            partition for partition, has_rows in has_remaining_rows.items() if has_rows
        }
        if self._has_large_files(to_rewrite):
            self._rewrite(
                to_rewrite,
                lookup_join(
                    with_row_address(self.read(to_rewrite)),
                    keys_df,
                    join_keys,
                    "left_semi",
                ),
                self.read([]),
            )
        elif to_rewrite:
            self.overwrite(
                lookup_join(self.read(to_rewrite), keys_df, join_keys, "left_anti")
            )
        self.clear(has_remaining_rows.keys() - to_rewrite)
        return (
            counts_df.dropna(subset="found")
            .select("found.*", "count")
            .groupBy(join_keys)
            .agg(F.sum("count").alias("count"))
        )

    def recover(self) -> None:
        """Complete an overwrite whose application was killed during the partition swap.

        Spark writes all new partitions to a staging directory and marks it successful. It then deletes each old
        partition and moves the new one into place, one at a time. Any partition left in a successful staging
        directory is therefore complete and is rewritten here. The directory is retained with a recovery marker.
        """
        for staging_dir in self.unfinished_swaps():
            staged_df = self._reader(staging_dir).parquet(
                (staging_dir / self._leaves).path
            )
            self.write_arranged(
                staged_df.hint("rebalance", *self.partition_columns), "overwrite"
            )
            staging_dir.write_note(_RECOVERY_MARKER_FILE, {})

    def unfinished_swaps(self) -> list[Folder]:
        staging_dirs = (
            self.folder / name for name in self.folder.names(".spark-staging-*")
        )
        return [
            d
            for d in staging_dirs
            if d.has("_SUCCESS")
            and d.has(self._leaves)
            and not d.has(_RECOVERY_MARKER_FILE)
        ]

    def write_arranged(self, df: DataFrame, mode: str) -> None:
        """Write `df` sorted by key, one file per task and partition. `df` must include the partition columns."""
        sorted_df = self._indexed(
            df.sortWithinPartitions(*self.partition_columns, *self.key)
        )
        # Writes with the same attempt ID share a temporary directory, so an append would commit a killed job's files.
        writer = sorted_df.write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer = writer.options(**_WRITE_OPTIONS, **_SMALL_ROW_GROUP_OPTIONS)
        writer.parquet(self.folder.writable_path, mode, self.partition_columns, "zstd")

    @property
    def _bucket(self) -> Column:
        return expr(f"int(pmod(xxhash64(symbol, exchange), {self.buckets}))")

    @property
    def _leaves(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_columns)

    def _partition_at(self, path: str) -> Partition:
        segments = (
            segment.split("=")
            for segment in path.split("/")[-len(self.partition_columns) :]
        )
        return Partition(**{name: int(value) for name, value in segments})

    def _per_partition(self, *agg_exprs: Column) -> dict[Partition, tuple]:
        """Aggregate the data file listing by partition."""
        if not self.has_files():
            return {}
        listing_schema = StructType(
            [*StructType.fromDDL(_FILE_LISTING_SCHEMA), *self.partition_fields]
        )
        files_df = (
            self.spark.read.format("binaryFile")
            .schema(listing_schema)
            .load(self.folder.path)
        )
        stats = (
            files_df.groupBy(struct(self.partition_columns)).agg(*agg_exprs).collect()
        )
        return {
            Partition(**partition_row.asDict()): tuple(values)
            for partition_row, *values in stats
        }

    def _indexed(self, rows: DataFrame) -> DataFrame:
        return rows

    def _balanced(self, rows: DataFrame, bulk: bool = False) -> DataFrame:
        """Rebalance `rows` by partition columns; Spark splits skewed partitions across tasks.

        Spark uses compressed sizes and never splits a single map task's output. With `bulk`, the input size is
        therefore estimated first, and the rows are range-partitioned by key if too large for one task.
        """
        df = self.placed(rows.select(self.schema.names).to(self.schema.toNullable()))
        if bulk and (num_ranges := estimate_range_partitions(df)) > 1:
            return df.repartitionByRange(num_ranges, *self.partition_columns, *self.key)
        return df.hint("rebalance", *self.partition_columns)

    def _rewrite(
        self,
        partitions: Collection[Partition],
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        bulk: bool = False,
    ) -> None:
        """Rewrite `partitions`, adding `inserts_df` and dropping the rows at the addresses in `deletes_df`."""
        batches, changes = self._portions(list(partitions)), [
            deletes_df.select(*self.key, *ROW_ADDRESS_COLUMNS),
            inserts_df,
        ]
        with scratch_scope():
            if is_batched := len(batches) > 1:
                # Materialize both inputs, since either may read files that the first batch overwrites.
                changes = [materialize(df) for df in changes]
            for batch in batches:
                old_df, new_df = (
                    self.split(df, batch)[0] if is_batched else df for df in changes
                )
                self._write_by_file(
                    drop_by_address(
                        with_row_address(self._scan_by_file(batch)), old_df
                    ),
                    new_df,
                    bulk,
                )

    def _portions(self, partitions: list[Partition]) -> list[list[Partition]]:
        if len(partitions) == 1 or not self._exceeds(partitions, _PORTION_BYTES):
            return [partitions]
        return self._portions(partitions[::2]) + self._portions(partitions[1::2])

    def _scan_by_file(self, partitions: Collection[Partition]) -> DataFrame:
        df = self._scan(
            _build_partition_globs(partitions),
            clone_session(self.spark, _SMALL_SPLIT_CONFIG),
        )
        return df.withColumn(
            "file_size", col("_metadata.file_size") if df.inputFiles() else lit(0)
        )

    def _write_by_file(
        self, existing_df: DataFrame, inserts_df: DataFrame, bulk: bool = False
    ) -> None:
        """Overwrite partitions, shuffling only `inserts_df` and rows from small files.

        `existing_df` is already partitioned on disk, so the task that reads a large file can write it directly.
        """
        is_small_file = col("file_size") <= MERGE_BYTES.read(self.spark)
        columns = self.schema.names
        merged_df = self._balanced(
            inserts_df.select(columns).unionByName(
                existing_df.filter(is_small_file).select(columns)
            ),
            bulk,
        )
        self.write_arranged(
            merged_df.unionByName(
                existing_df.filter(~is_small_file).select(merged_df.columns)
            ),
            "overwrite",
        )

    def _places(self, partitions: Collection[Partition]) -> DataFrame:
        values = [
            [getattr(partition, name) for name in self.partition_columns]
            for partition in partitions
        ]
        return create_small_df(self.spark, values, StructType(self.partition_fields))

    def _existing(self, partitions: Collection[Partition]) -> list[Partition]:
        return [
            self._partition_at(path)
            for pattern in _build_partition_globs(partitions)
            for path in self.folder.paths(pattern)
        ]

    def _file_sizes(self, partitions: Collection[Partition]) -> Iterable[int]:
        return (
            size
            for pattern in _build_partition_globs(partitions)
            for size in self.folder.sizes(f"{pattern}/*")
        )

    def _exceeds(self, partitions: Collection[Partition], max_bytes: int) -> bool:
        return any(
            total > max_bytes for total in accumulate(self._file_sizes(partitions))
        )

    def _has_large_files(self, partitions: Collection[Partition]) -> bool:
        max_bytes = MERGE_BYTES.read(self.spark)
        return any(size > max_bytes for size in self._file_sizes(partitions))

    def _reader(
        self, base: Folder, spark: SparkSession | None = None
    ) -> DataFrameReader:
        return (
            (spark or self.spark)
            .read.schema(self._stored_schema)
            .options(basePath=base.path, **_READ_OPTIONS)
        )

    def _scan(
        self, patterns: list[str] | None, spark: SparkSession | None = None
    ) -> DataFrame:
        if patterns is None:
            paths = [self.folder.path] if self.has_files() else []
        else:
            paths = [
                (self.folder / pattern).path
                for pattern in patterns
                if self.folder.has(pattern)
            ]
        if not paths:
            return create_small_df(self.spark, [], self._stored_schema)
        return (
            self._reader(self.folder, spark)
            .parquet(*paths)
            .filter("symbol IS NOT NULL")
        )


class TimePartitionedTable(Table):
    """A table with a `datetime` column, partitioned by period and then by instrument bucket.

    Spark's Parquet reader does not prune row groups for `timestamp_ntz` filters, so the files also store the
    timestamp in a numeric `micros` column for predicate pushdown.
    """

    partition_fields = [StructField("period", LongType()), *Table.partition_fields]
    index_fields = [StructField("micros", LongType())]

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: list[str],
        buckets: int,
        grain: int = DAILY,
        interval_grains: dict[str, int] | None = None,
    ):
        """`grain` sets the default period length; `interval_grains` overrides it per `interval`."""
        super().__init__(folder, schema, key, buckets)
        self.grain = grain
        self.interval_grains = interval_grains or {}

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"period": self._period("datetime"), "bucket": self._bucket}
        )

    def extent_of(self, rows: DataFrame, length: int = 1) -> ScanBounds:
        """Compute scan bounds for `rows`, assuming each spans `length` microseconds within its period."""
        row_bytes = estimate_row_bytes(
            StructType(
                [field for field in rows.schema if field.name in self.schema.names]
            )
        )
        times_df = self.placed(rows).select(
            "bucket",
            "period",
            to_micros("datetime").alias("micros"),
            row_bytes.alias("size"),
        )
        times_df = times_df.withColumn("hour", expr(f"micros DIV {HOUR}"))
        grouped = times_df.groupingSets(
            [["bucket", "period"], ["hour"]], "bucket", "period", "hour"
        )
        stats = grouped.agg(
            F.min("micros"), F.max("micros") + (length - 1), F.sum("size").alias("size")
        ).collect()
        sizes = {Partition(*row[:2]): row.size for row in stats if row.hour is None}
        return ScanBounds(
            set(sizes),
            _coalesce_time_ranges([row[3:5] for row in stats if row.hour is not None]),
            sum(sizes.values()),
        )

    def extent_of_ranges(self, ranges_df: DataFrame) -> ScanBounds:
        """Compute scan bounds for `ranges_df`, where each row specifies a series, `start_dt` and `end_dt`."""
        bound_exprs = [
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
        ]
        partition_exprs = {
            "bucket": self._bucket,
            "first": self._period("start_dt"),
            "last": self._period("end_dt"),
        }
        requested_df = (
            ranges_df.withColumns(partition_exprs)
            .groupBy(*partition_exprs)
            .agg(*bound_exprs)
        )
        existing_periods = from_json(lit(str(self.periods())), "array<long>")
        period = explode(
            F.filter(existing_periods, lambda p: p.between(col("first"), col("last")))
        )
        bounds_df = (
            requested_df.withColumn("period", period)
            .groupBy("bucket", "period")
            .agg(*bound_exprs)
        )
        bounds = bounds_df.select(
            "bucket", "period", to_micros("start_dt"), to_micros("end_dt")
        ).collect()
        return ScanBounds(
            {Partition(*row[:2]) for row in bounds},
            _coalesce_time_ranges([row[2:] for row in bounds]),
        )

    def read_extent(self, bounds: ScanBounds) -> DataFrame:
        """Read the rows within `bounds`, skipping files and row groups outside its time ranges."""
        time_filter = " OR ".join(
            f"micros BETWEEN {start}L AND {end}L" for start, end in bounds.stretches
        )
        return (
            self._scan(_build_partition_globs(bounds.partitions))
            .filter(time_filter or "false")
            .select(self.schema.names)
        )

    def periods(self) -> list[int]:
        return sorted(
            int(name.removeprefix("period=")) for name in self.folder.names("period=*")
        )

    def latest_time(self) -> datetime | None:
        """Return the maximum `datetime` from the latest non-empty period. The table must have a single grain."""
        for period in reversed(self.periods()):
            if (
                latest := self._scan([f"period={period}"])
                .agg(F.max("datetime"))
                .first()[0]
            ):
                return latest
        return None

    def read_between(
        self,
        start: datetime,
        end: datetime,
        buckets: Collection[int] | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Read rows from `start` to `end` inclusive, pruning partitions by `buckets` and `interval` if given."""
        grains = {self.interval_grains.get(interval, self.grain)}
        if interval is None:
            grains.update(self.interval_grains.values())
        start_hour, end_hour = (int(f"{dt:%Y%m%d%H}") for dt in (start, end))
        periods = [
            p
            for p in self.periods()
            if any(start_hour // grain <= p <= end_hour // grain for grain in grains)
        ]
        buckets = range(self.buckets) if buckets is None else buckets
        patterns = (
            [
                f"period={_glob_alternatives(periods)}/bucket={_glob_alternatives(buckets)}"
            ]
            if periods and buckets
            else []
        )
        time_filter = col("micros").between(
            to_micros(timestamp_ntz_literal(start)),
            to_micros(timestamp_ntz_literal(end)),
        )
        return self._scan(patterns).filter(time_filter).select(self.schema.names)

    def _period(self, time_column: str) -> Column:
        cases = " ".join(
            f"WHEN '{interval}' THEN {grain}"
            for interval, grain in self.interval_grains.items()
        )
        grain = (
            f"CASE `interval` {cases} ELSE {self.grain} END" if cases else self.grain
        )
        date_hour_expr = " + ".join(
            f"{unit}({time_column}) * {weight}L" for unit, weight in GRAINS.items()
        )
        return expr(f"({date_hour_expr}) DIV {grain}")

    def _indexed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("micros", to_micros("datetime"))


def _coalesce_time_ranges(time_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge `time_ranges` into at most `_MAX_TIME_RANGES` covering ranges, splitting at the widest gaps."""
    if not time_ranges:
        return []
    starts, ends = zip(*sorted(time_ranges))
    max_ends = list(accumulate(ends, max))
    gaps = sorted((max_ends[i - 1] - starts[i], i) for i in range(1, len(starts)))
    split_indices = sorted(
        i for overlap, i in gaps[: _MAX_TIME_RANGES - 1] if overlap < 0
    )
    return [
        (starts[lo], max_ends[hi - 1])
        for lo, hi in pairwise([0, *split_indices, len(starts)])
    ]


def _glob_alternatives(values: Iterable[int]) -> str:
    return "{" + ",".join(map(str, sorted(values))) + "}"


def _build_partition_globs(partitions: Collection[Partition]) -> list[str]:
    """Build glob patterns matching exactly the directories of `partitions`, one per distinct set of buckets."""
    buckets_by_period = defaultdict(list)
    periods_by_glob = defaultdict(list)
    for bucket, period in partitions:
        buckets_by_period[period].append(bucket)
    for period, bucket_ids in buckets_by_period.items():
        periods_by_glob[f"bucket={_glob_alternatives(bucket_ids)}"].append(period)
    return [
        glob if periods == [None] else f"period={_glob_alternatives(periods)}/{glob}"
        for glob, periods in periods_by_glob.items()
    ]
