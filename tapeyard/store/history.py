"""Storage for one record kind and its overview table, with upsert, load, delete and list operations."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tapeyard.functions.clock import (
    to_instant,
    to_utc_ntz,
    timestamp_ntz_literal,
    to_local_datetime,
)
from tapeyard.operators import overview as overviews
from tapeyard.operators.keyed import digest, latest_per_key, lookup_join
from tapeyard.operators.ranges import fetch_ranges, is_valid_range
from tapeyard.operators.sizing import estimate_sort_tasks
from tapeyard.operators.timeline import Timeline
from tapeyard.operators.validation import (
    InvalidRecords,
    conform_to_schema,
    to_store_time,
    rejection_reason,
)
from tapeyard.records import RecordKind
from tapeyard.session import (
    SAVE_BYTES,
    with_shuffle_tasks,
    run_concurrently,
    create_small_df,
)
from tapeyard.sources.addresses import ROW_ADDRESS_COLUMNS, with_row_address
from tapeyard.sources.files import Folder, materialize, scratch_scope, staged
from tapeyard.sources.table import (
    MONTHLY,
    YEARLY,
    Partition,
    Table,
    TimePartitionedTable,
    get_bucket_ids,
)
from tapeyard.store.codes import ExchangeAllowlist
from tapeyard.store.counts import SeriesCounts
from tapeyard.store.lease import Lease

# The gateway name that marks a record as coming from the store rather than from a live connection.
GATEWAY_NAME = "DB"

# Minimum partition grain for longer bar intervals, so that a series has several hundred rows per partition.
_MIN_GRAIN_BY_INTERVAL = {"1h": MONTHLY, "d": YEARLY, "w": YEARLY}

# Per-record metadata that maps each feed name to the `seq` of that feed's last write to the key.
_FEED_SEQS_FIELD = StructField("feed_seqs", MapType(StringType(), LongType()))


class Feed(NamedTuple):
    """A source of rows with sequence numbers.

    With `only_newer`, a row is skipped unless its `seq` exceeds the one this feed last wrote for the key.
    Otherwise, a row is skipped only if it is already stored with the same `seq` and values.
    """

    name: str
    only_newer: bool = True


class History:
    """The bar or tick history of a store.

    A series is identified by its key values: `("000001", "XB", "1h")` for bars, `("000001", "XB")` for ticks.
    Returned DataFrames reference the files that exist at call time, so consume them before the next write.
    Every write method holds the lease while it runs and raises `StoreBusy` if another writer holds it.
    """

    def __init__(
        self, root: Folder, kind: RecordKind, zone: str, buckets: int, grain: int
    ):
        self.spark = root.spark
        self.root = root
        self.kind = kind
        self.zone = zone
        self.buckets = buckets
        schema = StructType([*kind.schema, _FEED_SEQS_FIELD])
        grain_by_interval = {
            interval: max(grain, min_grain)
            for interval, min_grain in _MIN_GRAIN_BY_INTERVAL.items()
            if "interval" in kind.series
        }
        self.table = TimePartitionedTable(
            root / f"{kind.name}_data",
            schema,
            kind.key,
            buckets,
            grain,
            grain_by_interval,
        )
        self.overview_table = Table(
            root / f"{kind.name}_overview", kind.overview_schema, kind.series, buckets
        )
        self.counts = SeriesCounts(root / f"{kind.name}_counts", self.table, kind)
        self.tables = [self.table, self.overview_table, self.counts.table]
        self.exchanges = ExchangeAllowlist(root / "exchanges")
        self.lease = Lease(root, kind.name)

    # Reading

    def read(self) -> DataFrame:
        """Return all stored records."""
        return self.table.read().drop(_FEED_SEQS_FIELD.name)

    def rows_of(self, series: DataFrame) -> DataFrame:
        """Return the stored records of the given series, scanning only their buckets."""
        stored_df = self.table.read_buckets(self.table.buckets_of(series)).drop(
            _FEED_SEQS_FIELD.name
        )
        return lookup_join(
            stored_df, series.select(self.kind.series), self.kind.series, "left_semi"
        )

    def count(self, series: Sequence[str] | None = None) -> int:
        """Count the records in the data table, optionally for a single series."""
        return self._one_or_all(self.table, series).count()

    def load(
        self,
        series: Sequence[str],
        start: datetime | str,
        end: datetime | str,
        *,
        numbered: bool = False,
        as_instants: bool = False,
    ) -> DataFrame:
        """Load one series from `start` to `end` inclusive, oldest first, with `utc_time` and `gateway_name`.

        The scan is pruned to one bucket of the periods in range. Naive bounds are in the store's time zone.
        `numbered` prepends a 1-based `position` column, and `as_instants` makes `datetime` timezone-aware.
        """
        series_key = self._named(series)
        bucket = self.table.bucket_of(series_key["symbol"], series_key["exchange"])
        start = to_local_datetime(start, self.zone)
        end = to_local_datetime(end, self.zone)
        in_range_df = self.table.read_between(
            start, end, [bucket], series_key.get("interval")
        )
        df = in_range_df.filter(_build_equality_filter(series_key)).drop(
            _FEED_SEQS_FIELD.name
        )
        if numbered:
            df = (
                Timeline.of(df, self.kind.series)
                .numbered()
                .select("position", *self.kind.columns)
            )
        return self._for_readers(df.orderBy("datetime"), as_instants)

    def load_many(
        self, requests: DataFrame, *, warmup: int = 0, as_instants: bool = False
    ) -> DataFrame:
        """Load multiple range requests (`request_id`, the series key, `start_dt`, `end_dt`) in one job.

        Each request gets its own rows, numbered by `position`, plus up to `warmup` rows from before its start.
        Partitions are pruned by each request's instrument, interval and time range.
        """
        series_cols = self.kind.series
        bound_cols = ["start_dt", "end_dt"]
        ranges_df = to_store_time(
            requests.select("request_id", *series_cols, *bound_cols),
            self.zone,
            bound_cols,
        )
        valid_df = ranges_df.filter(is_valid_range(series_cols))
        scan_ranges_df = (
            valid_df.withColumn("start_dt", timestamp_ntz_literal(datetime.min))
            if warmup
            else valid_df
        )
        extent = self.table.extent_of_ranges(scan_ranges_df)
        df = self.table.read_extent(extent).drop(_FEED_SEQS_FIELD.name)
        counts_df = (
            self.counts.table.read_buckets(get_bucket_ids(extent.partitions))
            if self.counts.is_current
            else None
        )
        return self._for_readers(
            fetch_ranges(df, ranges_df, series_cols, warmup, counts_df), as_instants
        )

    def overview(
        self, series: Sequence[str] | None = None, *, as_instants: bool = False
    ) -> DataFrame:
        """Return row counts and time bounds (in store time and UTC) for one series or all of them.

        A non-empty overview table is returned as is. If it is empty but data exists, it is rebuilt first;
        a read-only store computes the statistics from the data without persisting them.
        """
        needs_rebuild = self.table.has_files() and self.overview_table.read().isEmpty()
        if needs_rebuild and self.root.read_only:
            overview_df = overviews.describe_series(
                self._one_or_all(self.table, series), self.kind.series
            )
        else:
            if needs_rebuild:
                self.rebuild_overview()
            overview_df = self._one_or_all(self.overview_table, series)
        columns = {
            f"{bound}_utc": to_utc_ntz(f"{bound}_dt", self.zone)
            for bound in ("start", "end")
        }
        if as_instants:
            columns |= {
                bound: to_instant(bound, self.zone) for bound in ("start_dt", "end_dt")
            }
        return overview_df.withColumns(columns)

    # Writing

    @contextmanager
    def writing(self, patience: float = 0.0) -> Iterator[None]:
        """Hold the write lease for the block, recovering any interrupted write when it is first acquired."""
        with self.lease.held(patience) as is_newly_acquired:
            if is_newly_acquired:
                self.recover()
            yield

    def recover(self, patience: float = 0.0) -> None:
        with self.lease.held(patience):
            for table in self.tables:
                table.recover()

    def save(
        self,
        batch: DataFrame,
        stream: bool = False,
        *,
        order: str = "seq",
        positional: bool = False,
        exchanges: Sequence[str] | None = None,
    ) -> bool:
        """Upsert a batch of any number of series, then update their overview rows.

        Missing columns get their defaults and timestamps are converted to the store's time zone. If the `order`
        column is present, its highest value wins per key; otherwise rows that share a key must be identical. Any
        invalid row raises `InvalidRecords` before anything is written. `exchanges` narrows the store's allowlist.

        With `stream`, the batch is assumed to be newer than all stored rows, so the overview is updated
        incrementally without a recount. With `positional`, it is also assumed to be sorted and deduplicated.
        """
        kind = self.kind
        has_order_col = order in batch.columns
        if positional and not has_order_col:
            raise InvalidRecords(f"positional bookkeeping needs the column {order}")
        df = conform_to_schema(
            batch, kind, self.zone, keep=[order] if has_order_col else []
        )
        with self.writing(), scratch_scope():
            df = self._accepted(
                materialize(df), self.exchanges.narrowed_to(exchanges), has_order_col
            )
            stats_df = (
                overviews.describe_by_position(df, kind.series, order)
                if positional
                else None
            )
            self.commit(
                df, order if has_order_col else None, stream=stream, saved=stats_df
            )
        return True

    def commit(
        self,
        records: DataFrame,
        order: str | None = None,
        feed: Feed | None = None,
        *,
        stream: bool = False,
        saved: DataFrame | None = None,
    ) -> None:
        """Upsert records, then update the overview. `records` must be valid, in store time and deterministic.

        The row with the highest `order` wins per key; without `order`, keys must be unique. If the rows come
        from a `feed`, that value is stored with them so that late or duplicate rows of the same feed can be
        skipped. Across different feeds and plain saves, the last write wins.
        `saved` holds the batch statistics for the overview; by default they are computed from the records.
        """
        with self.writing(), scratch_scope():
            written_df, buckets = self.write_rows(records, order, feed)
            if buckets:
                saved = (
                    overviews.describe_series(written_df, self.kind.series)
                    if saved is None
                    else saved
                )
                (self.extend_overview if stream else self.refresh_overview)(
                    saved, buckets
                )

    def write_rows(
        self, records: DataFrame, order: str | None = None, feed: Feed | None = None
    ) -> tuple[DataFrame, set[int]]:
        """Run the upsert step of `commit`. Return the deduplicated batch and its bucket IDs."""
        key_cols, table = self.kind.key, self.table
        with self.writing():
            extent = table.extent_of(records)
            if not (buckets := get_bucket_ids(extent.partitions)):
                return records, buckets
            latest_df = latest_per_key(records, key_cols, order) if order else records
            incoming_df = latest_df.select(
                *self.kind.columns, *([col(order).alias("seq")] if feed else [])
            )
            is_bulk = extent.size > SAVE_BYTES.read(self.spark)
            stored_df = with_row_address(table.read_extent(extent))
            joined_df = self._matched(incoming_df, stored_df, feed)
            if is_bulk:
                joined_df = with_shuffle_tasks(
                    joined_df,
                    estimate_sort_tasks(
                        stored_df.select(*key_cols, *ROW_ADDRESS_COLUMNS), extent.size
                    ),
                )
            batch_df = materialize(joined_df, self.spark)
            upserts_df = (
                _get_rows_to_upsert(feed, batch_df)
                if feed
                else batch_df.withColumn(
                    _FEED_SEQS_FIELD.name, col("stored")[_FEED_SEQS_FIELD.name]
                )
            )
            with self.counts.changing():
                run_concurrently(
                    self.spark,
                    partial(
                        table.upsert,
                        upserts_df,
                        extent.partitions,
                        upserts_df.filter("stored IS NOT NULL"),
                        bulk=is_bulk,
                    ),
                    partial(
                        self.counts.add, batch_df.filter("stored IS NULL"), buckets
                    ),
                )
        return batch_df, buckets

    def append_new(self, records: DataFrame) -> None:
        """Append valid records whose keys are known to be new as additional files, without updating the overview."""
        with self.writing(), self.counts.changing():
            update_counts = partial(self.counts.add, records, range(self.buckets))
            run_concurrently(
                self.spark,
                partial(self.table.append, with_empty_feed_seqs(records), bulk=True),
                update_counts,
            )

    def restore(
        self, records: DataFrame | None = None, overview: DataFrame | None = None
    ) -> None:
        """Import another database's tables as is, without validating or reconciling them."""
        with self.writing(), scratch_scope():
            copy_records = (
                self.write_rows if self.table.has_files() else self.append_new
            )
            copy_actions = [] if records is None else [partial(copy_records, records)]
            copy_actions += (
                [] if overview is None else [partial(self.overview_table.add, overview)]
            )
            run_concurrently(self.spark, *copy_actions)

    def delete(self, series: Sequence[str]) -> int:
        """Delete a series and its overview row. Return the number of deleted records."""
        series_key = self._named(series)
        series_df = create_small_df(
            self.spark, [series_key.values()], self.kind.series_schema
        )
        with self.writing(), scratch_scope():
            deleted_counts_df, _ = self._remove(
                series_df,
                {self.table.bucket_of(series_key["symbol"], series_key["exchange"])},
            )
            return sum(row["count"] for row in deleted_counts_df.collect())

    def delete_many(self, series_df: DataFrame) -> DataFrame:
        """Delete every series in `series_df`. Return each with its `deleted_rows` and `overview_removed`."""
        series_cols = self.kind.series
        with self.writing():
            series_df = materialize(series_df.select(series_cols).dropna().distinct())
            deleted_counts_df, deleted_overview_df = self._remove(
                series_df, self.table.buckets_of(series_df)
            )
        return (
            series_df.join(
                deleted_counts_df.withColumnRenamed("count", "deleted_rows"),
                series_cols,
                "left",
            )
            .join(
                deleted_overview_df.select(
                    *series_cols, lit(True).alias("overview_removed")
                ),
                series_cols,
                "left",
            )
            .fillna({"deleted_rows": 0, "overview_removed": False})
        )

    # Overview maintenance

    def extend_overview(self, saved: DataFrame, buckets: set[int]) -> None:
        """Incrementally update the overview with the statistics of a streaming append."""
        with self.writing():
            overview_df = self.overview_table.read_buckets(buckets)
            self.overview_table.overwrite(
                overviews.appended(overview_df, saved, self.kind.series)
            )

    def refresh_overview(self, saved: DataFrame, buckets: set[int]) -> None:
        """Refresh the row counts and extend the time bounds of the saved series, without scanning the records."""
        with self.writing():
            overview_df = self.overview_table.read_buckets(buckets)
            counts_df = self.counts.read(buckets)
            self.overview_table.overwrite(
                overviews.refreshed(overview_df, saved, counts_df, self.kind.series)
            )

    def rebuild_overview(self, *, drop_orphans: bool = False) -> None:
        """Recompute the overview from the data. Rows for series without data are kept unless `drop_orphans` is set."""
        table = self.overview_table
        series_cols = self.kind.series
        with self.writing(), staged(
            overviews.describe_series(self.read(), series_cols)
        ) as stats_df:
            if drop_orphans:
                write_overview = partial(
                    table.replace,
                    [Partition(bucket) for bucket in range(self.buckets)],
                    stats_df,
                )
            else:
                write_overview = partial(
                    table.overwrite,
                    overviews.refresh_overview_stats(
                        table.read(), stats_df, series_cols
                    ),
                )
            run_concurrently(
                self.spark, write_overview, partial(self.counts.reset, stats_df)
            )

    def _for_readers(self, rows: DataFrame, as_instants: bool) -> DataFrame:
        columns = {
            "utc_time": to_utc_ntz("datetime", self.zone),
            "gateway_name": lit(GATEWAY_NAME),
        }
        return rows.withColumns(
            columns
            | ({"datetime": to_instant("datetime", self.zone)} if as_instants else {})
        )

    def _accepted(
        self, rows: DataFrame, exchanges: Sequence[str] | None, has_order_col: bool
    ) -> DataFrame:
        """Validate `rows` and return them, deduplicated if there is no order column. Most batches need one pass."""
        key_cols = self.kind.key
        is_flagged = isnotnull("reason")
        checked_df = rows.select(
            *key_cols, rejection_reason(self.kind, exchanges).alias("reason")
        )
        if not has_order_col:
            checked_df = checked_df.groupBy(key_cols).agg(
                F.min("reason").alias("reason"), F.count("*").alias("count")
            )
            is_flagged |= col("count") > 1
        first_issue = (
            checked_df.filter(is_flagged)
            .select("reason")
            .orderBy(asc_nulls_last("reason"))
            .first()
        )
        if first_issue is None:
            return rows
        if first_issue.reason:
            raise InvalidRecords(f"batch refused: {first_issue.reason}")
        if not rows.distinct().groupBy(key_cols).count().filter("count > 1").isEmpty():
            raise InvalidRecords(
                "batch refused: rows of one key differ, and no column gives their order"
            )
        return rows.distinct()

    def _matched(
        self, incoming_df: DataFrame, stored_df: DataFrame, feed: Feed | None
    ) -> DataFrame:
        """Left-join incoming rows to stored records, adding the row address and a `stored` struct of feed sequences.

        For feeds that may reuse a `seq`, `is_repeat` flags rows already stored with the same `seq` and values.
        """
        key_cols = self.kind.key
        metadata_cols = [
            *ROW_ADDRESS_COLUMNS,
            struct(_FEED_SEQS_FIELD.name).alias("stored"),
        ]
        if feed is None or feed.only_newer:
            return incoming_df.join(
                stored_df.select(*key_cols, *metadata_cols), key_cols, "left"
            )
        fingerprint = _content_fingerprint(self.kind)
        has_feed_seq = col(_FEED_SEQS_FIELD.name)[feed.name].isNotNull()
        same_feed_df = stored_df.filter(has_feed_seq).select(
            *key_cols, *metadata_cols, fingerprint.alias("content")
        )
        lookup_df = same_feed_df.unionByName(
            stored_df.filter(~has_feed_seq).select(*key_cols, *metadata_cols),
            allowMissingColumns=True,
        )
        has_same_seq = col("stored")[_FEED_SEQS_FIELD.name][feed.name] == col("seq")
        is_duplicate = when(has_same_seq, col("content") == fingerprint).otherwise(
            False
        )
        return (
            incoming_df.join(lookup_df, key_cols, "left")
            .withColumn("is_repeat", is_duplicate)
            .drop("content")
        )

    def _remove(
        self, series_df: DataFrame, buckets: set[int]
    ) -> tuple[DataFrame, DataFrame]:
        """Delete distinct series from all tables. Return the per-series deleted counts for data and overview."""
        remove_funcs = (
            self.table.remove,
            self.overview_table.remove,
            self.counts.forget,
        )
        with self.counts.changing():
            deleted_counts_df, deleted_overview_df, _ = run_concurrently(
                self.spark,
                *(partial(remove, series_df, buckets) for remove in remove_funcs),
            )
        return deleted_counts_df, deleted_overview_df

    def _one_or_all(self, table: Table, series: Sequence[str] | None) -> DataFrame:
        if series is None:
            return table.read()
        series_key = self._named(series)
        return table.read_buckets(
            [table.bucket_of(series_key["symbol"], series_key["exchange"])]
        ).filter(_build_equality_filter(series_key))

    def _named(self, series: Sequence[str]) -> dict[str, str]:
        if isinstance(series, str) or len(series) != len(self.kind.series):
            raise ValueError(
                f"a {self.kind.name} series is named by ({', '.join(self.kind.series)})"
            )
        return dict(zip(self.kind.series, series))


def _build_equality_filter(values: dict[str, str]) -> Column:
    return reduce(operator.and_, (col(name) == value for name, value in values.items()))


def _content_fingerprint(kind: RecordKind) -> Column:
    """Hash a record's values. Positions of -0.0 are hashed separately because the digest treats it as 0.0."""
    doubles = array(
        *(field.name for field in kind.schema if field.dataType == DoubleType())
    )
    negative_zeros = transform(
        doubles, lambda x: (x == 0) & (x.cast("string") == "-0.0")
    )
    return struct(digest(kind.values), xxhash64(negative_zeros))


def _get_rows_to_upsert(feed: Feed, batch_df: DataFrame) -> DataFrame:
    """Return the rows to upsert, merging each `seq` into `feed_seqs` while preserving other feeds' entries."""
    stored_seqs = col("stored")[_FEED_SEQS_FIELD.name]
    new_entry = create_map(lit(feed.name), col("seq").cast("long"))
    if feed.only_newer:
        batch_df = batch_df.filter(
            stored_seqs[feed.name].isNull() | (stored_seqs[feed.name] < col("seq"))
        )
    else:
        batch_df = batch_df.filter("NOT is_repeat")
    other_seqs = map_filter(stored_seqs, lambda name, _: name != feed.name)
    return batch_df.withColumn(
        _FEED_SEQS_FIELD.name, coalesce(map_concat(other_seqs, new_entry), new_entry)
    )


def with_empty_feed_seqs(records: DataFrame) -> DataFrame:
    """Add a null `feed_seqs` column so that `records` matches the data table's schema."""
    return records.withColumn(
        _FEED_SEQS_FIELD.name, lit(None).cast(_FEED_SEQS_FIELD.dataType)
    )
