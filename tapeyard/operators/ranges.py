"""Count, fetch and merge closed time ranges per series.

A ranges DataFrame has the series key columns, `start_dt`, `end_dt`, and any additional columns that identify
a range, such as a request id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapeyard.functions.clock import add_micros
from tapeyard.operators.keyed import lookup_join, union_all
from tapeyard.operators.timeline import Timeline, max_before, min_after, sum_before
from tapeyard.session import TASK_ROWS, get_shuffle_partitions
from tapeyard.sources.files import materialize

# On timestamp ties, a range start sorts before a row and a range end after it, making both bounds inclusive.
_OPENING, _ROW, _CLOSING = 0, 1, 2
_PAGE_ROWS = 256
_PAGES_PER_RUN = 4096
_READERS_PER_COPY = 64


def is_valid_range(series_key: list[str]) -> Column:
    """Check that the series key and both bounds are non-null, and that `start_dt <= end_dt`."""
    all_not_null = " AND ".join(
        f"`{name}` IS NOT NULL" for name in [*series_key, "start_dt", "end_dt"]
    )
    return expr(f"{all_not_null} AND start_dt <= end_dt")


def locate_ranges(df: DataFrame, ranges: DataFrame, series_key: list[str]) -> DataFrame:
    """Locate each valid range within its series, without a range join.

    Adds `rows_before` the range, its `row_count`, the `first_dt` and `last_dt` in it, and `has_later_rows`.
    A sweep line over range bounds and row timestamps makes the cost scale with ranges + rows, not ranges * rows.
    """
    range_cols = [name for name in ranges.columns if name not in series_key]
    bounds = expr(
        f"stack(2, start_dt, {_OPENING}, end_dt, {_CLOSING}) AS (datetime, event)"
    )
    events = ranges.filter(is_valid_range(series_key)).select(
        *series_key, struct(range_cols).alias("range"), bounds
    )
    events = events.unionByName(
        df.select(*series_key, "datetime", lit(_ROW).alias("event")),
        allowMissingColumns=True,
    )

    is_row = col("event") == _ROW
    row_time = when(is_row, col("datetime"))
    running_stats = Timeline.of(
        events, series_key, ["datetime", "event", "range"]
    ).running(
        passed=sum_before(is_row.cast("long")),
        earlier_dt=max_before(row_time),
        later_dt=min_after(row_time),
    )

    def value_at(event: int, name: str) -> Column:
        return F.max(when(col("event") == event, col(name)))

    row_count = value_at(_CLOSING, "passed") - value_at(_OPENING, "passed")
    aggs = {
        "rows_before": value_at(_OPENING, "passed"),
        "row_count": row_count,
        "first_dt": when(row_count > 0, value_at(_OPENING, "later_dt")),
        "last_dt": when(row_count > 0, value_at(_CLOSING, "earlier_dt")),
        "has_later_rows": value_at(_CLOSING, "later_dt").isNotNull(),
    }
    bounds_by_range = (
        running_stats.filter(~is_row)
        .select("*", "range.*")
        .groupBy(*series_key, *range_cols)
    )
    return bounds_by_range.agg(*(agg.alias(name) for name, agg in aggs.items()))


def fetch_ranges(
    df: DataFrame,
    ranges: DataFrame,
    series_key: list[str],
    warmup: int = 0,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows in each valid range, plus up to `warmup` preceding rows of the same series.

    The result has the range identifier columns, `position`, and the columns of `df`. Positions count
    1, 2, 3 within the range and -1, -2, -3 backwards from its start. Series with few rows and ranges use a
    plain join, and the rest use a paged join. Both compute each row's `_offset` from the range start.
    Pass each series' `count` in `row_counts` to avoid scanning `df` when choosing the join strategy.
    """
    ranges = ranges.filter(is_valid_range(series_key))
    id_cols = [
        name
        for name in ranges.columns
        if name not in [*series_key, "start_dt", "end_dt"]
    ]
    workload = materialize(
        _estimate_series_workload(
            df.groupBy(series_key).count() if row_counts is None else row_counts,
            ranges,
            series_key,
        )
    )
    time_filter = (
        "datetime <= _until" if warmup else "datetime BETWEEN _from AND _until"
    )

    def filter_inputs(series_subset: DataFrame) -> tuple[DataFrame, DataFrame]:
        filtered_df = (
            lookup_join(df, series_subset, series_key)
            .filter(time_filter)
            .select(df.columns)
        )
        return filtered_df, lookup_join(ranges, series_subset, series_key, "left_semi")

    parts = [
        _fetch_by_join(
            *filter_inputs(workload.filter("NOT _is_heavy")), series_key, warmup
        )
    ]
    if not workload.filter("_is_heavy").isEmpty():
        heavy_rows, heavy_ranges = filter_inputs(workload.filter("_is_heavy"))
        parts.append(
            _fetch_by_page(materialize(heavy_rows), heavy_ranges, series_key, warmup)
        )
    position = expr("IF(_offset > 0, _offset, _offset - 1) AS position")
    return union_all(part.select(*id_cols, position, *df.columns) for part in parts)


def _estimate_series_workload(
    row_counts: DataFrame, ranges: DataFrame, series_key: list[str]
) -> DataFrame:
    """Return each requested series' `_from` and `_until` bounds, and whether its join is too large for one task."""
    combined = row_counts.unionByName(
        ranges.select(*series_key, "start_dt", "end_dt"), allowMissingColumns=True
    )
    # The ranges of an empty series are still shuffled to one task, so assume at least one row per series.
    is_heavy = expr("greatest(sum(count), 1D) * count(start_dt)") > TASK_ROWS.read(
        ranges.sparkSession
    )
    aggs = [
        is_heavy.alias("_is_heavy"),
        F.min("start_dt").alias("_from"),
        F.max("end_dt").alias("_until"),
    ]
    return combined.groupBy(series_key).agg(*aggs).filter("_from IS NOT NULL")


def _fetch_by_join(
    df: DataFrame, ranges: DataFrame, series_key: list[str], warmup: int
) -> DataFrame:
    """Join rows to ranges on the series key and filter by time. This is cheapest when both sides are small."""
    range_window = Window.partitionBy(ranges.columns)
    joined = df.join(ranges, series_key).filter("datetime <= end_dt")
    row_number = F.row_number().over(range_window.orderBy("datetime")).cast("long")
    if not warmup:
        return joined.filter("datetime >= start_dt").withColumn("_offset", row_number)
    rows_before = count_if(col("datetime") < col("start_dt")).over(range_window)
    return joined.withColumn("_offset", row_number - rows_before).filter(
        col("_offset") > -warmup
    )


def _fetch_by_page(
    df: DataFrame, ranges: DataFrame, series_key: list[str], warmup: int
) -> DataFrame:
    """Bin rows into pages by row number, explode each range into the pages it covers, and join on the page.

    The cost is proportional to the output size. Hot pages are replicated and their ranges are salted across
    the replicas, so neither a long series nor a frequently requested one is processed by a single task.
    """
    page_key = [*series_key, "_page"]
    range_pages = _explode_range_pages(df, ranges, series_key, warmup)
    replica_counts = materialize(
        range_pages.groupBy(page_key).agg(
            ceil(count("*") / _READERS_PER_COPY).alias("_copies")
        )
    )
    range_pages = lookup_join(range_pages, replica_counts, page_key).withColumn(
        "_copy", pmod(xxhash64(*ranges.columns), "_copies")
    )

    numbered = (
        Timeline.of(df, series_key)
        .numbered("_number")
        .withColumn("_page", _page_number("_number"))
    )
    replicated = numbered.join(replica_counts, page_key).withColumn(
        "_copy", expr("explode(sequence(0, _copies - 1))")
    )
    # An explicit partition count stops AQE from coalescing small partitions that produce a large join output.
    joined = replicated.repartition(
        get_shuffle_partitions(df.sparkSession), *page_key, "_copy"
    ).join(range_pages, [*page_key, "_copy"])
    with_offsets = joined.withColumn("_offset", expr("_number - rows_before"))
    return with_offsets.filter(col("_offset").between(1 - warmup, col("row_count")))


def _explode_range_pages(
    df: DataFrame, ranges: DataFrame, series_key: list[str], warmup: int
) -> DataFrame:
    """Return one row per range and required `_page`, with the range's `rows_before` and `row_count`."""
    first_row = f"greatest(rows_before - {warmup}, 0) + 1"
    last_row = "rows_before + row_count"
    located = locate_ranges(df, ranges, series_key).select(
        *ranges.columns, "rows_before", "row_count"
    )
    # A range can cover more pages than fit in one array, so explode it into runs of pages first.
    run_starts = explode(
        sequence(_page_number(first_row), _page_number(last_row), lit(_PAGES_PER_RUN))
    )
    runs = materialize(located.filter(f"{first_row} <= {last_row}")).withColumn(
        "_run", run_starts
    )
    pages = explode(
        sequence(
            "_run", least(col("_run") + (_PAGES_PER_RUN - 1), _page_number(last_row))
        )
    )
    return runs.repartition(
        get_shuffle_partitions(df.sparkSession), *ranges.columns, "_run"
    ).withColumn("_page", pages)


def _page_number(row_number_expr: str) -> Column:
    return expr(f"({row_number_expr}) DIV {_PAGE_ROWS}")


def chain_ranges(ranges: Timeline, max_gap: int = 0) -> DataFrame:
    """Add `chain_start`, the earliest start in each group of connected ranges (gaps and islands).

    Two ranges are connected if they are at most `max_gap` microseconds apart, directly or transitively.
    The timeline must be ordered by `start_dt` first.
    """
    with_max_end = ranges.running(_reach=max_before(col("end_dt")))
    is_new_chain = col("_reach").isNull() | (
        col("start_dt") > add_micros("_reach", max_gap)
    )
    new_chain_start = when(is_new_chain, col("start_dt"))
    chained = ranges.then(with_max_end).running(_opened=max_before(new_chain_start))
    return chained.select(
        *ranges.rows.columns, coalesce(new_chain_start, "_opened").alias("chain_start")
    )
