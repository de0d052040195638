"""Plan the historical bar and tick reads requested by parameter sweeps.

`stored` holds both record kinds, with series identified by the `GENERIC_SERIES_KEY` columns. `requests` has
`request_id`, `sweep_id`, `kind`, `symbol`, `exchange`, `interval`, `start_dt` and `end_dt`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from tapeyard.operators.ranges import (
    chain_ranges,
    fetch_ranges,
    is_valid_range,
    locate_ranges,
)
from tapeyard.operators.timeline import Timeline
from tapeyard.records import GENERIC_SERIES_KEY, BARS, TICKS
from tapeyard.sources.files import materialize


def _normalize_request_intervals(requests: DataFrame) -> DataFrame:
    """Set a placeholder interval for ticks. Unknown kinds get a null interval, which invalidates the request."""
    kind = col("kind")
    interval = when(kind == BARS.name, col("interval")).when(
        kind == TICKS.name, TICKS.name
    )
    return requests.withColumn("interval", interval)


def compute_request_coverage(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matching row count and coverage `status` for each request."""
    requests = _normalize_request_intervals(requests)
    status = (
        when(
            expr("rows_before + row_count = 0 AND NOT has_later_rows"), "unknown_series"
        )
        .when(expr("row_count = 0"), "empty")
        .when(expr("rows_before = 0 AND first_dt > start_dt"), "partial")
        .when(expr("NOT has_later_rows AND last_dt < end_dt"), "partial")
        .otherwise("covered")
    )
    located = locate_ranges(stored, requests, GENERIC_SERIES_KEY).withColumn(
        "status", status
    )
    valid_coverage = located.select(
        "request_id", "status", "row_count", "first_dt", "last_dt"
    )
    invalid_requests = requests.filter(~is_valid_range(GENERIC_SERIES_KEY))
    invalid_coverage = invalid_requests.selectExpr(
        "request_id", "'invalid' AS status", "0L AS row_count"
    )
    return valid_coverage.unionByName(invalid_coverage, allowMissingColumns=True)


def _merge_overlapping_ranges(requests: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge the valid requests in each group into disjoint ranges."""
    valid_requests = _normalize_request_intervals(requests).filter(
        is_valid_range(GENERIC_SERIES_KEY)
    )
    chained = chain_ranges(
        Timeline.of(valid_requests, group_cols, ["start_dt", "request_id"])
    )
    return chained.groupBy(*group_cols, col("chain_start").alias("start_dt")).agg(
        F.max("end_dt").alias("end_dt"),
        count("*").alias("request_count"),
        count_distinct("sweep_id").alias("sweep_count"),
    )


def build_read_plan(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the disjoint ranges per series needed to serve all requests, each with its `row_count`."""
    ranges = materialize(_merge_overlapping_ranges(requests, GENERIC_SERIES_KEY))
    return locate_ranges(stored, ranges, GENERIC_SERIES_KEY).select(
        *ranges.columns, "row_count"
    )


def build_replay_order(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each sweep's requested records without duplicates, with their chronological `position`."""
    group_cols = ["sweep_id", *GENERIC_SERIES_KEY]
    ranges = materialize(
        _merge_overlapping_ranges(requests, group_cols).select(
            *group_cols, "start_dt", "end_dt"
        )
    )
    selected = materialize(
        fetch_ranges(stored, ranges, GENERIC_SERIES_KEY).drop("position")
    )
    ordered = Timeline.of(
        selected, ["sweep_id"], ["datetime", *GENERIC_SERIES_KEY]
    ).numbered()
    return ordered.select("sweep_id", "position", *stored.columns)
