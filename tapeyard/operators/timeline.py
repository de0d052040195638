"""Skew-tolerant window functions over ordered groups of any size.

A plain `Window.partitionBy(series)` sorts a whole series in one task, and one busy instrument can account for a
third of all ticks. A `Timeline` first counts the rows per group. If every group fits in a task, it uses the plain
window. Otherwise it splits large groups into consecutive blocks at sampled boundaries, evaluates the window per
block, and handles frames that cross block boundaries:

* `sliding` replicates a few rows across each boundary, for lags, leads and bounded frames;
* `running` combines per-block partial aggregates, for unbounded frames.

Sampling only affects the block boundaries. The results are identical to those of the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tapeyard.session import TASK_ROWS, get_shuffle_partitions
from tapeyard.sources.files import materialize

# Splitting a group smaller than this costs more than it saves.
_MIN_BLOCK_ROWS = 100_000
# The block size grows to stay within this limit, which bounds the sample and broadcast sizes.
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 256
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    from_the_end: bool = False

    def over(self, name: str, group: list[str], order: list[str]) -> Column:
        direction = desc if self.from_the_end else asc
        window = Window.partitionBy(group).orderBy(*map(direction, order))
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the running minimum over following rows, or null if there are none."""
    return RunningAggregate(value, F.min, least, from_the_end=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `group` and sorted by `order`. `block_rows` is None if no group needs splitting."""

    rows: DataFrame
    group: list[str]
    order: list[str]
    block_rows: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group: list[str], order: list[str] | None = None
    ) -> Timeline:
        """Create a timeline for `df`, choosing the block size in one pass over the grouping columns."""
        spark = df.sparkSession
        total_rows, max_group_rows = (
            df.groupBy(group).count().agg(F.sum("count"), F.max("count")).first()
        )
        total_rows = total_rows or 0
        max_group_rows = max_group_rows or 0
        target_rows = max(
            _MIN_BLOCK_ROWS, total_rows // (4 * get_shuffle_partitions(spark))
        )
        block_rows = max(
            min(target_rows, TASK_ROWS.read(spark)), math.ceil(total_rows / _MAX_BLOCKS)
        )
        return cls(
            df,
            group,
            order or ["datetime"],
            block_rows if max_group_rows > block_rows else None,
        )

    def then(self, df: DataFrame) -> Timeline:
        """Return a timeline for a derived DataFrame, reusing the block size. Its groups must be no larger.

        Splitting takes several passes, so when it is needed `df` is materialized first to avoid recomputation.
        """
        return replace(self, rows=materialize(df) if self.block_rows else df)

    def sliding(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add `columns(window)`, which may use at most `before` preceding and `after` following rows."""
        if self.block_rows is None:
            return self.rows.withColumns(
                columns(Window.partitionBy(self.group).orderBy(self.order))
            )
        window = Window.partitionBy(*self.group, "_block").orderBy(self.order)
        windowed = self._in_blocks(before, after).withColumns(columns(window))
        return windowed.filter("_block = _home").drop("_block", "_home")

    def previous(self, *names: str) -> DataFrame:
        """Add `previous_<name>`, the previous row's value (lag), for each named column."""
        return self.sliding(
            lambda window: {
                f"previous_{name}": lag(name).over(window) for name in names
            },
            before=1,
        )

    def following(self, *names: str) -> DataFrame:
        """Add `next_<name>`, the next row's value (lead), for each named column."""
        return self.sliding(
            lambda window: {f"next_{name}": lead(name).over(window) for name in names},
            after=1,
        )

    def running(self, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates over all preceding or all following rows in each group."""
        values = {name: agg.value for name, agg in columns.items()}
        if self.block_rows is None:
            df, partition_cols = self.rows.withColumns(values), self.group
            carry = dict.fromkeys(columns, lit(None))
        else:
            df, partition_cols = self._in_blocks().withColumns(values), [
                *self.group,
                "_block",
            ]
            partial_aggs = [
                agg.aggregate(name).alias(name) for name, agg in columns.items()
            ]
            carry_aggs = [
                agg.over(name, self.group, ["_block"]).alias(name)
                for name, agg in columns.items()
            ]
            block_stats = (
                df.filter(col("_block") != _UNSPLIT_BLOCK)
                .groupBy(partition_cols)
                .agg(*partial_aggs)
            )
            # Safe to broadcast: one row per block of a split group, so at most 2 * `_MAX_BLOCKS` rows.
            df = df.join(
                broadcast(
                    block_stats.select(
                        *partition_cols, struct(carry_aggs).alias("_beyond")
                    )
                ),
                partition_cols,
                "left",
            )
            carry = {name: col("_beyond")[name] for name in columns}
        results = {
            name: agg.combine(agg.over(name, partition_cols, self.order), carry[name])
            for name, agg in columns.items()
        }
        return df.withColumns(results).select(*self.rows.columns, *columns)

    def numbered(self, name: str = "position") -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(**{name: sum_before(lit(1))}).withColumn(
            name, col(name) + 1
        )

    def _in_blocks(self, before: int = 0, after: int = 0) -> DataFrame:
        """Assign each row a `_home` block, and emit it for that `_block` and each adjacent block that needs it."""
        boundaries = materialize(self._cuts(before, after))
        max_boundaries = boundaries.agg(F.max(size("cuts"))).first()[0] or 0
        boundary_arrays = (
            col("cuts")[name].alias(f"_{name}s")
            for name in ("start", "lead_in", "lead_out")
        )
        # Safe to broadcast: there are at most about `_MAX_BLOCKS` boundaries across all groups.
        df = self.rows.join(
            broadcast(boundaries.select(*self.group, *boundary_arrays)),
            self.group,
            "left",
        ).withColumns(
            {
                "_place": struct(self.order),
                "_home": when(isnull("_starts"), _UNSPLIT_BLOCK).otherwise(0),
            }
        )
        # A binary search, one projection per bit, counts the boundaries at or before each row. Do not filter on
        # `_home` before a window: Spark would inline the projections into one huge expression.
        for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
            reached_boundary = f"get(_starts, _home | {step - 1}) <= _place"
            df = df.withColumn(
                "_home", expr(f"_home | IF({reached_boundary}, {step}, 0)")
            )

        first_block = (
            "IF(_place <= get(_lead_outs, _home - 1), _home - 1, _home)"
            if after
            else "_home"
        )
        last_block = (
            "IF(_place >= get(_lead_ins, _home), _home + 1, _home)"
            if before
            else "_home"
        )
        return df.select(
            *self.rows.columns,
            "_home",
            expr(f"explode(sequence({first_block}, {last_block})) AS _block"),
        )

    def _cuts(self, before: int, after: int) -> DataFrame:
        """Return each large group's sorted boundaries as `cuts`: the block start and the overlap on either side.

        The sample is a subset of the data, so an overlap of `n` samples spans at least `n` rows.
        """
        fraction = min(1.0, _SAMPLES_PER_BLOCK / self.block_rows)
        stride = max(min(self.block_rows, _SAMPLES_PER_BLOCK), before, after)
        sample = self.rows.select(
            *self.group, struct(self.order).alias("start")
        ).sample(fraction, seed=0)
        window = Window.partitionBy(self.group).orderBy("start")
        boundary = struct(
            "start",
            lag("start", before).over(window).alias("lead_in"),
            F.max("start")
            .over(window.rowsBetween(0, max(after - 1, 0)))
            .alias("lead_out"),
        )
        rank = row_number().over(window) - 1
        candidates = sample.distinct().select(
            *self.group, boundary.alias("cut"), rank.alias("rank")
        )
        boundaries = candidates.filter(f"rank > 0 AND rank % {stride} = 0")
        return boundaries.groupBy(self.group).agg(
            sort_array(collect_list("cut")).alias("cuts")
        )
