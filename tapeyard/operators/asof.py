"""As-of join for point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tapeyard.functions.clock import add_micros
from tapeyard.operators.timeline import Timeline, max_before


def asof_join(
    left: DataFrame,
    left_time: Column,
    right: DataFrame,
    right_time: str,
    join_keys: list[str],
    max_age: int,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same `join_keys` strictly before `left_time`.

    The added columns are null if there is no match or the match is more than `max_age` microseconds old. Both
    sides are sorted into one timeline and the latest right row is forward-filled, which avoids a range join.
    """
    right_columns = [
        right_time,
        *(name for name in right.columns if name not in [*join_keys, right_time]),
    ]
    tagged_left = left.withColumns({"_time": left_time, "_is_fact": lit(False)})
    tagged_right = right.select(
        *join_keys,
        col(right_time).alias("_time"),
        lit(True).alias("_is_fact"),
        struct(right_columns).alias("_fact"),
    )
    timeline = Timeline.of(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        join_keys,
        ["_time", "_is_fact"],
    )
    filled = timeline.running(_latest=max_before(col("_fact"))).filter("NOT _is_fact")
    fresh_match = when(
        col("_latest")[right_time] >= add_micros("_time", -max_age), col("_latest")
    )
    return filled.withColumn("_latest", fresh_match).select(*left.columns, "_latest.*")
