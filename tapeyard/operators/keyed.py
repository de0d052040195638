"""Key-based operations: deduplication, upserts and joins on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct

from tapeyard.records import GENERIC_SERIES_KEY, KINDS, RecordKind


def latest_per_key(df: DataFrame, key_cols: list[str], order_col: str) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the entire row with the highest `order_col`.

    Spark also applies the rank limit before the shuffle, so even a hot key shuffles only one row per task.
    """
    rank_window = Window.partitionBy(key_cols).orderBy(desc(order_col))
    return (
        df.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Upsert `incoming` into `stored`. Matching rows are replaced entirely, even where incoming values are null."""
    unmatched_stored = stored.join(incoming.select(key_cols), key_cols, "left_anti")
    return incoming.select(stored.columns).unionByName(unmatched_stored)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key_cols: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on `key_cols`, to a lookup table.

    Spark broadcasts `lookup` if its measured size is small, and otherwise splits the skewed join partitions.
    Splitting requires the join to have its own shuffles, which is not the case when an aggregation on the same
    columns precedes or follows it. Packing the join key into a struct prevents the two from sharing a shuffle.
    As in a regular join, keys containing a null never match.
    """
    value_cols = [name for name in lookup.columns if name not in key_cols]
    keyed_lookup = lookup.dropna(subset=key_cols).select(
        struct(key_cols).alias("_key"), *value_cols
    )
    return df.join(keyed_lookup, struct(key_cols) == col("_key"), how).drop("_key")


def digest(columns: list[str]) -> Column:
    """Return a struct of two hashes of `columns`. Null flags are included because Spark's hash skips nulls."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"struct(xxhash64(0, {hash_args}), xxhash64(1, {hash_args}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_bars_and_ticks(build_result: Callable[[RecordKind], DataFrame]) -> DataFrame:
    """Union the output of `build_result` for bars and ticks, with the `GENERIC_SERIES_KEY` columns first."""

    def build_labeled_result(kind: RecordKind) -> DataFrame:
        df = build_result(kind).withColumn("kind", lit(kind.name))
        if "interval" not in kind.series:
            df = df.withColumn("interval", lit(kind.name))
        return df.select(
            *GENERIC_SERIES_KEY,
            *(name for name in df.columns if name not in GENERIC_SERIES_KEY),
        )

    return union_all(map(build_labeled_result, KINDS))
