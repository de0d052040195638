"""Helpers for building row keys for document DataFrames and joining operator results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from tapeyard.session import Setting

# Row limit for broadcasting a narrow table (a few numeric columns), which avoids shuffling the document text.
BROADCAST_ROWS = Setting("spark.tapeyard.llm.broadcastRows", 1_000_000)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build a composite join key that handles null ids and distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of fixed-width rows and add a broadcast hint if it is within `BROADCAST_ROWS`."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS.read(df.sparkSession) else df


def transform_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame], *new_cols: str
) -> DataFrame:
    """Apply `func` to `doc_id`, `text` and a pass-through struct `rest`, then restore the columns of `docs`.

    This prevents name collisions between the caller's columns and an operator's intermediate columns. The output
    columns in `new_cols` are appended last and replace any input columns with the same names.
    """
    rest_cols = [
        name for name in docs.columns if name.lower() not in ("text", *new_cols)
    ]
    rest = struct(
        *(
            docs[f"`{name.replace('`', '``')}`"].alias(f"c{index}")
            for index, name in enumerate(rest_cols)
        )
    )
    transformed_df = func(
        docs.select(
            col("doc_id").cast("long"), col("text").cast("string"), rest.alias("rest")
        )
    )
    restored_cols = (
        (
            col(f"rest.c{rest_cols.index(name)}") if name in rest_cols else col("text")
        ).alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    )
    return transformed_df.select(*restored_cols, *new_cols)
