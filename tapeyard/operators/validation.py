"""Conform incoming records to the store's schema and validate them.

Parquet enforces neither required columns nor allowed values, so these checks are the store's only constraints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from tapeyard.functions.clock import parse_wall_clock, to_wall_clock
from tapeyard.operators.keyed import lookup_join
from tapeyard.records import INTERVALS, RecordKind

_TIMESTAMP_NTZ = "timestamp_ntz"


class InvalidRecords(ValueError):
    """Raised when a batch violates the store's constraints. None of its rows have been written."""


def get_default_value(field: StructField, kind: RecordKind) -> str | float | None:
    """Return the default for a missing column: None if nullable or part of the key, else 0 or an empty string."""
    if field.nullable or field.name in kind.key:
        return None
    return "" if field.dataType == StringType() else 0.0


def to_store_time(
    df: DataFrame, zone: str, columns: Sequence[str] = ("datetime",)
) -> DataFrame:
    """Convert timestamps and ISO strings in `columns` to wall-clock time in `zone`. Naive times are not shifted."""
    converters = {TimestampType(): to_wall_clock, StringType(): parse_wall_clock}
    input_types = {name: df.schema[name].dataType for name in columns}
    return df.withColumns(
        {
            name: (
                converters[data_type](col(name), zone)
                if data_type in converters
                else col(name).cast(_TIMESTAMP_NTZ)
            )
            for name, data_type in input_types.items()
        }
    )


def conform_to_schema(
    records: DataFrame, kind: RecordKind, zone: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast `records` to the schema of `kind`, followed by the `keep` columns. Missing columns get their defaults.

    `localtime` comes from the recorder's clock, whose time zone is unknown. A timezone-aware timestamp is rejected,
    and any UTC offset in a string value is ignored.
    """
    input_cols = {name.lower() for name in records.columns}
    if missing_keys := [name for name in kind.key if name not in input_cols]:
        raise InvalidRecords(
            f"{kind.name} records need the columns {', '.join(missing_keys)}"
        )
    if (
        "localtime" in input_cols & set(kind.columns)
        and records.select("localtime").dtypes[0][1] == "timestamp"
    ):
        raise InvalidRecords(
            "localtime is never converted, so it must be a timestamp_ntz or text, not an instant"
        )

    defaults = {
        field.name: lit(get_default_value(field, kind))
        for field in kind.schema
        if field.name not in input_cols
    }
    cast_exprs = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in kind.schema
    )
    extra_cols = (f"`{name}`" for name in keep if name not in kind.columns)
    return (
        to_store_time(records, zone)
        .withColumns(defaults)
        .selectExpr(*cast_exprs, *extra_cols)
    )


def get_allowed_codes(
    kind: RecordKind, exchanges: Sequence[str] | None
) -> dict[str, list[str]]:
    """Map each code column of `kind` to its allowed values. If `exchanges` is None, any exchange is allowed."""
    codes = {} if exchanges is None else {"exchange": list(exchanges)}
    return codes | ({"interval": INTERVALS} if "interval" in kind.series else {})


def _required_value_checks(kind: RecordKind) -> list[tuple[str, str, str]]:
    """Return a (column, problem, SQL failure condition) tuple for each required-value check."""
    return [(name, "null", f"`{name}` IS NULL") for name in kind.required] + [
        ("symbol", "empty", "symbol = ''")
    ]


def _first_missing_value(kind: RecordKind) -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{problem} {name}'"
        for name, problem, condition in _required_value_checks(kind)
    )
    return expr(f"CASE {cases} END")


def rejection_reason(
    kind: RecordKind, exchanges: Sequence[str] | None = None
) -> Column:
    """Why the store would reject a row, such as "null volume" or "unknown exchange"; null for a valid row."""
    codes = get_allowed_codes(kind, exchanges)
    unknown_code_checks = [
        when(~col(name).isin(allowed), f"unknown {name}")
        for name, allowed in codes.items()
    ]
    empty_exchange_checks = (
        [when(col("exchange") == "", "unknown exchange")] if exchanges is None else []
    )
    return coalesce(
        _first_missing_value(kind), *empty_exchange_checks, *unknown_code_checks
    )


def split_by_reason(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a null `reason` (dropping that column) and rows with a non-null `reason`."""
    return df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")


def split_rows(
    feed: DataFrame, kind: RecordKind, exchanges: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Split `feed` into valid rows and invalid rows with their rejection `reason`."""
    return split_by_reason(feed.withColumn("reason", rejection_reason(kind, exchanges)))


def refused_batches(
    feed: DataFrame,
    kind: RecordKind,
    exchanges: Sequence[str] | None,
    batch_key: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Return each batch that contains invalid rows, with the `invalid_seq` and `reason` of the first one."""
    _, invalid_rows = split_rows(feed, kind, exchanges)
    first_invalid = F.min(struct(col("seq").alias("invalid_seq"), "reason"))
    return (
        invalid_rows.groupBy(*batch_key)
        .agg(first_invalid.alias("first"))
        .select(*batch_key, "first.*")
    )


def split_rejected_batches(
    feed: DataFrame, rejected: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `feed` into rows from accepted batches and rows from `rejected` batches with their rejection reason."""
    return lookup_join(feed, rejected, ["batch_id"], "left_anti"), lookup_join(
        feed, rejected, ["batch_id"]
    )


def find_missing_values(feed: DataFrame, kind: RecordKind) -> DataFrame:
    """Return one row per feed row and missing required value. Duplicate deliveries are reported once."""
    violations = ", ".join(
        f"IF({condition}, named_struct('column_name', '{name}', 'problem', '{problem}'), NULL)"
        for name, problem, condition in _required_value_checks(kind)
    )
    incomplete_rows = feed.filter(_first_missing_value(kind).isNotNull())
    return incomplete_rows.selectExpr(
        "seq", "batch_id", f"inline(array_compact(array({violations})))"
    ).distinct()


def find_unknown_codes(df: DataFrame, allowed_codes: dict[str, list[str]]) -> DataFrame:
    """Return one row per column and unknown code, with its row count and distinct symbol count."""
    violations = [
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(codes), col(name)).alias("code"),
        )
        for name, codes in allowed_codes.items()
    ]
    return (
        df.select("symbol", inline(array(violations)))
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
    )
