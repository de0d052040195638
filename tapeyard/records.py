"""Table schemas and keys for the two kinds of market record: bars and ticks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INSTRUMENT_KEY = ["symbol", "exchange"]
# Identifies a series in results that combine bars and ticks, where ticks use the interval "tick".
GENERIC_SERIES_KEY = ["kind", "symbol", "exchange", "interval"]

# Bar interval codes: minute, hour, day and week.
INTERVALS = ["1m", "1h", "d", "w"]
BOOK_LEVELS = [1, 2, 3, 4, 5]

# Column names of the stored tables, in schema order.
TOTALS = ["volume", "turnover", "open_interest"]
BAR_PRICES = ["open_price", "high_price", "low_price", "close_price"]
_LAST_TRADE_COLUMNS = ["last_price", "last_volume"]
_DAY_PRICES = [
    "limit_up",
    "limit_down",
    "open_price",
    "high_price",
    "low_price",
    "pre_close",
]
_BOOK_SIDES = ["bid_price", "ask_price", "bid_volume", "ask_volume"]
TOP_OF_BOOK = [f"{side}_1" for side in _BOOK_SIDES]


def _required_fields(names: list[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


@dataclass(frozen=True, eq=False)
class RecordKind:
    """Schema and key definition for bars or ticks, so both can share one implementation.

    A *series* is all rows with the same values in the `series` columns. A row's *key* is those plus `datetime`.
    """

    name: str
    series: list[str]
    schema: StructType

    @property
    def key(self) -> list[str]:
        return [*self.series, "datetime"]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def values(self) -> list[str]:
        """The non-key columns, which an upsert overwrites."""
        return [name for name in self.columns if name not in self.key]

    @property
    def series_schema(self) -> StructType:
        return StructType(_required_fields(self.series, StringType()))

    @property
    def overview_schema(self) -> StructType:
        """Schema of the overview: one row per series with its row count and first and last timestamps."""
        return StructType(
            self.series_schema.fields
            + _required_fields(["count"], LongType())
            + _required_fields(["start_dt", "end_dt"], TimestampNTZType())
        )

    @property
    def feed_schema(self) -> StructType:
        """Schema of incoming rows: sequence number, batch ID, streaming flag and record, with a zoned `datetime`."""
        datetime_field = StructField("datetime", TimestampType())
        fields = [
            datetime_field if field.name == "datetime" else field
            for field in self.schema
        ]
        envelope = _required_fields(["seq", "batch_id"], LongType()) + _required_fields(
            ["is_stream"], BooleanType()
        )
        return StructType(envelope + fields).toNullable()


BARS = RecordKind(
    name="bar",
    series=[*INSTRUMENT_KEY, "interval"],
    schema=StructType(
        _required_fields(INSTRUMENT_KEY, StringType())
        + _required_fields(["datetime"], TimestampNTZType())
        + _required_fields(["interval"], StringType())
        + _required_fields(TOTALS + BAR_PRICES, DoubleType())
    ),
)

TICKS = RecordKind(
    name="tick",
    series=INSTRUMENT_KEY,
    schema=StructType(
        _required_fields(INSTRUMENT_KEY, StringType())
        + _required_fields(["datetime"], TimestampNTZType())
        + _required_fields(["name"], StringType())
        + _required_fields(TOTALS + _LAST_TRADE_COLUMNS + _DAY_PRICES, DoubleType())
        + [
            StructField(f"{side}_{level}", DoubleType(), nullable=level > 1)
            for side in _BOOK_SIDES
            for level in BOOK_LEVELS
        ]
        + [StructField("localtime", TimestampNTZType())]
    ),
)

KINDS = [BARS, TICKS]
