"""Read and parse loosely typed JSON Lines history files, with one bar or tick per line."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tapeyard.functions.clock import parse_wall_clock
from tapeyard.operators.validation import get_default_value, rejection_reason
from tapeyard.records import RecordKind

# Matches a JSON number literal.
_JSON_NUMBER_RE = re.compile(
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
)
# Spark's parser drops the sign of a bare -0 and fails on very long numbers, so exclude both.
_SIMPLE_NUMBER_PATTERN = (
    r"(?!-0[,}])-?+(?:0|[1-9]\d{0,40}+)(?:\.\d{1,40}+)?+(?:[eE][+-]?\d{1,3}+)?+"
)
# Matches a JSON string with no surrogate escapes.
_SIMPLE_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4})*+"'
)
# JSON escapes can encode unpaired surrogates, which are not valid in Unicode text.
_SURROGATE_RE = re.compile(r"[\ud800-\udfff]")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id`, `file_name` and `payload`. IDs sort by file path, then position in the file."""
    lines_df = spark.read.text(path).withColumn("number", monotonically_increasing_id())
    line_id = struct("_metadata.file_path", "_metadata.file_block_start", "number")
    return lines_df.select(
        line_id.alias("line_id"), "_metadata.file_name", col("value").alias("payload")
    )


def parse_lines(
    lines_df: DataFrame, kind: RecordKind, zone: str, exchanges: Sequence[str] | None
) -> DataFrame:
    """Parse and validate each `payload` as one record of `kind`.

    Returns the columns of `lines_df` and `kind`, plus a rejection `reason` that is null for valid lines. Field names
    must match exactly, and unknown fields are ignored. Numbers may be quoted. Missing fields get their defaults, while
    a null in a required field or a type mismatch rejects the line. Only rejected lines keep their `payload`.

    Lines matching the fast-path regex are parsed once, natively by Spark. Only the rest are parsed by a Python UDF.
    """
    json_fields = [
        StructField(f.name, f.dataType if f.dataType == DoubleType() else StringType())
        for f in kind.schema
    ]
    decoded_schema = StructType([*json_fields, StructField("problem", StringType())])
    decode_line = _make_line_decoder(kind)
    arrow_type = to_arrow_type(decoded_schema)

    @arrow_udf(decoded_schema)
    def decode(payloads: pa.Array) -> pa.Array:
        non_null_mask = payloads.is_valid().to_numpy(zero_copy_only=False)
        decoded = pa.array(
            [decode_line(payload) for payload in payloads.drop_null().to_pylist()],
            arrow_type,
        )
        return decoded.take(pa.array(non_null_mask.cumsum() - 1, mask=~non_null_mask))

    timestamp_cols = {
        field.name: parse_wall_clock(
            col(field.name), zone if field.name == "datetime" else None
        )
        for field in kind.schema
        if field.dataType == TimestampNTZType()
    }
    fallback_payload = when(isnull("ordinary"), coalesce("payload", lit("")))
    cols_with_defaults = (
        coalesce(col("given")[f.name], lit(get_default_value(f, kind))).alias(f.name)
        for f in kind.schema
    )
    parsed_df = (
        lines_df.withColumn("ordinary", ordinary_line(col("payload"), kind))
        .withColumn("given", from_json("ordinary", StructType(json_fields)))
        .withColumn(
            "decoded",
            coalesce(
                decode(fallback_payload),
                struct(*cols_with_defaults, lit(None).alias("problem")),
            ),
        )
        .select("*", "decoded.*")
        .withColumns(timestamp_cols)
    )
    timestamp_errors = (
        when(isnotnull(f"decoded.{name}") & isnull(name), f"unreadable {name}")
        for name in timestamp_cols
    )
    reason = coalesce("problem", *timestamp_errors, rejection_reason(kind, exchanges))
    validated_df = parsed_df.select(
        *lines_df.columns, *kind.columns, reason.alias("reason")
    )
    return validated_df.withColumn("payload", when(isnotnull("reason"), col("payload")))


def ordinary_line(payload: Column, kind: RecordKind) -> Column:
    """Return the line with numbers unquoted if it is a flat object whose known fields have valid types, else null."""

    def build_key_pattern(names: Iterable[str]) -> str:
        return f'(?:{"|".join(names) or "(?!)"})"'

    string_keys = build_key_pattern(
        field.name for field in kind.schema if field.dataType != DoubleType()
    )
    nullable_keys = build_key_pattern(
        field.name for field in kind.schema if field.nullable
    )
    field_patterns = [
        rf'(?!{string_keys})\w++": ?+{_SIMPLE_NUMBER_PATTERN}',
        rf"{string_keys}: ?+{_SIMPLE_STRING_PATTERN}",
        rf"{nullable_keys}: ?+null",
        rf'(?!{build_key_pattern(kind.columns)})\w*+": ?+(?:{_SIMPLE_STRING_PATTERN}|true|false|null)',
    ]
    line_pattern = (
        rf'\A\{{(?:"(?:{"|".join(field_patterns)})(?:, ?+(?=")|(?=\}})))*+\}}\z'
    )
    numeric_keys = build_key_pattern(
        field.name for field in kind.schema if field.dataType == DoubleType()
    )
    unquoted = regexp_replace(
        payload, rf'("{numeric_keys}: ?+)"({_JSON_NUMBER_RE.pattern})"(?=[,}}])', "$1$2"
    )
    return when(payload.rlike(line_pattern), payload).when(
        unquoted.rlike(line_pattern), unquoted
    )


def _make_line_decoder(kind: RecordKind) -> Callable[[str], dict]:
    """Build a function that decodes a line into its numeric and string fields, or returns an error in `problem`.

    `from_json` cannot handle arbitrary lines: it does not distinguish missing fields from nulls or numbers from
    strings, and it accepts trailing characters after the object.
    """
    field_specs = [
        (field.name, field.dataType == DoubleType(), get_default_value(field, kind))
        for field in kind.schema
    ]

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode(payload: str) -> dict:
        try:
            parsed = json.loads(
                payload, parse_int=float, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            parsed = None
        if not isinstance(parsed, dict):
            return {"problem": "not one JSON object"}
        record = {}
        for name, is_numeric, default in field_specs:
            value = parsed.get(name, default)
            if (
                is_numeric
                and isinstance(value, str)
                and _JSON_NUMBER_RE.fullmatch(value)
            ):
                value = float(value)
            is_valid = (
                isinstance(value, float)
                if is_numeric
                else isinstance(value, str) and not _SURROGATE_RE.search(value)
            )
            if value is not None and not is_valid:
                return {"problem": f"unreadable {name}"}
            record[name] = value
        return record

    return decode
