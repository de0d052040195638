"""CSV export of bars for external tools: UTF-8 with a header row, partitioned by exchange and interval."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapeyard.records import BARS
from tapeyard.session import create_small_df
from tapeyard.sources.files import Folder

# Quotes are escaped by doubling (RFC 4180), and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark omits partition columns from the data files, so partition by copies of them.
_PARTITION_COLUMNS = {"exchange_code": "exchange", "interval_code": "interval"}
_PARTITION_GLOB = "/".join(f"{name}=*" for name in _PARTITION_COLUMNS)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Quoted line breaks make a CSV file unsplittable, so each must stay small enough for one task.
_ROWS_PER_FILE = 2_000_000


def write_bars_csv(bars_df: DataFrame, destination: Folder) -> None:
    """Export `bars_df`, sorted by series and time within each file, overwriting any previous export.

    Nothing else under `destination` is modified. Stale partitions with no remaining bars keep only a header row.
    """
    export_df = bars_df.select(
        *BARS.columns,
        *(
            col(source_col).alias(name)
            for name, source_col in _PARTITION_COLUMNS.items()
        ),
    )
    if existing_partitions := [
        _parse_partition_values(path) for path in destination.paths(_PARTITION_GLOB)
    ]:
        partitions_df = create_small_df(
            bars_df.sparkSession,
            existing_partitions,
            export_df.select(*_PARTITION_COLUMNS).schema,
        )
        stale_df = partitions_df.join(
            export_df.select(*_PARTITION_COLUMNS).distinct(),
            list(_PARTITION_COLUMNS),
            "left_anti",
        )
        _write_csv(
            stale_df.select(*(lit(name).alias(name) for name in BARS.columns), "*"),
            destination,
            header=False,
        )
    sorted_df = export_df.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, *BARS.key
    )
    _write_csv(sorted_df, destination, header=True)


def read_bars_csv(source: Folder) -> DataFrame:
    """Read a CSV export with the bar schema. Malformed lines raise an error instead of producing null rows."""
    if not source.has(_PARTITION_GLOB):
        return create_small_df(source.spark, [], BARS.schema)
    reader = source.spark.read.schema(BARS.schema).options(
        **_CSV_OPTIONS, recursiveFileLookup=True
    )
    bars_df = reader.csv(
        (source / _PARTITION_GLOB).path, header=True, multiLine=True, mode="FAILFAST"
    )
    # The reader parses empty strings as null. Bars never contain nulls, so restore the empty strings.
    return bars_df.fillna("", BARS.series)


def _parse_partition_values(path: str) -> list[str]:
    values = [
        segment.partition("=")[2]
        for segment in path.split("/")[-len(_PARTITION_COLUMNS) :]
    ]
    return [
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    ]


def _write_csv(df: DataFrame, destination: Folder, header: bool) -> None:
    options = {
        "partitionOverwriteMode": "dynamic",
        "maxRecordsPerFile": _ROWS_PER_FILE,
        **_CSV_OPTIONS,
    }
    writer = (
        df.write.mode("overwrite").options(**options).partitionBy(*_PARTITION_COLUMNS)
    )
    writer.csv(destination.writable_path, header=header)
