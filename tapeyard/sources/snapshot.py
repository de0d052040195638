"""Reader for a database snapshot: a folder containing the stored tables, feeds, requests and trading calendar."""

from __future__ import annotations

import hashlib
import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapeyard.records import RecordKind
from tapeyard.session import BUCKET_BYTES
from tapeyard.sources.files import Folder

DEFAULT_ZONE = "Asia/Shanghai"

_SERIES_KEY_SCHEMA = "kind string, symbol string, exchange string, `interval` string"
LOAD_REQUESTS_SCHEMA = f"request_id bigint, sweep_id bigint, {_SERIES_KEY_SCHEMA}, start_dt timestamp_ntz, end_dt timestamp_ntz"
DELETE_REQUESTS_SCHEMA = f"request_id bigint, {_SERIES_KEY_SCHEMA}, after_seq bigint"
IMPORT_LINES_SCHEMA = "line_id bigint, file_name string, kind string, payload string"
EXCHANGES_SCHEMA = "exchange string, time_zone string"
TRADING_SESSIONS_SCHEMA = (
    "exchange string, trading_day date, open_dt timestamp_ntz, close_dt timestamp_ntz"
)

_MAX_EXCHANGES = 10_000
_MAX_BUCKETS = 1024


class Snapshot:
    """Reads the tables `<folder>/<name>.parquet` with their declared schemas.

    Wall-clock timestamps in these tables are local to `zone`.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.folder = Folder(spark, str(folder))
        self.zone = zone

    def data(self, kind: RecordKind) -> DataFrame:
        return self._read(f"{kind.name}_data", kind.schema)

    def overview(self, kind: RecordKind) -> DataFrame:
        return self._read(f"{kind.name}_overview", kind.overview_schema)

    def feed(self, kind: RecordKind) -> DataFrame:
        return self._read(f"{kind.name}_feed", kind.feed_schema)

    def load_requests(self, kind: RecordKind | None = None) -> DataFrame:
        return self._read("load_requests", LOAD_REQUESTS_SCHEMA, kind)

    def delete_requests(self, kind: RecordKind) -> DataFrame:
        return self._read("delete_requests", DELETE_REQUESTS_SCHEMA, kind)

    def import_lines(self, kind: RecordKind) -> DataFrame:
        return self._read("import_lines", IMPORT_LINES_SCHEMA, kind)

    def sessions(self) -> DataFrame:
        return self._read("trading_sessions", TRADING_SESSIONS_SCHEMA)

    def exchanges(self) -> DataFrame:
        return self._read("exchanges", EXCHANGES_SCHEMA)

    @cached_property
    def exchange_codes(self) -> list[str]:
        """The allowed exchange codes, collected to the driver so rows can be validated without a join."""
        rows = self.exchanges().select("exchange").take(_MAX_EXCHANGES + 1)
        if len(rows) > _MAX_EXCHANGES:
            raise ValueError(
                f"more than {_MAX_EXCHANGES} exchange codes in {self.folder.path}"
            )
        return sorted(row.exchange for row in rows)

    def buckets_for(self, *tables: str) -> int:
        """Return the number of instrument buckets to use for the combined size of `tables`."""
        return min(
            _MAX_BUCKETS,
            max(1, math.ceil(self._size(*tables) / BUCKET_BYTES.read(self.spark))),
        )

    def name_of(self, table: str) -> str:
        """Return an identifier for this version of `table` that is stable as long as its files are unchanged."""
        fingerprint = (self.folder / f"{table}.parquet").stamp()
        return f"{table}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:12]}"

    def _size(self, *tables: str) -> int:
        return sum((self.folder / f"{table}.parquet").total_size() for table in tables)

    def _read(
        self, table: str, schema: StructType | str, kind: RecordKind | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            (self.folder / f"{table}.parquet").path
        )
        return df.filter(col("kind") == kind.name) if kind else df
