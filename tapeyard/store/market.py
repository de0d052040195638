"""Entry point for opening or creating a market data store."""

from __future__ import annotations

from collections.abc import Sequence
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.sources.files import Folder
from tapeyard.sources.table import GRAINS
from tapeyard.store.history import History
from tapeyard.store.lease import Lease, StoreBusy

_SETTINGS_FILE = "store.json"
_DEFAULT_SETTINGS = {"zone": "UTC", "buckets": 16, "period": "day"}
# How long to wait for an in-progress partition swap when opening a store.
_SWAP_SECONDS = 30


class MarketStore:
    """Bars, ticks and their overviews, stored as Parquet tables under one root folder.

    Opening a store for writing creates it with four empty tables if it is missing, and recovers any write that a
    killed application left incomplete. Bars and ticks each allow one writer at a time; a concurrent write raises
    `StoreBusy`. Any number of applications, such as parameter sweep workers, may open it `read_only`, but a
    read that overlaps with a write can fail or miss rows.

    `zone` is the time zone of stored timestamps. `period` is the partition grain for ticks and minute bars ("hour",
    "day", "month" or "year"), and `buckets` is the number of instrument bucket folders per period.
    All three are fixed at creation; omit them to use the stored settings. `exchanges` initializes the allowlist
    enforced on every save, import and recording. Extend it with `store.exchanges.allow`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str | None = None,
        buckets: int | None = None,
        period: str | None = None,
        *,
        exchanges: Sequence[str] | None = None,
        read_only: bool = False,
    ):
        self.root = Folder(spark, str(root), read_only)
        stored_settings = self.root.read_note(_SETTINGS_FILE)
        if stored_settings is None and read_only:
            raise FileNotFoundError(f"no store at {root}")
        settings = _resolve_settings(
            stored_settings, zone=zone, buckets=buckets, period=period
        )
        self.zone: str = settings["zone"]
        self.buckets: int = settings["buckets"]
        self.period: str = settings["period"]
        self.bars = History(
            self.root, BARS, self.zone, self.buckets, GRAINS[self.period]
        )
        self.ticks = History(
            self.root, TICKS, self.zone, self.buckets, GRAINS[self.period]
        )
        self.exchanges = self.bars.exchanges

        if stored_settings is None:
            self._create(settings, exchanges)
        elif exchanges is not None and self.exchanges.read() != sorted(set(exchanges)):
            raise ValueError(
                f"the store at this location has exchanges {self.exchanges.read()}, not {exchanges}"
            )
        for history in (self.bars, self.ticks):
            if any(table.unfinished_swaps() for table in history.tables):
                if read_only:
                    raise PermissionError(
                        f"a write to {root} is under way, or needs a writer to finish it"
                    )
                history.recover(_SWAP_SECONDS)

    def _create(self, settings: dict, exchanges: Sequence[str] | None) -> None:
        with self.bars.writing(), self.ticks.writing():
            if self.root.has(_SETTINGS_FILE):
                raise StoreBusy(f"another writer has just created {self.root.path}")
            if exchanges is not None:
                self.exchanges.allow(exchanges)
            for history in (self.bars, self.ticks):
                history.table.folder.create()
                history.overview_table.folder.create()
                if not history.table.has_files():
                    history.counts.declare_current()
            self.root.write_note(_SETTINGS_FILE, settings)

    @staticmethod
    def unlock(spark: SparkSession, root: str) -> list[str]:
        """Force-unlock a store or live table whose writer was killed. Return the revoked claims."""
        return [
            claim
            for lease in Lease.all_under(Folder(spark, str(root)))
            for claim in lease.revoke()
        ]

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Folder(spark, str(root)).has(_SETTINGS_FILE)

    def __getitem__(self, kind: RecordKind) -> History:
        return {BARS: self.bars, TICKS: self.ticks}[kind]

    def reopened(self, *, read_only: bool = False) -> MarketStore:
        """Return a new instance of this store, opened from its path alone."""
        return MarketStore(self.root.spark, self.root.path, read_only=read_only)

    def twin_at(self, root: str) -> MarketStore:
        """Open or create a store with the same time zone and partition layout, as required for a replica."""
        return MarketStore(self.root.spark, root, self.zone, self.buckets, self.period)

    def tables(self) -> dict[str, DataFrame]:
        """Return the current contents of the four tables, keyed by table name."""
        return {
            "bar_data": self.bars.read(),
            "tick_data": self.ticks.read(),
            "bar_overview": self.bars.overview_table.read(),
            "tick_overview": self.ticks.overview_table.read(),
        }


def _resolve_settings(stored_settings: dict | None, **options: object) -> dict:
    """Resolve and validate settings. `options` must match `stored_settings`, or override a new store's defaults."""
    requested = {name: value for name, value in options.items() if value is not None}
    settings = stored_settings or _DEFAULT_SETTINGS | requested
    for name, value in requested.items():
        if settings[name] != value:
            raise ValueError(
                f"the store at this location has {name} {settings[name]}, not {value}"
            )
    if settings["buckets"] < 1:
        raise ValueError("a store needs at least one bucket")
    if settings["period"] not in GRAINS:
        raise ValueError(f"a period is one of {', '.join(GRAINS)}")
    try:
        ZoneInfo(settings["zone"])
    except ZoneInfoNotFoundError as error:
        raise ValueError(f"unknown time zone {settings['zone']}") from error
    return settings
