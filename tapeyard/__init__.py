"""A keyed Parquet store and Spark jobs for market bars and order-book ticks."""

from tapeyard.operators.validation import InvalidRecords
from tapeyard.records import BARS, TICKS, RecordKind
from tapeyard.session import build_session
from tapeyard.store.lease import StoreBusy
from tapeyard.store.market import MarketStore

__all__ = [
    "BARS",
    "TICKS",
    "InvalidRecords",
    "MarketStore",
    "RecordKind",
    "StoreBusy",
    "build_session",
]
__version__ = "0.2.0"
