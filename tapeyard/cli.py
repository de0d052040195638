"""Keep market bars and ticks in a Parquet store, and run jobs over a database snapshot."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tapeyard.plans import discover_jobs
from tapeyard.records import BARS, KINDS, TICKS
from tapeyard.session import build_session
from tapeyard.sources.csv_files import write_bars_csv
from tapeyard.sources.files import Folder
from tapeyard.sources.json_lines import read_lines
from tapeyard.sources.table import GRAINS
from tapeyard.store.history import History
from tapeyard.store.ingest import import_lines, resubmit
from tapeyard.store.market import MarketStore
from tapeyard.store.replica import Replica
from tapeyard.store.upkeep import compact, downsample_old_ticks
from tapeyard.streaming.batches import read_inbox
from tapeyard.streaming.recorder import Recorder

_RECORD_KINDS = {"bars": BARS, "ticks": TICKS}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A table that it gives is shown, or written as Parquet with `--output`."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        result = options.action(options)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"tapeyard: {error}\n")
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_store(options: argparse.Namespace, read_only: bool = False) -> MarketStore:
    if not MarketStore.exists(_get_spark(), options.store):
        raise FileNotFoundError(f"no store at {options.store}; make one with 'create'")
    return MarketStore(_get_spark(), options.store, read_only=read_only)


def _open_history(options: argparse.Namespace, read_only: bool = False) -> History:
    return _open_store(options, read_only)[_RECORD_KINDS[options.kind]]


def _create(options: argparse.Namespace) -> None:
    """Create an empty store."""
    MarketStore(
        _get_spark(),
        options.store,
        options.zone,
        options.buckets,
        options.period,
        exchanges=options.exchanges,
    )


def _allow(options: argparse.Namespace) -> None:
    """Admit further exchanges, and save the refused rows that are valid with them."""
    store = _open_store(options)
    store.exchanges.allow(options.codes)
    for kind in KINDS:
        resubmit(store[kind])


def _unlock(options: argparse.Namespace) -> str:
    """Revoke the leases of writers that were killed. Make sure first that they are gone."""
    return f"revoked {', '.join(MarketStore.unlock(_get_spark(), options.store)) or 'nothing'}"


def _sync(options: argparse.Namespace) -> str:
    """Create or update a copy of the store for readers."""
    primary = _open_store(options, read_only=True)
    copy = primary.twin_at(options.destination)
    return f"copied {sum(Replica(primary[kind], copy[kind]).update() for kind in KINDS)} partitions"


def _save(options: argparse.Namespace) -> None:
    """Upsert a Parquet table of records. One invalid row refuses it whole."""
    _open_history(options).save(
        _get_spark().read.parquet(options.source),
        options.stream,
        exchanges=options.exchanges,
    )


def _import(options: argparse.Namespace) -> None:
    """Upsert JSON lines files. Invalid lines go to the quarantine."""
    import_lines(
        _open_history(options),
        read_lines(_get_spark(), options.source),
        options.exchanges,
    )


def _record(options: argparse.Namespace) -> None:
    """Record the feed files that land in a folder, going on from the last run."""
    history = _open_history(options)
    feed = read_inbox(Folder(_get_spark(), options.source), history.kind.feed_schema)
    trigger = (
        {"processingTime": f"{options.every} seconds"}
        if options.every
        else {"availableNow": True}
    )
    Recorder(history, options.exchanges, options.name).follow(feed).trigger(
        **trigger
    ).start().awaitTermination()


def _load(options: argparse.Namespace) -> DataFrame:
    """Load one series over a closed time range, oldest first."""
    return _open_history(options, read_only=True).load(
        options.series, options.start, options.end
    )


def _delete(options: argparse.Namespace) -> str:
    """Delete one whole series."""
    return f"deleted {_open_history(options).delete(options.series)} {options.kind}"


def _overview(options: argparse.Namespace) -> DataFrame:
    """List the stored series."""
    history = _open_history(options, read_only=not options.rebuild)
    if options.rebuild:
        history.rebuild_overview()
    return history.overview()


def _compact(options: argparse.Namespace) -> str:
    """Merge small files."""
    return f"compacted {compact(_open_history(options))} partitions"


def _archive(options: argparse.Namespace) -> str:
    """Thin old ticks to one per minute, moving the others to the archive."""
    cutoff = downsample_old_ticks(_open_history(options), options.keep_days)
    return f"thinned the ticks before {cutoff}" if cutoff else "the store has no ticks"


def _export(options: argparse.Namespace) -> None:
    """Export all bars as CSV."""
    write_bars_csv(
        _open_history(options, read_only=True).read(),
        Folder(_get_spark(), options.destination),
    )


def _jobs(_options: argparse.Namespace) -> str:
    """List the jobs that run over a snapshot."""
    return "\n".join(
        f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(discover_jobs().items())
    )


def _run(options: argparse.Namespace) -> DataFrame:
    """Run a job over a snapshot."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise ValueError(f"no job named {options.job}; see 'jobs'")
    if options.root and "root" not in inspect.signature(job).parameters:
        raise ValueError(f"{options.job} writes nothing, so it takes no --root")
    return job(
        _get_spark(),
        options.snapshot,
        **({"root": options.root} if options.root else {}),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapeyard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    known = {
        "store": {"help": "the store's folder"},
        "kind": {"choices": _RECORD_KINDS},
        "series": {"nargs": "+", "help": "symbol, exchange and, for bars, interval"},
        "source": {"help": "file or folder to read"},
        "destination": {"help": "folder to write"},
        "codes": {"nargs": "+", "help": "exchange codes"},
        "job": {"help": "a name that 'jobs' lists"},
        "snapshot": {"help": "folder with the input tables"},
        "--zone": {"help": "the clock in which times are kept (default: UTC)"},
        "--buckets": {"type": int, "help": "folders per period (default: 16)"},
        "--period": {
            "choices": GRAINS,
            "help": "by which ticks and minute bars are partitioned (default: day)",
        },
        "--exchanges": {
            "nargs": "+",
            "metavar": "CODE",
            "help": "the allowed exchange codes (default: the store's)",
        },
        "--stream": {
            "action": "store_true",
            "help": "the rows are newer than all stored ones: do not recount",
        },
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep running instead of stopping when caught up",
        },
        "--name": {
            "default": "live",
            "help": "tells this feed's checkpoint from those of other feeds",
        },
        "--start": {
            "required": True,
            "help": "ISO time; without an offset, the store's wall clock",
        },
        "--end": {"required": True, "help": "likewise, included"},
        "--rebuild": {
            "action": "store_true",
            "help": "first recompute the overview from the data",
        },
        "--keep-days": {
            "type": int,
            "default": 7,
            "help": "days before the newest date that stay whole",
        },
        "--root": {
            "help": "where the job keeps what it writes (default: scratch space)"
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
    }

    def command(action: Callable, *arguments: str, **fixed: str) -> None:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, **fixed)
        for argument in arguments:
            subparser.add_argument(argument, **known[argument])

    command(_create, "store", "--zone", "--buckets", "--period", "--exchanges")
    command(_allow, "store", "codes")
    command(_unlock, "store")
    command(_sync, "store", "destination")
    command(_save, "store", "kind", "source", "--stream", "--exchanges")
    command(_import, "store", "kind", "source", "--exchanges")
    command(_record, "store", "kind", "source", "--every", "--name", "--exchanges")
    command(_load, "store", "kind", "series", "--start", "--end", "--output")
    command(_delete, "store", "kind", "series")
    command(_overview, "store", "kind", "--rebuild", "--output")
    command(_compact, "store", "kind")
    command(_archive, "store", "--keep-days", kind="ticks")
    command(_export, "store", "destination", kind="bars")
    command(_jobs)
    command(_run, "job", "snapshot", "--root", "--output")
    return parser
