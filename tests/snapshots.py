"""Small synthetic database snapshots covering the edge cases that the schemas allow."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tapeyard.records import BARS, KINDS, RecordKind
from tapeyard.sources import snapshot
from tests.support import ZONE, create_arrow_table, parse_time

_SCHEMAS = {
    **{f"{kind.name}_data": kind.schema for kind in KINDS},
    **{f"{kind.name}_feed": kind.feed_schema for kind in KINDS},
    **{f"{kind.name}_overview": kind.overview_schema for kind in KINDS},
    "import_lines": snapshot.IMPORT_LINES_SCHEMA,
    "load_requests": snapshot.LOAD_REQUESTS_SCHEMA,
    "delete_requests": snapshot.DELETE_REQUESTS_SCHEMA,
    "exchanges": snapshot.EXCHANGES_SCHEMA,
    "trading_sessions": snapshot.TRADING_SESSIONS_SCHEMA,
}

_HOT_INSTRUMENT = ("000001", "XB")
_FUTURES = [
    (symbol, "XC")
    for symbol in ["qb2412", "qb2501", "qb2505", "QB2412", "qb2412\n", "qb24120"]
]
_INSTRUMENTS = [
    *_FUTURES,
    *(
        (symbol, "XA")
        for symbol in [
            "000001",
            "1",
            " pad ",
            "A/B=%2F",
            "O'X",
            'a"b,c\\',
            "豆粕",
            "😀",
            "￮",
            "",
        ]
    ),
    *[("Q", "XF"), ("Q", "XG"), ("Q", "ZZ"), ("Q", "")],
]
_EDGE_CASE_NUMBERS = [0.0, -0.0, -1.0, 1e15, 1.797e308, math.nan, math.inf, -math.inf]
# Times in the store's time zone just before the epoch, New York's DST transitions, a session close and midnight.
_BASE_TIMESTAMPS = [
    "1969-12-31 23:57",
    "2024-03-10 02:27",
    "2024-11-03 13:27",
    "2024-11-03 14:27",
    "2024-11-07 11:27",
    "2024-11-11 23:57",
]
# (trading day, open, close). Includes adjacent sessions, multi-day sessions and bounds that are not minute-aligned.
_SESSIONS = [
    ("2024-03-11", "2024-03-10 02:29:30", "2024-03-10 02:40:30"),
    ("2024-11-04", "2024-11-03 13:20", "2024-11-03 13:30"),
    ("2024-11-04", "2024-11-03 13:30", "2024-11-03 14:29"),
    ("2024-11-05", "2024-11-05 09:00:10", "2024-11-05 09:00:50"),
    ("2024-11-07", "2024-11-05 21:00", "2024-11-07 11:30"),
    ("2024-11-12", "2024-11-11 23:00", "2024-11-12 00:01"),
]


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class SkewedTableGenerator:
    """Generates seeded random tables skewed towards one hot series, key, batch, request and sweep."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        zones = {
            "XA": ZONE,
            "XB": "Asia/Kathmandu",
            "XC": ZONE,
            "XF": "America/New_York",
            "XG": "UTC",
        }
        tables = {
            "exchanges": [
                {"exchange": code, "time_zone": zone} for code, zone in zones.items()
            ],
            "trading_sessions": [
                {
                    "exchange": code,
                    "trading_day": parse_time(day).date(),
                    "open_dt": parse_time(open_time),
                    "close_dt": parse_time(close_time),
                }
                for code, sessions in {
                    "XA": _SESSIONS[1:3],
                    "XB": _SESSIONS,
                    "XC": _SESSIONS[2:],
                }.items()
                for day, open_time, close_time in sessions
            ],
            "load_requests": self._load_requests(),
            "delete_requests": [
                self._request(n) | {"after_seq": self.random.randrange(-9, 900)}
                for n in range(16)
            ],
            "import_lines": [self._line(line_id) for line_id in range(400)],
        }
        for kind in KINDS:
            records = (self._record(kind) for _ in range(900))
            stored_rows = list(
                {tuple(row[name] for name in kind.key): row for row in records}.values()
            )
            tables[f"{kind.name}_data"] = stored_rows
            tables[f"{kind.name}_feed"] = self._feed(kind, stored_rows)
            tables[f"{kind.name}_overview"] = self._overview(kind, stored_rows)
        return tables

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _series(self) -> dict:
        symbol, exchange = (
            _HOT_INSTRUMENT if self._chance(1 / 3) else self.random.choice(_INSTRUMENTS)
        )
        interval = self.random.choices(
            ["1m", "1h", "d", "w", "5m", ""], [40, 15, 45, 3, 1, 1]
        )[0]
        return {"symbol": symbol, "exchange": exchange, "interval": interval}

    def _time(self, interval: str | None = None) -> datetime:
        if interval in ("d", "w") and self._chance(0.9):
            return parse_time("2024-11-12") - timedelta(days=self.random.randrange(16))
        minute = parse_time(self.random.choice(_BASE_TIMESTAMPS)) + timedelta(
            minutes=self.random.randrange(12)
        )
        is_aligned = self._chance(0.85 if interval else 0.25)
        return minute + timedelta(
            microseconds=(
                0 if is_aligned else self.random.choice([1, 30_000_000, 59_999_999])
            )
        )

    def _record(self, kind: RecordKind) -> dict:
        row = self._series()
        row["datetime"] = self._time(row["interval"] if kind is BARS else None)
        for name in kind.values:
            typical_value = self.random.randrange(8, 12) + (
                3 if name.startswith(("ask", "high", "limit_up")) else 0
            )
            row[name] = (
                self.random.choice([*_EDGE_CASE_NUMBERS, 30.0, 2.5])
                if self._chance(0.04)
                else float(typical_value)
            )
        row["name"] = self.random.choice(["", "plain", "two\nlines", "名"])
        row["localtime"] = row["datetime"] + timedelta(seconds=self.random.gauss(0, 3))
        null_columns = [
            name
            for name in kind.values
            if name not in kind.required and self._chance(0.2)
        ]
        return row | dict.fromkeys(null_columns)

    def _feed(self, kind: RecordKind, stored_rows: list[dict]) -> list[dict]:
        hot_key = {
            "symbol": "000001",
            "exchange": "XB",
            "interval": "1h",
            "datetime": parse_time("2024-11-07 11:30"),
        }
        rows = []
        for seq in range(-6, 900, 2):
            row = (
                dict(self.random.choice(stored_rows))
                if self._chance(0.25)
                else self._record(kind)
            )
            if self._chance(0.3):
                row = (
                    stored_rows[0]
                    | hot_key
                    | {"volume": self.random.choice([1.0, 2.0, math.nan])}
                )
            is_hot_series = (row["symbol"], row["exchange"]) == _HOT_INSTRUMENT and row[
                "interval"
            ] == "1h"
            row["datetime"] = row["datetime"].replace(tzinfo=ZoneInfo(ZONE))
            if not is_hot_series and self._chance(0.08):
                row[self.random.choice([*kind.key, *kind.required])] = None
            batch_id = (
                150
                if is_hot_series and self._chance(0.8)
                else 2 * self.random.randrange(150) + 1
            )
            envelope = {
                "seq": seq,
                "batch_id": batch_id,
                "is_stream": self._chance(0.5),
            }
            rows += [row | envelope] * self.random.choice([1, 1, 2])
        self.random.shuffle(rows)
        return rows

    def _overview(self, kind: RecordKind, stored_rows: list[dict]) -> list[dict]:
        timestamps_by_series: dict[tuple, list[datetime]] = {
            ("gone", "XA", "d")[: len(kind.series)]: [self._time()]
        }
        for row in stored_rows:
            timestamps_by_series.setdefault(
                tuple(row[name] for name in kind.series), []
            ).append(row["datetime"])
        return [
            dict(zip(kind.series, series))
            | {
                "count": len(timestamps) + self._chance(0.3),
                "start_dt": min(timestamps),
            }
            | {"end_dt": self._time() if self._chance(0.3) else max(timestamps)}
            for series, timestamps in timestamps_by_series.items()
            if self._chance(0.8)
        ]

    def _request(self, request_id: int) -> dict:
        kind = self.random.choices(["bar", "tick", "BAR", None], [20, 20, 1, 1])[0]
        request = {"request_id": request_id, "kind": kind} | self._series()
        if self._chance(0.1):
            request[self.random.choice(BARS.series)] = self.random.choice(
                [None, "xb ", "tick"]
            )
        return request

    def _load_requests(self) -> list[dict]:
        requests = []
        for request_id in range(200):
            start = self._time()
            end = start + self.random.choice(
                [timedelta(minutes=n) for n in (-1, 0, 1, 1, 2, 3, 60, 6000)]
            )
            if self._chance(0.04):
                start, end = self.random.choice(
                    [
                        (None, end),
                        (start, None),
                        (parse_time("1950-01-01"), parse_time("2000-01-01")),
                    ]
                )
            sweep_id = -7 if self._chance(1 / 3) else self.random.randrange(20)
            requests.append(
                self._request(request_id)
                | {"sweep_id": sweep_id, "start_dt": start, "end_dt": end}
            )
        hot_request = {
            "symbol": "000001",
            "exchange": "XB",
            "interval": "1m",
            "sweep_id": -7,
        }
        hot_request |= {
            "start_dt": parse_time("2024-11-12 00:05"),
            "end_dt": parse_time("9999-12-31"),
        }
        return requests + [
            hot_request | {"request_id": n, "kind": KINDS[n % 2].name}
            for n in range(200, 340)
        ]

    def _line(self, line_id: int) -> dict:
        kind = self.random.choice(KINDS)
        record = self._record(kind)
        fields = {}
        for name in kind.columns:
            value = record[name]
            if isinstance(value, datetime):
                utc_offsets = (
                    ["", "Z", "+08:00", "-03:30", "-00:30"]
                    if name == "datetime"
                    else [""] * 30 + ["Z"]
                )
                value = value.isoformat(self.random.choice("T ")) + self.random.choice(
                    utc_offsets
                )
            elif isinstance(value, float):
                value = value if math.isfinite(value) else 12345678901234567890
                value = repr(value) if self._chance(0.2) else value
            if self._chance(0.99 if name in kind.key else 0.8):
                fields[name] = value
        if self._chance(0.3):
            # Deliberately inject synthetic malformed values.
            bad_values = [
                None,
                True,
                7,
                "n/a",
                " 1",
                "1.",
                "+1",
                "01",
                "1d",
                "NaN",
                "1e3",
                "",
                [1],
                {"a": 1},
                math.nan,
            ]
            bad_values += [
                "2024-02-30 10:00:00",
                "2024-01-02 24:00:00",
                "2024-01-02T10:00:00.1234567",
                "2024-01-02",
            ]
            fields[
                self.random.choice([*kind.columns, *kind.key, "Volume", "extra"])
            ] = self.random.choice(bad_values)
        payload = json.dumps(fields, ensure_ascii=self._chance(0.5))
        if self._chance(0.12):
            bad_payloads = [
                None,
                "",
                "null",
                payload[:-1],
                f"{payload} x",
                f"{payload},1",
                f"{payload}]",
                f"[{payload}]",
            ]
            payload = self.random.choice(
                [*bad_payloads, payload * 2, payload.replace('"', "'"), f" {payload}\r"]
            )
        return {
            "line_id": line_id,
            "file_name": f"file-{line_id // 50}.json",
            "kind": kind.name,
            "payload": payload,
        }
