"""Property-based test comparing the store to an in-memory model after random saves and deletes, then compaction."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tapeyard import BARS, MarketStore
from tapeyard.session import REWRITE_BYTES
from tapeyard.store.upkeep import compact
from tests.support import ZONE, parse_time, create_df, sent, values

SERIES = st.sampled_from(
    [("a", "XA", "1m"), ("A", "XA", "1m"), ("a", "XB", "1m"), ("a", "XA", "d")]
)
TIMES = st.sampled_from(
    ["2023-12-31 23:59:59.999999", "2024-01-01", "2024-01-01 00:01", "2024-03-10 02:30"]
)
SAVES = st.lists(
    st.tuples(SERIES, TIMES, st.floats(allow_nan=False)), min_size=2, max_size=8
)


@settings(max_examples=4)
@given(
    orders=st.lists(st.tuples(SAVES, st.none() | SERIES), min_size=3, max_size=3),
    may_append=st.booleans(),
)
def test_store_matches_in_memory_model(
    spark, configure, tmp_path_factory, orders, may_append
):
    configure({REWRITE_BYTES.name: 0 if may_append else REWRITE_BYTES.default})
    history = MarketStore(spark, tmp_path_factory.mktemp("store"), ZONE, buckets=2).bars
    model = {}
    for batch, series_to_delete in orders:
        rows = []
        for series, ts, close in batch:
            rows.append(
                sent(
                    BARS,
                    len(rows),
                    ts,
                    close_price=close,
                    **dict(zip(BARS.series, series)),
                )
            )
            model.setdefault(series, {})[parse_time(ts)] = close
        history.save(create_df(spark, rows, BARS.feed_schema))
        if series_to_delete:
            assert history.delete(series_to_delete) == len(
                model.pop(series_to_delete, {})
            )
    compact(history)

    expected_rows = [
        (*series, ts, close)
        for series, bars in model.items()
        for ts, close in bars.items()
    ]
    assert values(history.read(), *BARS.key, "close_price") == sorted(expected_rows)
    expected_overview = [
        (*series, len(bars), min(bars), max(bars)) for series, bars in model.items()
    ]
    assert values(history.overview_table.read(), *BARS.overview_schema.names) == sorted(
        expected_overview
    )
