"""Tests that the Python examples in the README run as written."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pyarrow.parquet as pq

from tapeyard import BARS, TICKS
from tests.support import create_arrow_table, record, sent


def test_readme_examples_run(spark, tmp_path):
    for name in ("downloads", "inbox"):
        (tmp_path / name).mkdir()
    (tmp_path / "downloads" / "bars.json").write_text(
        json.dumps(record(BARS, "09:30"), default=str)
    )
    pq.write_table(
        create_arrow_table([sent(TICKS, 1, "09:30")], TICKS.feed_schema),
        tmp_path / "inbox" / "feed.parquet",
    )

    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        patched_example = example.replace('"/data/', f'"{tmp_path}/').replace(
            "build_session()", "spark"
        )
        exec(patched_example, namespace)
    assert (namespace["store"].bars.count(), namespace["store"].ticks.count()) == (1, 1)
