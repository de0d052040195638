"""Tests for the batch sizes used by `map_batches` and `annotate`."""

from __future__ import annotations

import pytest

from tapeyard.llm.tasks import ARROW_BATCH_SETTING, annotate, map_batches
from tests.llm.support import documents
from tests.support import values


@pytest.mark.parametrize("own_setting, megabytes", [(None, 3), ("1m", 1)])
def test_batch_size_uses_default_unless_overridden_by_session(
    spark, own_setting, megabytes
):
    session = spark.newSession()
    if own_setting:
        session.conf.set(ARROW_BATCH_SETTING, own_setting)
    texts_df = session.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    sizes_df = map_batches(
        texts_df,
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
        "size long",
    )
    assert max(row.size for row in sizes_df.collect()) == pytest.approx(
        megabytes << 20, rel=0.05
    )


def test_batch_ends_after_reaching_byte_limit_without_splitting_texts(spark):
    docs = documents(
        spark, ["x" * size for size in (40, 40, 40, 500, 10)] + [None]
    ).coalesce(1)

    def measure_batch_size(texts):
        return {"portion": [sum(map(len, texts.to_pylist()))] * len(texts)}

    batch_sizes = values(
        annotate(docs, measure_batch_size, "portion long", batch_bytes=100),
        "doc_id",
        "portion",
    )
    assert [size for _, size in batch_sizes] == [120, 120, 120, 500, 10, 10]
