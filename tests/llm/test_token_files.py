"""Tests for token files: lossless round trips, compressed size relative to entropy, and corruption detection."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from tapeyard.llm import jobs
from tapeyard.llm.rans import FrequencyTable
from tapeyard.llm.token_files import read_token_files, write_token_files
from tapeyard.llm.tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    read_table_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import data_folder, values


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(spark, tokenizer_path(), end_id=2, by_word=True)


@settings(max_examples=40)
@given(st.lists(st.integers(0, 200_000), min_size=1, max_size=30), st.integers(1, 300))
@example([5], 1025)
def test_rans_round_trips_arbitrary_symbols(base_symbols, repeats):
    symbols = np.random.default_rng(0).permutation(
        np.array(base_symbols * repeats, np.uint32)
    )
    table = FrequencyTable.from_counts(np.bincount(symbols))
    assert (table.decode(*table.encode(symbols), len(symbols)) == symbols).all()


def test_encoded_size_is_within_three_percent_of_entropy_with_rare_symbols():
    symbols = (np.random.default_rng(0).zipf(1.3, 3_000_000) % 50_000).astype(np.uint32)
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    states, words = table.encode(symbols)
    assert (table.decode(states, words, len(symbols)) == symbols).all()
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


def test_edge_case_documents_round_trip_in_order_across_shards_and_blocks(
    spark, encoder, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, prose("long", 40_000), *map(prose, range(30))]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(texts),
        (2**63 - 1, "twice"),
        (2**63 - 1, "twice"),
    ]
    folder = tmp_path / "odd %20 name"
    docs = with_clashing_columns(documents(spark, rows[::-1])).repartition(3)
    write_token_files(docs, encoder, folder, block_tokens=300, shard_tokens=1000)
    assert len(list(folder.glob("*.rans"))) > 3

    expected = [reference_token_ids(text, 2) for _, text in rows]
    actual = values(
        read_token_files(spark, folder), "start", "doc_id", "n_tokens", "ids"
    )
    starts = accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in actual] == [
        (start, row[0], len(ids)) for start, row, ids in zip(starts, rows, expected)
    ]
    assert [np.frombuffer(row[3], "<u4").tolist() for row in actual] == expected
    assert values(
        read_token_files(spark, folder, doc_ids=(-5, 1)), "start", "doc_id"
    ) == [row[:2] for row in actual[2:4]]


@pytest.mark.parametrize(
    "position", [0, 30, -3, None], ids=["magic", "table", "block", "cut"]
)
def test_reading_corrupt_shard_raises(spark, encoder, tmp_path, position):
    write_token_files(documents(spark, [prose(0)]), encoder, tmp_path)
    (shard,) = tmp_path.glob("*.rans")
    # Simulate corruption by truncating the file or flipping a bit.
    content = bytearray(shard.read_bytes())
    if position is None:
        del content[-5:]
    else:
        content[position] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="DamagedTokenFile"):
        read_token_files(spark, tmp_path).collect()


def test_write_succeeds_after_task_retry(spark, encoder, tmp_path):
    class FlakyEncoder:
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            return encoder.encode(texts)

    write_token_files(documents(spark, ["one", "two"]), FlakyEncoder(), tmp_path)
    assert values(read_token_files(spark, tmp_path), "doc_id", "start") == [
        (0, 0),
        (1, 2),
    ]


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), encoder, tmp_path)
    assert read_token_files(spark, tmp_path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["text"]), encoder, tmp_path)


def test_sample_corpus_matches_reference_tokenization_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected, start = [], 0
    for row in sorted(
        read_table_rows(data_folder("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    ):
        ids = np.array(reference_token_ids(row["text"], 2), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(jobs.export_token_ids(spark, data_folder("sf0.001")), "*") == expected
