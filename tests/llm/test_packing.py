"""Tests that tokenization and packing emit each token exactly once and match the reference implementations."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeyard.llm import jobs, tokens
from tapeyard.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packing_patterns,
)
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
from tests.support import assert_same_rows, data_folder, values

FRAGMENTS = [*"aBΣ'st1.é \t\n\x0b\x1c\x85\xa0́ 😀", "'ll", "~", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(spark, tokenizer_path(), end_id=1, by_word=True)


def assert_contiguous(packed_df, capacity: int) -> list[int]:
    """Assert that sequences are consecutively numbered, gap-free and within capacity, and return their lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_under_cache_eviction(
    encoder, monkeypatch, texts
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, 1) for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_whole_text_encoding(spark):
    tokenizer_name = "byte_bpe_50k.json"
    text = "Two  words\n"
    ids, _ = TextEncoder.load(spark, tokenizer_path(tokenizer_name), 7).encode(
        pa.array([text])
    )
    assert ids.tolist() == reference_token_ids(text, 7, tokenizer_name)
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder.load(spark, tokenizer_path(tokenizer_name), 7, by_word=True)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        if bins and min(bins) + length <= 20:
            bins[bins.index(min(bins))] += length
        else:
            bins.append(length)
    patterns = plan_packing_patterns(Counter(lengths), 20)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.count)
    ) == sorted(bins)
    assert Counter(
        length for pattern in patterns for length in pattern.lengths * pattern.count
    ) == Counter(lengths)


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, prose(0, 5000)]),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(with_clashing_columns(documents(spark, rows)), encoder, 16),
        16,
    )
    assert_contiguous(packed_df, 16)
    actual = []
    for sequence in assemble_sequences(packed_df, 16, pad_id=9).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == (
            [] if sequence.n_tokens in (1, 2, 4, 8) else [9] * (16 - sequence.n_tokens)
        )
        for chunk in sequence.pieces:
            actual += [
                (chunk.doc_id, chunk.start + n, ids[chunk.offset + n])
                for n in range(chunk.length)
            ]
    assert Counter(actual) == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(reference_token_ids(text, 1))
    )


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0L AS start", "IF(id % 3 = 0, id % 61 + 1, 5) AS length"
    )
    packed_df = pack_chunks(
        with_clashing_columns(
            chunks_df.selectExpr("*", "'old' AS offset", "7 AS rank")
        ),
        64,
    )
    lengths = assert_contiguous(packed_df, 64)
    assert sum(lengths) > 0.97 * 64 * len(lengths) and values(
        packed_df.select("rank").distinct(), "rank"
    ) == [(7,)]
    assert_same_rows(
        pack_chunks(chunks_df.repartition(7), 64), pack_chunks(chunks_df, 64)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark, encoder):
    assert pack_chunks(tokenize_and_chunk(documents(spark, []), encoder)).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)


def test_sample_corpus_packs_with_under_one_percent_padding(spark):
    packed_df = jobs.pack_documents(spark, data_folder("sf0.01"))
    lengths = assert_contiguous(packed_df, 2048)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
    chunks_by_doc = defaultdict(list)
    for doc_id, *chunk in values(
        packed_df, "doc_id", "start", "ids_crc32", "doc_tokens"
    ):
        chunks_by_doc[doc_id].append(chunk)
    for row in read_table_rows(data_folder("sf0.01"), "documents"):
        ids = np.array(reference_token_ids(row["text"], 1), "<u4")
        assert chunks_by_doc[row["doc_id"]] == [
            [n, zlib.crc32(ids[n : n + 2048]), len(ids)]
            for n in range(0, len(ids), 2048)
        ]
