"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al. 2021).

Packing is planned on a histogram of chunk lengths, whose size depends only on the sequence length. Each chunk
is then assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    concat,
    expr,
    lit,
    pmod,
    repeat,
    row_number,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tapeyard.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    rows_of,
)
from tapeyard.llm.tasks import ColumnBatch, annotate
from tapeyard.llm.tokens import TOKEN_BATCH_BYTES, TextEncoder
from tapeyard.session import create_small_df
from tapeyard.sources.files import materialize

_CHUNKS_PER_GROUP = 10_000
_MIN_GROUPS_PER_LENGTH = 1024
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, repeats long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences: chunks of the given `lengths`, totalling `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    count: int


def tokenize_and_chunk(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row and split it into chunks of `capacity` tokens, with any remainder in a final chunk.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (token ids as little-endian 32-bit integers). An
    empty text yields one chunk containing only the EOS id. Duplicate rows and rows with a null id are chunked like
    any other.
    """

    def chunk_batch(texts: pa.Array) -> ColumnBatch:
        ids, offsets = encoder.encode(texts)
        doc_tokens = np.diff(offsets)
        chunk_counts = -(-doc_tokens // capacity)
        row_idx = rows_of(counts_to_offsets(chunk_counts))
        start = concat_ranges(0, chunk_counts) * capacity
        length = np.minimum(doc_tokens[row_idx] - start, capacity)
        id_bytes = to_binary_array(ids, counts_to_offsets(length))
        return {
            "row": row_idx,
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row_idx],
            "ids": id_bytes,
        }

    return annotate(
        docs,
        chunk_batch,
        "start long, length long, doc_tokens long, ids binary",
        batch_bytes=TOKEN_BATCH_BYTES,
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk, replacing any existing columns with those names.

    Chunks must have a `doc_id`, a `start` and a `length` from 1 to `capacity`. Sequences are numbered from 0 and
    filled contiguously. Chunks of the same length are ordered by a hash of the whole row, so only identical rows
    can swap positions between runs.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Safe to broadcast: at most 3 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots = broadcast(
        create_small_df(
            chunks.sparkSession,
            _slots(plan_packing_patterns(histogram, capacity)),
            _SLOT_SCHEMA,
        )
    )
    n_groups = max(
        _MIN_GROUPS_PER_LENGTH, max(histogram.values(), default=0) // _CHUNKS_PER_GROUP
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(chunks, n_groups)
        .join(slots, join_condition)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity`, the unpadded `n_tokens` and its `pieces`.

    Sequences whose length is a power of two are left unpadded so they can be batched with others of that length.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
        ),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            expr("aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"), padding
        ).alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest sequences. Start new ones only when none has room."""
    heap: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            heapq.heappush(heap, PackingPattern(sum(lengths), lengths, count))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and heap and heap[0].used + length <= capacity:
            pattern = heapq.heappop(heap)
            n_assigned = min(pattern.count, n_remaining)
            push_pattern(pattern.lengths, pattern.count - n_assigned)
            push_pattern((*pattern.lengths, length), n_assigned)
            n_remaining -= n_assigned
        n_full_sequences, remainder = divmod(n_remaining, capacity // length)
        push_pattern((length,) * (capacity // length), n_full_sequences)
        push_pattern((length,) * remainder, 1)
    return sorted(heap, reverse=True)


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks that fills each run of equal lengths across a pattern's sequences."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += pattern.count


def _rank_within_length(chunks: DataFrame, n_groups: int) -> DataFrame:
    """Rank the chunks of each length from 0. Every length is salted into `n_groups` partitions to avoid skew."""
    salted = chunks.select("length", struct("*").alias("piece")).withColumn(
        "order", xxhash64("piece")
    )
    salted = salted.withColumn("part", pmod("order", lit(n_groups)))
    cumulative_window = Window.partitionBy("length").orderBy("part")
    rank_offsets = (
        salted.groupBy("length", "part")
        .count()
        .select(
            "length",
            "part",
            (F.sum("count").over(cumulative_window) - col("count")).alias("before"),
        )
    )
    numbered = salted.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "part").orderBy("order")),
    )
    return numbered.join(rank_offsets, ["length", "part"]).selectExpr(
        "piece", "length", "before + number - 1 AS rank"
    )
