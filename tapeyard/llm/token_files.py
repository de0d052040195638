"""Compressed binary storage for a tokenized corpus, with blocks that can be decoded in parallel.

A directory contains `shard-*.rans` files and the Parquet table `checkpoints`. That table is written last and indexes
each block by file, byte range, starting token offset in the corpus and `doc_id` range.

A shard is a magic number followed by a sequence of frames. Each frame stores its payload size and CRC-32, then the
payload. The first frame holds the zlib-compressed frequency table, computed over all tokens in the shard and shared
by its blocks. Each subsequent frame holds a block of whole documents:

    documents, lanes, words, CRC-32 of the IDs   4 x uint32
    doc_id, null flag, token count               int64, uint8 and uint32 arrays, one entry per document
    coder states, encoded words                  uint64 per lane, uint32 per word

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tapeyard.llm.arrays import to_binary_array, counts_to_offsets
from tapeyard.llm.rans import FrequencyTable
from tapeyard.llm.tasks import (
    ColumnBatch,
    create_file,
    map_batches,
    open_file,
    split_by_size,
    map_text_batches,
)
from tapeyard.llm.tokens import TOKEN_BATCH_BYTES, TextEncoder
from tapeyard.session import get_shuffle_partitions
from tapeyard.sources.files import Folder, staged

_MAGIC = b"TYRANS\x00\x01"
_FRAME_HEADER = struct.Struct("<QI")
_BLOCK_HEADER = struct.Struct("<4I")
_CHECKPOINT_SCHEMA = "file string, offset long, size long, start long, n_tokens long, first_doc_id long, last_doc_id long"
# Blocks in the same byte range of this size go to one task, so it reads their frequency table only once.
_READ_GROUP_SIZE = 4 << 20


class DamagedTokenFile(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


class _Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    block_tokens: int = 1 << 20,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize `docs` and write the token IDs in ascending `doc_id` order to the new or empty directory `path`.

    Blocks end at a document boundary after about `block_tokens` tokens, and shards end at a block boundary once they
    reach `shard_tokens`. Each task buffers one shard's token IDs in memory. All rows are written, including
    duplicates. Rows with a null ID sort first, and ties on ID are broken by a hash of the text.
    """
    folder = Folder(docs.sparkSession, str(path)).create()
    if folder.has("*"):
        raise FileExistsError(f"{path} is not empty")
    keyed_df = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_partition = partial(
        _write_partition, encoder, folder.location, block_tokens, shard_tokens
    )
    with staged(
        map_text_batches(
            sorted_df,
            write_partition,
            f"part int, {_CHECKPOINT_SCHEMA}",
            ["doc_id"],
            TOKEN_BATCH_BYTES,
        )
    ) as blocks_df:
        # One row per write task, so the unpartitioned window below stays small.
        totals_df = blocks_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
        offsets_df = totals_df.select(
            "part",
            (F.sum("total").over(Window.orderBy("part")) - col("total")).alias(
                "before"
            ),
        )
        checkpoints_df = blocks_df.join(offsets_df, "part").withColumn(
            "start", expr("start + before")
        )
        (folder / "checkpoints").hold(checkpoints_df.drop("part", "before"))


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (corpus token offset), `n_tokens` and `ids` (little-endian 32-bit integers).

    If `doc_ids` is given, only blocks overlapping that inclusive range are decoded. Corrupt data fails the job.
    """
    folder = Folder(spark, str(path))
    blocks_df = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(
        (folder / "checkpoints").path
    )
    if doc_ids:
        within_upper_bound = col("first_doc_id").isNull() | (
            col("first_doc_id") <= doc_ids[1]
        )
        blocks_df = blocks_df.filter(
            within_upper_bound & (col("last_doc_id") >= doc_ids[0])
        )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(spark), "file", expr(f"offset DIV {_READ_GROUP_SIZE}")
    )
    read_blocks = partial(_read_blocks, folder.location)
    docs = map_batches(
        repartitioned_df.sortWithinPartitions("start"),
        read_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
    return docs.filter(col("doc_id").between(*doc_ids)) if doc_ids else docs


def _write_partition(
    encoder: TextEncoder,
    folder: str,
    block_tokens: int,
    shard_tokens: int,
    portions: Iterator[tuple],
) -> Iterator[ColumnBatch]:
    def iter_blocks() -> Iterator[_Block]:
        for texts, passthrough in portions:
            token_ids, doc_offsets = encoder.encode(texts)
            # Use the smallest dtype, since the whole shard is buffered until its frequency table is built.
            token_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
            lengths = np.diff(doc_offsets)
            for start, end in split_by_size(lengths, block_tokens):
                yield _Block(
                    passthrough["doc_id"][start:end],
                    lengths[start:end],
                    token_ids[doc_offsets[start] : doc_offsets[end]],
                )

    partition_id = TaskContext.get().partitionId()
    shard_start = 0
    for shard_index, shard in enumerate(
        _group_into_shards(iter_blocks(), shard_tokens)
    ):
        file_name = f"shard-{partition_id:06d}-{shard_index:04d}.rans"
        with create_file(folder, file_name) as stream:
            byte_offsets = _write_shard(stream, shard)
        token_offsets = shard_start + counts_to_offsets(
            [len(block.ids) for block in shard]
        )
        shard_start = token_offsets[-1]
        yield {
            "part": [partition_id] * len(shard),
            "file": [file_name] * len(shard),
            "offset": byte_offsets[:-1],
            "size": np.diff(byte_offsets),
            "start": token_offsets[:-1],
            "n_tokens": np.diff(token_offsets),
            "first_doc_id": [block.doc_ids[0].as_py() for block in shard],
            "last_doc_id": [block.doc_ids[-1].as_py() for block in shard],
        }


def _group_into_shards(
    blocks: Iterable[_Block], shard_tokens: int
) -> Iterator[list[_Block]]:
    shard, n_tokens = [], 0
    for block in blocks:
        shard.append(block)
        n_tokens += len(block.ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_shard(stream: BinaryIO, blocks: list[_Block]) -> list[int]:
    """Write a shard and return each block's starting byte offset, followed by the end offset of the last block."""
    n_symbols = 1 + max(int(block.ids.max()) for block in blocks)
    table = FrequencyTable.from_counts(
        sum(np.bincount(block.ids, minlength=n_symbols) for block in blocks)
    )
    stream.write(_MAGIC)
    offsets = [
        _write_frame(stream, zlib.compress(table.frequencies.astype("<u4").tobytes()))
    ]
    for block in blocks:
        states, words = table.encode(block.ids)
        arrays = [
            block.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            block.doc_ids.is_null().to_numpy(zero_copy_only=False),
            block.lengths.astype("<u4"),
            states.astype("<u8"),
            words.astype("<u4"),
        ]
        header = _BLOCK_HEADER.pack(
            len(block.lengths),
            len(states),
            len(words),
            zlib.crc32(block.ids.astype("<u4")),
        )
        offsets.append(
            _write_frame(
                stream, b"".join([header, *(array.tobytes() for array in arrays)])
            )
        )
    return offsets


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    checkpoints = (checkpoint for batch in batches for checkpoint in batch.to_pylist())
    for file_name, file_checkpoints in groupby(checkpoints, itemgetter("file")):
        try:
            with open_file(f"{folder}/{file_name}") as stream:
                if stream.read(len(_MAGIC)) != _MAGIC:
                    raise ValueError("not a token shard")
                table = FrequencyTable(
                    np.frombuffer(zlib.decompress(_read_frame(stream)), "<u4")
                )
                for checkpoint in file_checkpoints:
                    stream.seek(checkpoint["offset"])
                    doc_ids, lengths, token_ids = _decode_block(
                        _read_frame(stream), table
                    )
                    doc_offsets = counts_to_offsets(lengths)
                    starts = checkpoint["start"] + doc_offsets[:-1]
                    yield {
                        "doc_id": doc_ids,
                        "start": starts,
                        "n_tokens": lengths,
                        "ids": to_binary_array(token_ids, doc_offsets),
                    }
        except (ValueError, struct.error) as exc:
            raise DamagedTokenFile(f"{folder}/{file_name}: {exc}") from exc


def _decode_block(payload: bytes, table: FrequencyTable) -> _Block:
    n_docs, n_lanes, n_words, checksum = _BLOCK_HEADER.unpack_from(payload)
    arrays, offset = [], _BLOCK_HEADER.size
    for dtype, count in (
        ("<i8", n_docs),
        (bool, n_docs),
        ("<u4", n_docs),
        ("<u8", n_lanes),
        ("<u4", n_words),
    ):
        arrays.append(np.frombuffer(payload, dtype, count, offset).copy())
        offset += arrays[-1].nbytes
    doc_ids, is_null, lengths, states, encoded_words = arrays
    token_ids = table.decode(states, encoded_words, int(lengths.sum()))
    if zlib.crc32(token_ids) != checksum:
        raise ValueError("the decoded ids fail their checksum")
    return _Block(pa.array(doc_ids, mask=is_null), lengths.astype(np.int64), token_ids)


def _write_frame(stream: BinaryIO, payload: bytes) -> int:
    stream.write(_FRAME_HEADER.pack(len(payload), zlib.crc32(payload)))
    stream.write(payload)
    return stream.tell()


def _read_frame(stream: BinaryIO) -> bytes:
    size, checksum = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
    payload = stream.read(min(size, stream.raw.size()))
    if len(payload) != size or zlib.crc32(payload) != checksum:
        raise ValueError("a frame is cut short or fails its checksum")
    return payload
