"""Helpers for reading feeds as streams and processing them with `foreachBatch`.

No job in this package sets a watermark, because market data corrections arrive days late and must still be applied.
A micro-batch can be redelivered after a failure, so every job is designed to be safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapeyard.sources.files import Folder, WorkFolder


def read_inbox(
    inbox: Folder, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files under `inbox` recursively as a stream."""
    # By default, Spark silently skips files more than a week older than the latest file.
    reader = inbox.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(inbox.path)


def foreach_batch_writer(
    stream: DataFrame,
    checkpoint: Folder,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `batch_fn(df, batch_id)` per micro-batch. The caller sets a trigger and starts it."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(batch_fn)


def play_back(
    follow: Callable[..., DataStreamWriter],
    inboxes: Folder,
    *feeds: DataFrame,
    runs: tuple[int, ...] = (2, 1),
) -> None:
    """Replay recorded `feeds` through the streaming job built by `follow(*streams)`.

    The feeds are hash-partitioned into chunks, so rows arrive out of both time and `seq` order. Each entry in
    `runs` writes that many chunks under `inboxes` and runs the job from its checkpoint until it has caught up.
    The chunks are kept after a failure because the checkpoint still references them.
    """
    chunk_id = pmod(xxhash64("seq"), lit(sum(runs)))
    input_dirs = []
    for run_index, num_chunks in enumerate(runs):
        in_run = col("portion").between(
            sum(runs[:run_index]), sum(runs[: run_index + 1]) - 1
        )
        streams = []
        for feed_index, feed in enumerate(feeds):
            inbox = inboxes / f"feed_{feed_index}"
            input_dir = WorkFolder(inbox, "delivery")
            feed.withColumn("portion", chunk_id).filter(in_run).write.parquet(
                input_dir.path, "append", "portion"
            )
            streams.append(
                read_inbox(
                    inbox,
                    feed.schema,
                    math.ceil(input_dir.count("*/*.parquet") / num_chunks),
                )
            )
            input_dirs.append(input_dir)
        follow(*streams).trigger(availableNow=True).start().awaitTermination()
    for input_dir in input_dirs:
        input_dir.discard()
