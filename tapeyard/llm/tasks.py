"""Helpers for running vectorized code on size-bounded batches and accessing shared storage from Spark tasks."""

from __future__ import annotations

import ctypes
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeyard.llm.corpus import sanitize_text
from tapeyard.sources.files import WorkFolder, get_shared_folder

ColumnBatch = dict[str, pa.Array | np.ndarray | list]

BATCH_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_COLUMN = "_whole_text"
_contexts_with_package: WeakSet = WeakSet()


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `kernel` to each partition's Arrow batches and cast the named columns it yields to `schema`.

    Spark's default batches hold up to 64 MB, with several copies in both the JVM and Python. `ARROW_BATCH_SETTING` is
    lowered unless the session already sets it. It cannot be restored afterwards because evaluation is lazy.
    """
    _ship_package(spark := df.sparkSession)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, 3 * BATCH_BYTES)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    docs: DataFrame,
    kernel: Callable[[Iterator[tuple[pa.Array, ColumnBatch]]], Iterable[ColumnBatch]],
    schema: StructType | str,
    passthrough_cols: Sequence[Column | str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to each partition in (texts, passthrough columns) batches with about `batch_bytes` of whole texts."""

    def iter_text_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, ColumnBatch]]:
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch[_TEXT_COLUMN]).to_numpy(), batch_bytes
            ):
                columns = {name: batch[name][start:end] for name in batch.column_names}
                yield columns.pop(_TEXT_COLUMN), columns

    input_df = docs.select(*passthrough_cols, sanitize_text().alias(_TEXT_COLUMN))
    return map_batches(
        input_df, lambda batches: kernel(iter_text_batches(batches)), schema
    )


def annotate(
    docs: DataFrame,
    kernel: Callable[[pa.Array], ColumnBatch],
    schema: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each document's `passthrough_cols` plus the `schema` columns that `kernel` computes from its text.

    A kernel that does not emit exactly one row per text must return a `row` column with each row's source text index.
    """

    def annotate_batches(
        text_batches: Iterator[tuple[pa.Array, ColumnBatch]],
    ) -> Iterator[ColumnBatch]:
        for texts, passthrough in text_batches:
            result = kernel(texts)
            if "row" in result:
                passthrough = {
                    name: column.take(result["row"])
                    for name, column in passthrough.items()
                }
            yield passthrough | result

    output_schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )
    return map_text_batches(
        docs, annotate_batches, output_schema, passthrough_cols, batch_bytes
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into contiguous (start, end) ranges whose total size, excluding the last item, is below `limit`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def open_file(location: str) -> io.BufferedReader:
    filesystem, path = _resolve(location)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 16)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or duplicate task attempts are safe."""
    filesystem, path = _resolve(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location (with a scheme, not percent-encoded) to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow and malloc would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so it need not be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        queue = [("tapeyard", resources.files("tapeyard"))]
        for name, entry in queue:
            if entry.is_dir():
                queue += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    # Executors that start later also fetch the archive, so it must outlive any scratch scope.
    folder = WorkFolder(get_shared_folder(spark), "tapeyard-code").discard_on_exit()
    name = f"tapeyard-{uuid.uuid4().hex}.zip"
    folder.write_file(name, archive.getvalue())
    spark.sparkContext.addPyFile((folder / name).location)
    _contexts_with_package.add(spark.sparkContext)
