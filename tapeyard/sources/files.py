"""Folder utilities for any Hadoop-compatible file system, and scratch space shared by all executors."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# File systems that support atomic folder renames.
_ATOMIC_RENAME_SCHEMES = {
    "file",
    "hdfs",
    "o3fs",
    "ofs",
    "swebhdfs",
    "viewfs",
    "webhdfs",
}

_scoped_folders: ContextVar[list[WorkFolder]] = ContextVar("scope")


@dataclass(frozen=True)
class Folder:
    """A folder accessed using Spark's Hadoop configuration. `folder / name` returns a child path."""

    spark: SparkSession
    path: str
    read_only: bool = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self.read_only)

    @property
    def writable_path(self) -> str:
        if self.read_only:
            raise PermissionError(f"{self.path} is open for reading only")
        return self.path

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every machine."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    @property
    def renames_atomically(self) -> bool:
        return (
            urlsplit(self.path).scheme or urlsplit(self.location).scheme
        ) in _ATOMIC_RENAME_SCHEMES

    def create(self) -> Folder:
        fs, path = self._resolve(self.writable_path)
        fs.mkdirs(path)
        return self

    def has(self, pattern: str) -> bool:
        return self.count(pattern) > 0

    def count(self, pattern: str) -> int:
        """Count the files and folders under this folder that match a glob pattern."""
        return len(self._statuses(pattern))

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._statuses(pattern)]

    def paths(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._statuses(pattern)]

    def sizes(self, pattern: str) -> Iterator[int]:
        return (status.getLen() for status in self._statuses(pattern))

    def total_size(self) -> int:
        fs, path = self._resolve(self.path)
        if not fs.exists(path):
            raise FileNotFoundError(f"{self.path} does not exist")
        return fs.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint (location, size and modification time) that changes when the folder is rewritten."""
        fs, path = self._resolve(self.path)
        return f"{self.location} {self.total_size()} {fs.getFileStatus(path).getModificationTime()}"

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as Parquet to this path, which must not exist yet, and return a DataFrame that reads it."""
        rows.write.parquet(self.writable_path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def write_note(self, name: str, content: dict) -> None:
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file via a temporary file and rename, so it appears only when complete. Never overwrites."""
        fs, target_path = self._resolve((self / name).writable_path)
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path} already holds {name}")
        _, temp_path = self._resolve((self / f"_draft-{uuid.uuid4().hex}").path)
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not write {name} in {self.path}")

    def read_note(self, name: str) -> dict | None:
        fs, path = self._resolve((self / name).path)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _resolve(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _statuses(self, pattern: str):
        fs, path = self._resolve((self / pattern).path)
        return fs.globStatus(path) or []


class WorkFolder(Folder):
    """A uniquely named temporary folder owned by the current run. No other kind of folder is ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").create().path
        )

    def discard(self) -> None:
        fs, path = self._resolve(self.path)
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)

    def discard_on_exit(self) -> WorkFolder:
        fs, path = self._resolve(self.path)
        fs.deleteOnExit(path)
        return self


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that stores each run's output in its own subfolder: `version=1`, `version=2`, and so on."""

    folder: Folder

    def next(self) -> Folder:
        return self.folder / f"version={max(self._numbers(), default=0) + 1}"

    def latest(self, marker: str = "_SUCCESS") -> Folder | None:
        """Return the latest version containing the completion file `marker`, or None if there is none."""
        newest_first = (
            self.folder / f"version={number}"
            for number in sorted(self._numbers(), reverse=True)
        )
        return next((version for version in newest_first if version.has(marker)), None)

    def _numbers(self) -> list[int]:
        return [
            int(name.removeprefix("version="))
            for name in self.folder.names("version=*")
        ]


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, checkpoint_dir or _local_temp_folder())


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tapeyard-')}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Create a folder in shared storage that is deleted when the `scratch_scope` or the application exits."""
    folder = WorkFolder(
        get_shared_folder(spark), f"tapeyard-{purpose}"
    ).discard_on_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them must be consumed inside the block."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads it.

    The result survives executor loss and later changes to the source tables. Parquet allows downstream
    column pruning and gives Spark accurate size statistics. Pass `spark` to read the result in that
    session, since a micro-batch's session may have adaptive query execution disabled.
    """
    return (create_scratch_folder(spark or rows.sparkSession, "step") / "rows").hold(
        rows
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    folder = create_scratch_folder(spark or rows.sparkSession, "stage")
    try:
        yield (folder / "rows").hold(rows)
    finally:
        folder.discard()
