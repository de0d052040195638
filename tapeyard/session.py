"""Spark session utilities: recommended configuration, library settings and runtime helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Saves and micro-batches repeat the same few plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the session configuration. Settings never affect results."""

    name: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Skew threshold: a group that would send more rows than this to a single task is split.
TASK_ROWS = Setting("spark.tapeyard.taskRows", 2_000_000)
# Up to this size, an upsert rewrites the affected partitions without checking whether it could append instead.
REWRITE_BYTES = Setting("spark.tapeyard.rewriteBytes", 64 << 20)
# A rewrite merges files up to this size. Larger files are rewritten without a shuffle.
MERGE_BYTES = Setting("spark.tapeyard.mergeBytes", 1 << 20)
# Approximate maximum sort size per compaction task, measured as in-memory row size.
SORT_BYTES = Setting("spark.tapeyard.sortBytes", 384 << 20)
# Target in-memory sort size per task for large saves. Very large saves may use `SORT_BYTES`.
SAVE_BYTES = Setting("spark.tapeyard.saveBytes", 64 << 20)
# Snapshot bytes per bucket, used to choose the bucket count when creating a store from a snapshot.
BUCKET_BYTES = Setting("spark.tapeyard.bucketBytes", 4 << 30)
# Set to 1 to allow table writes without atomic folder renames, where an interrupted write can lose a partition.
ALLOW_UNSAFE_RENAMES = Setting("spark.tapeyard.allowUnsafeRenames", 0)


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended configuration. The library also works in any other session."""
    builder = SparkSession.builder.appName("tapeyard").config(
        map=_RECOMMENDED_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def with_shuffle_tasks(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Return `rows` in a cloned session with `num_tasks` shuffle partitions, and at least one per core.

    Unlike `repartition`, this still lets Spark filter rows before a shuffle and split skewed joins.
    """
    overrides = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_small_df(
        clone_session(rows.sparkSession, overrides), [], rows.schema
    ).unionByName(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The actions share the caller's leases and scratch scope.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so Spark knows its size and needs no Python worker."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
