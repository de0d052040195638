"""Estimate in-memory row sizes and the number of tasks needed to sort without spilling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, lit, octet_length
from pyspark.sql.types import StringType, StructType

from tapeyard.session import SAVE_BYTES, SORT_BYTES

# Per-row overhead during a sort: the partition id, the null bitmap and a pointer.
_ROW_OVERHEAD_BYTES = 48


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size during a sort, regardless of file or shuffle compression."""
    string_sizes = (
        ifnull(octet_length(field.name), lit(0)) + 8
        for field in schema
        if field.dataType == StringType()
    )
    return sum(string_sizes, lit(8 * len(schema) + _ROW_OVERHEAD_BYTES))


def estimate_sort_tasks(df: DataFrame, extra_bytes: int = 0) -> int:
    """Estimate the number of tasks needed to save `df`, allowing for `extra_bytes` sorted by the same tasks."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    return math.ceil((size_bytes + extra_bytes) / SAVE_BYTES.read(df.sparkSession))


def estimate_range_partitions(df: DataFrame) -> int:
    """Estimate the number of range partitions for saving `df`, one per write task.

    A shuffle with too many partitions makes each reading task sort its whole input. To delay that, partitions
    grow up to `spark.tapeyard.sortBytes` before their count exceeds the bypass merge threshold.
    """
    spark = df.sparkSession
    num_tasks = estimate_sort_tasks(df)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_partitions = math.ceil(
        num_tasks * SAVE_BYTES.read(spark) / SORT_BYTES.read(spark)
    )
    return min(num_tasks, max(bypass_threshold, min_partitions))
