"""Sorted, sharded extracts that let each sweep read its own rows without a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tapeyard.sources.files import Folder, VersionedFolder

_LAYOUT_FILE = "_layout.json"


class SweepExtracts:
    """Extracts partitioned into a fixed number of shards and sorted by `sweep_id` and `position`.

    Partitioning by sweep would create too many small files. Within a shard, Parquet statistics let
    readers skip the rows of other sweeps.
    """

    def __init__(self, folder: Folder):
        self.versions = VersionedFolder(folder)

    def write(self, df: DataFrame, shards: int = 16) -> None:
        """Write all extracts as a new version. Readers of the previous version are unaffected."""
        folder = self.versions.next()
        sharded_df = df.withColumn("shard", pmod("sweep_id", lit(shards))).hint(
            "rebalance", "shard"
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", "sweep_id", "position")
        sorted_df.write.parquet(folder.writable_path, partitionBy="shard")
        folder.write_note(
            _LAYOUT_FILE, {"shards": shards, "schema": sharded_df.schema.jsonValue()}
        )

    def read(self, sweep_id: int | None = None) -> DataFrame:
        """Read one sweep's extract ordered by `position`, or all extracts unordered if `sweep_id` is None."""
        folder = self.versions.latest(_LAYOUT_FILE)
        if folder is None:
            raise FileNotFoundError(
                f"no finished extracts in {self.versions.folder.path}"
            )
        layout = folder.read_note(_LAYOUT_FILE)
        df = folder.spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
            folder.path
        )
        if sweep_id is not None:
            sweep_filter = (col("shard") == sweep_id % layout["shards"]) & (
                col("sweep_id") == sweep_id
            )
            df = df.filter(sweep_filter).orderBy("position")
        return df.drop("shard")
