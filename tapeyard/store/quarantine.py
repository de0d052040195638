"""Quarantine tables that keep rejected rows in the store along with their rejection reasons."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapeyard.session import create_small_df
from tapeyard.store.history import History


class Quarantine:
    """The `quarantine/<kind>_<topic>` table, partitioned by the rows' source delivery."""

    def __init__(self, history: History, topic: str):
        self.folder = history.root / "quarantine" / f"{history.kind.name}_{topic}"

    def put(self, df: DataFrame, delivery: str | None = None) -> None:
        """Quarantine the rows of `df`. A named delivery overwrites its partition, so reruns are idempotent."""
        self.revise(
            df.withColumn("delivery", lit(delivery or f"unnamed-{uuid.uuid4().hex}"))
        )

    def revise(self, df: DataFrame) -> None:
        """Overwrite the delivery partitions present in `df`. Rows with a null `reason` are no longer rejected."""
        writer = (
            df.hint("rebalance", "delivery")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("delivery").parquet(self.folder.writable_path)

    def read(self, columns_ddl: str | None = None) -> DataFrame:
        """Return the rows that are still rejected. Columns in `columns_ddl` are present even if nothing was written."""
        spark = self.folder.spark
        schema = f"{columns_ddl}, reason string" if columns_ddl else "reason string"
        if not self.folder.has("delivery=*"):
            return create_small_df(spark, [], f"{schema}, delivery string")
        if not columns_ddl:
            schema = (
                spark.read.parquet(self.folder.path).drop("delivery").schema.toDDL()
            )
        # Use an explicit schema, since partition type inference would read a delivery named "007" as the integer 7.
        return (
            spark.read.schema(f"{schema}, delivery string")
            .parquet(self.folder.path)
            .filter("reason IS NOT NULL")
        )
