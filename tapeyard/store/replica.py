"""A read replica of a store, which parameter sweeps can query while imports write to the primary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapeyard.operators.keyed import digest
from tapeyard.session import run_concurrently
from tapeyard.sources.files import VersionedFolder
from tapeyard.sources.table import Partition, Table
from tapeyard.store.history import History

_STATE_FILE = "partitions.json"


class Replica:
    """Syncs one record kind from `primary` to `replica`, without modifying the primary.

    Data files are immutable, so a partition whose files are unchanged on both sides since the last sync is
    skipped without being read. A sync that was interrupted or overlapped with a write is repaired by the next one.
    """

    def __init__(self, primary: History, replica: History):
        if (
            len(
                {
                    (history.zone, history.buckets, history.table.grain)
                    for history in (primary, replica)
                }
            )
            > 1
        ):
            raise ValueError(
                "a replica needs the zone, buckets and period of its primary"
            )
        self.primary = primary
        self.copy = replica

    def differences(self) -> DataFrame:
        """Return the key of each out-of-sync record with its `change` type: "insert", "update" or "delete".

        Values are compared by a 128-bit digest to avoid shuffling them along with the keys.
        """
        kind = self.primary.kind
        stale_partitions, _ = self._stale(
            self.primary.table, self.copy.table, "records"
        )
        primary_df, replica_df = (
            history.table.read(stale_partitions).select(
                *kind.key, digest(kind.values).alias(name)
            )
            for name, history in {"new": self.primary, "old": self.copy}.items()
        )
        change_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"
        return (
            primary_df.join(replica_df, kind.key, "full")
            .filter("NOT new <=> old")
            .select(*kind.key, expr(change_expr))
        )

    def update(self) -> int:
        """Sync the data, overview and counts partitions that may differ. Return the number of partitions synced."""
        primary, replica = self.primary, self.copy
        with replica.writing(), replica.counts.changing():
            sync_args = zip(
                primary.tables, replica.tables, ("records", "overview", "counts")
            )
            num_synced = sum(
                run_concurrently(
                    replica.spark, *(partial(self._update, *args) for args in sync_args)
                )
            )
            if num_synced and not primary.counts.is_current:
                replica.counts.reset(
                    replica.read().groupBy(replica.kind.series).count()
                )
        return num_synced

    def _update(self, source: Table, target: Table, table_name: str) -> int:
        stale_partitions, source_fingerprints = self._stale(source, target, table_name)
        if stale_partitions:
            target.copy_from(source, stale_partitions)
            self._states(table_name).next().write_note(
                _STATE_FILE,
                {
                    "partitions": _pair_partitions(
                        source_fingerprints, target.fingerprints()
                    )
                },
            )
        return len(stale_partitions)

    def _stale(
        self, source: Table, target: Table, table_name: str
    ) -> tuple[set[Partition], dict[Partition, int]]:
        """Return the partitions whose files changed on either side since the last sync, and the source fingerprints."""
        checkpoint = self._states(table_name).latest(_STATE_FILE)
        synced_states = (
            set(map(tuple, checkpoint.read_note(_STATE_FILE)["partitions"]))
            if checkpoint
            else set()
        )
        source_fingerprints, target_fingerprints = run_concurrently(
            source.spark, source.fingerprints, target.fingerprints
        )
        return {
            Partition(*state[:2])
            for state in _pair_partitions(source_fingerprints, target_fingerprints)
            if state not in synced_states
        }, source_fingerprints

    def _states(self, table_name: str) -> VersionedFolder:
        return VersionedFolder(
            self.copy.root / "replicated" / self.copy.kind.name / table_name
        )


def _pair_partitions(
    source_fingerprints: dict[Partition, int], target_fingerprints: dict[Partition, int]
) -> list[tuple]:
    return [
        (
            *partition,
            source_fingerprints.get(partition),
            target_fingerprints.get(partition),
        )
        for partition in source_fingerprints | target_fingerprints
    ]
