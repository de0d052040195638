"""Single-writer locking for a group of tables, across processes and machines."""

from __future__ import annotations

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from tapeyard.sources.files import Folder, WorkFolder

_LEASES_FOLDER = "leases"
_REVOKED_MARKER_FILE = "revoked.json"
# Two writers that claim the lease simultaneously both back off, so each retries a few times before failing.
_MIN_ATTEMPTS = 3

_active_claims: ContextVar[dict[Lease, WorkFolder]] = ContextVar("claims")


class StoreBusy(OSError):
    """Another writer holds the lease. Nothing has been changed."""


class Lease:
    """A filesystem-based write lock. A writer creates a claim folder and holds the lease if it then finds no others.

    When two writers race, the later one always sees the other's claim. Claims never expire, because a slow writer
    is indistinguishable from a dead one. A killed application's claim remains until it is explicitly revoked.
    """

    def __init__(self, root: Folder, name: str):
        self.folder = root / _LEASES_FOLDER / name

    @classmethod
    def all_under(cls, root: Folder) -> list[Lease]:
        return [cls(root, name) for name in (root / _LEASES_FOLDER).names("*")]

    @contextmanager
    def held(self, timeout: float = 0.0) -> Iterator[bool]:
        """Hold the lease for the block, waiting up to `timeout` seconds. Yield whether it was newly acquired.

        The lease is reentrant for code in the block and the actions it runs concurrently, but not for other threads.
        """
        if claim := _active_claims.get({}).get(self):
            if claim.has(_REVOKED_MARKER_FILE):
                raise StoreBusy(f"the lease in {self.folder.path} has been revoked")
            yield False
            return
        claim = self._claim(time.monotonic() + timeout)
        token = _active_claims.set(_active_claims.get({}) | {self: claim})
        try:
            yield True
        finally:
            _active_claims.reset(token)
            claim.discard()

    def holders(self) -> list[str]:
        """Return the names of the active claims. Each name contains its Spark application ID."""
        return [
            name
            for name in self.folder.names("claim-*")
            if not (self.folder / name).has(_REVOKED_MARKER_FILE)
        ]

    def revoke(self) -> list[str]:
        """Revoke and return the active claims. Only call this once their applications are known to have exited."""
        for name in (holders := self.holders()):
            (self.folder / name).write_note(_REVOKED_MARKER_FILE, {})
        return holders

    def _claim(self, deadline: float) -> WorkFolder:
        attempts = 0
        while True:
            claim = WorkFolder(
                self.folder, f"claim-{self.folder.spark.sparkContext.applicationId}"
            ).discard_on_exit()
            other_claims = [
                name for name in self.holders() if not claim.path.endswith(name)
            ]
            if not other_claims:
                return claim
            claim.discard()
            attempts += 1
            if attempts >= _MIN_ATTEMPTS and time.monotonic() >= deadline:
                raise StoreBusy(
                    f"{self.folder.path} is held by {other_claims[0]}; if that was killed, unlock the store"
                )
            time.sleep(random.uniform(0, min(0.1 * attempts, 2.0)))
