"""Allowlist of the exchange codes that a store accepts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from tapeyard.sources.files import Folder


class ExchangeAllowlist:
    """An append-only allowlist stored as one JSON file per addition. With no files, all codes are accepted."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self) -> list[str] | None:
        entries = [self.folder.read_note(name) for name in self.folder.names("*.json")]
        return (
            sorted({code for entry in entries for code in entry["codes"]})
            if entries
            else None
        )

    def allow(self, codes: Sequence[str]) -> None:
        """Allow `codes` in subsequent writes, including by running recorders. The first call creates the allowlist."""
        if isinstance(codes, str) or not all(codes):
            raise ValueError("exchange codes come as a list, and none of them is empty")
        self.folder.write_note(f"{uuid.uuid4().hex}.json", {"codes": list(codes)})

    def narrowed_to(self, requested_codes: Sequence[str] | None) -> list[str] | None:
        """Return the codes accepted for a single write. `requested_codes` can only restrict the allowlist."""
        allowed_codes = self.read()
        if requested_codes is None:
            return allowed_codes
        return [
            code
            for code in requested_codes
            if allowed_codes is None or code in allowed_codes
        ]
