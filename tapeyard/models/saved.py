"""Persistence for fitted models."""

from __future__ import annotations

from dataclasses import asdict
from typing import Self

from tapeyard.sources.files import Folder, VersionedFolder

_MODEL_FILE = "model.json"


class SavedModel:
    """Mixin that persists a dataclass of a few numeric parameters as human-readable JSON."""

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in `folder`."""
        VersionedFolder(folder).next().write_note(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        latest_version = VersionedFolder(folder).latest(_MODEL_FILE)
        if latest_version is None:
            raise FileNotFoundError(f"no model in {folder.path}")
        return cls(**latest_version.read_note(_MODEL_FILE))
