"""Atomic commits for Spark output.

Spark's overwrite mode clears the target before writing, so a failure loses data. Instead, every write goes
to a new folder (a *part*) and is committed by a small, numbered manifest file that lists the current parts.
Readers see either the old parts or the new ones, even on object stores. Committed data is never deleted;
:meth:`Publication.superseded` lists what a retention policy may remove. Only one process may write at a time.
"""

import json
import threading
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from loadwright.errors import LoadError, MissingTableError
from loadwright.storage.files import FileSystem, unique_name

_EMPTY_MANIFEST = {"parts": [], "properties": {}}


class PendingVersion:
    """An uncommitted version: the existing parts it retains, the parts it adds, and its properties."""

    def __init__(self, publication: "Publication", parts: list[str], properties: dict):
        self.publication = publication
        self.kept = list(parts)
        self.added: list[str] = []
        self.properties = dict(properties)
        self._own_folders: list[str] = []

    def new_folder(self, label: str = "part") -> str:
        """Allocate a staging folder, which is deleted if the change fails."""
        publication = self.publication
        self._own_folders.append(
            publication.files.new_folder(
                f"{publication.path}/data", label, publication.folder_prefix
            )
        )
        return self._own_folders[-1]

    def new_part(self, label: str = "part") -> str:
        """Allocate a folder whose contents are committed as a new part."""
        self.added.append(self.new_folder(label))
        return self.added[-1]

    def take(self, folder: str, label: str) -> None:
        """Move a folder that this run wrote elsewhere into the publication as a new part."""
        part = f"{self.publication.path}/data/{unique_name(label)}"
        self.publication.files.move(folder, part)
        self.added.append(part)

    def clear(self) -> None:
        """Exclude all existing parts from this version."""
        self.kept = []

    def leave_out(self, folders: list[str]) -> None:
        """Exclude existing parts or partition folders within them. Raise if a folder is not in a retained part."""
        excluded = set(folders)
        ancestors = {
            folder[:end]
            for folder in excluded
            for end, char in enumerate(folder)
            if char == "/"
        }

        def expand_part(part: str) -> list[str]:
            if part not in ancestors:
                return [part]
            return [
                path
                for child in FileSystem(self.publication.spark, part).partitions(part)
                for path in expand_part(child)
            ]

        expanded_parts = [path for part in self.kept for path in expand_part(part)]
        if missing := excluded - set(expanded_parts):
            raise LoadError(
                f"{min(missing)} is no part of {self.publication.path}, which may have changed meanwhile"
            )
        self.kept = [part for part in expanded_parts if part not in excluded]

    def abandon(self) -> None:
        for folder in self._own_folders:
            self.publication.files.discard(folder)


class Publication:
    """A versioned dataset whose contents are defined by its latest manifest."""

    folder_prefix = ""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self._writing = threading.RLock()
        self._held = threading.local()
        self._seen: tuple[int, dict] = (0, _EMPTY_MANIFEST)

    def exists(self) -> bool:
        return self._visible() is not _EMPTY_MANIFEST

    @property
    def parts(self) -> list[str]:
        """The data folders of the current version."""
        return self._current()["parts"]

    @property
    def properties(self) -> dict:
        return self._current()["properties"]

    @contextmanager
    def change(self) -> Iterator[PendingVersion]:
        """Stage writes and commit them atomically if the block exits without an error."""
        with self._writing:
            version, manifest = self._newest()
            manifest = getattr(self._held, "version", manifest)
            change = PendingVersion(self, manifest["parts"], manifest["properties"])
            try:
                yield change
            except BaseException:
                change.abandon()
                raise
            self._publish(
                version + 1,
                {"parts": change.kept + change.added, "properties": change.properties},
            )

    @contextmanager
    def held_back(self) -> Iterator[None]:
        """Run this thread's changes as one transaction, hidden from other threads until the block succeeds."""
        with self._writing:
            if hasattr(self._held, "version"):
                yield
                return
            version, initial_manifest = self._newest()
            self._held.version = initial_manifest
            try:
                yield
            finally:
                final_manifest = vars(self._held).pop("version")
            if final_manifest is not initial_manifest:
                self._publish(version + 1, final_manifest)

    def superseded(self) -> list[str]:
        """Return the folders that the current version does not reference. Only valid while no change is in progress."""
        parts, unreferenced = set(self.parts), []
        folders = [
            f"{self.path}/data/{name}" for name in self.files.names(f"{self.path}/data")
        ]
        for folder in folders:
            if any(part.startswith(f"{folder}/") for part in parts):
                folders += [
                    f"{folder}/{name}"
                    for name in self.files.names(folder)
                    if "=" in name
                ]
            elif folder not in parts:
                unreferenced.append(folder)
        return unreferenced

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _publish(self, version: int, manifest: dict) -> None:
        if hasattr(self._held, "version"):
            self._held.version = manifest
        else:
            self.files.create(
                self._version_file(version), json.dumps(manifest).encode()
            )
            self._seen = (version, manifest)

    def _visible(self) -> dict:
        return getattr(self._held, "version", None) or self._newest()[1]

    def _current(self) -> dict:
        if (manifest := self._visible()) is _EMPTY_MANIFEST:
            raise MissingTableError(f"{self.path} does not exist")
        return manifest

    def _newest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest. Versions are contiguous, so a binary search avoids a listing."""
        cached_version, step = self._seen[0], 1

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._version_file(version))

        while not is_missing(cached_version + step):
            step *= 2
        if step > 1:
            version = (
                bisect_left(
                    range(cached_version + step),
                    True,
                    cached_version + step // 2 + 1,
                    key=is_missing,
                )
                - 1
            )
            self._seen = (
                version,
                json.loads(self.files.read(self._version_file(version))),
            )
        return self._seen
