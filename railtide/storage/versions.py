"""Atomic table commits with optimistic concurrency control.

Files are never overwritten, since a failed job would leave readers with a partial table. Each write goes to a new
``version=...`` directory, along with a manifest of the whole table. It commits by claiming the next commit number:
it creates ``_claims/<number>``, which contains the manifest's path. Only one writer can create that file.
"""

import json
import random
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import suppress
from copy import copy
from threading import Lock
from typing import Self, TypeVar

from pyspark.sql import SparkSession

from railtide.storage.files import Folder, OwnedFolder

Result = TypeVar("Result")

_MAX_RETRIES = 20
_MAX_BACKOFF_SECONDS = 5


class WriteConflict(RuntimeError):
    """Raised when another job modified a table after this job read it."""


class VersionStore(ABC):
    """A versioned table directory. Readers follow the latest commit, so they never see a partial write.

    A long-running writer deletes its own versions ``keep`` commits after they are superseded. Versions from
    earlier runs are never deleted, only reported by ``expired``.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 30) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep = keep
        self._unused_since: dict[OwnedFolder, int | None] = {}
        self._retiring = Lock()
        self._known = {"number": 0, "partitions": {}, "notes": {}}
        self._is_pinned = False

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest()["number"] > 0

    def notes(self) -> dict:
        """Return the metadata that writers committed with their rows, such as which inputs were processed."""
        return self._manifest()["notes"]

    def expired(self) -> list[str]:
        """Return the unreferenced version directories that were reserved more than ``keep`` commits ago."""
        manifest = self._manifest()
        unreferenced = set(self.folder.glob("version=*")) - self._in_use(manifest)
        candidates = (
            name
            for name in unreferenced
            if name < _version_name(max(manifest["number"] - self._keep, 0))
        )
        latest_manifest = f"_manifest-{manifest['number']}.json"
        return sorted(
            self.folder.child(name)
            for name in candidates
            if not self.folder.exists(f"{name}/{latest_manifest}")
        )

    def pinned(self) -> Self:
        """Return a snapshot that ignores later commits by other writers. Writing after one raises ``WriteConflict``."""
        self._manifest()
        snapshot = copy(self)
        snapshot._is_pinned = True
        return snapshot

    def transact(self, operation: Callable[[Self], Result]) -> Result:
        """Run a read-modify-write operation on a snapshot, retrying on a fresh snapshot after a write conflict.

        Writes outside a transaction are simply applied on top of any concurrent commits.
        """
        for attempt in range(_MAX_RETRIES):
            with suppress(WriteConflict):
                return operation(self.pinned())
            time.sleep(random.uniform(0, min(0.1 * 2**attempt, _MAX_BACKOFF_SECONDS)))
        return operation(self.pinned())

    @abstractmethod
    def _in_use(self, manifest: dict) -> set[str]:
        """Return the versions whose data the manifest references."""

    def _reserve(self) -> OwnedFolder:
        return self.folder.reserve(_version_name(self._manifest()["number"] + 1))

    def _commit(
        self,
        version: OwnedFolder,
        build_updates: Callable[[dict], dict],
        notes: Mapping | None,
    ) -> None:
        """Commit a written version. ``build_updates`` returns changed manifest entries or raises ``WriteConflict``."""
        try:
            while not (manifest := self._claim(version, build_updates, notes or {})):
                if self._is_pinned:
                    raise WriteConflict(
                        f"another job wrote to {self.folder.path} in the meantime"
                    )
        except WriteConflict:
            version.remove()
            raise
        self._known = manifest
        self._retire(version, manifest)

    def _claim(
        self,
        version: OwnedFolder,
        build_updates: Callable[[dict], dict],
        notes: Mapping,
    ) -> dict | None:
        previous = self._manifest()
        number = previous["number"] + 1
        manifest = (
            previous
            | build_updates(previous)
            | {"number": number, "notes": {**previous["notes"], **notes}}
        )
        manifest_path = f"{version.name}/_manifest-{number}.json"
        self.folder.create_text(manifest_path, json.dumps(manifest))
        try:
            self.folder.create_text(_claim_name(number), manifest_path)
        except FileExistsError:
            return None
        return manifest

    def _retire(self, latest_version: OwnedFolder, manifest: dict) -> None:
        number = manifest["number"]
        in_use = self._in_use(manifest)
        with self._retiring:
            for version, unused_since in list(self._unused_since.items()):
                unused_since = self._unused_since[version] = (
                    None if version.name in in_use else unused_since or number
                )
                if unused_since and number - unused_since >= self._keep:
                    version.remove()
                    del self._unused_since[version]
            self._unused_since[latest_version] = None

    def _manifest(self) -> dict:
        manifest = self._known
        if (
            not self._is_pinned
            and (number := self._newest_number(manifest["number"])) > manifest["number"]
        ):
            manifest = self._known = json.loads(
                self.folder.read_text(self.folder.read_text(_claim_name(number)))
            )
        return manifest

    def _newest_number(self, number: int) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        stride = 1
        while self.folder.exists(_claim_name(number + stride)):
            number, stride = number + stride, 2 * stride
        while stride := stride // 2:
            number += stride * self.folder.exists(_claim_name(number + stride))
        return number


def _version_name(number: int) -> str:
    return f"version={number:09d}"


def _claim_name(number: int) -> str:
    return f"_claims/{number:09d}"
