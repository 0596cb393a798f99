"""File operations missing from the DataFrame API, for any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry, or of the directory itself if ``name`` is empty."""
        return f"{self.path}/{name}" if name else self.path

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return (
            self._file_system.makeQualified(self._resolve("")).toUri().toASCIIString()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists."""
        return self._file_system.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a pattern such as ``tempo=*/service_day=*``."""
        statuses = self._file_system.globStatus(self._resolve(pattern)) or ()
        return [_relative_name(status, pattern) for status in statuses]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def stamp(self, name: str) -> str | None:
        """Return a fingerprint of the entry's modification time and size, or ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        return f"{self._file_system.getFileStatus(self._resolve(name)).getModificationTime()}-{self.size(name)}"

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. If several writers use the same name, only one succeeds.

        The others get ``FileExistsError``. This requires an atomic rename that fails if the target exists, as on
        HDFS. A local rename would overwrite the target, so a hard link is used on the local file system instead.
        """
        temp_path = self._resolve(f".draft-{uuid.uuid4().hex}")
        target = self._resolve(name)
        stream = self._file_system.create(temp_path, False)
        try:
            with closing(stream):
                stream.write(text.encode())
            self._file_system.mkdirs(target.getParent())
            if self._file_system.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._file_system.makeQualified(path).toUri().getPath()
                        for path in (temp_path, target)
                    )
                )
            elif self.exists(name) or not self._file_system.rename(temp_path, target):
                raise FileExistsError(self.child(name))
        finally:
            self._file_system.delete(temp_path, False)

    def reserve(self, prefix: str) -> OwnedFolder:
        """Return a subdirectory with a unique random name, for the caller's exclusive use."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        return OwnedFolder(
            name, self.child(name), self._file_system, self._resolve(name)
        )

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))


class OwnedFolder:
    """A directory created by this process. The library never deletes any other directory."""

    def __init__(
        self, name: str, path: str, file_system: JavaObject, location: JavaObject
    ) -> None:
        self.name = name
        self.path = path
        self._file_system = file_system
        self._location = location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


def _relative_name(status: JavaObject, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
