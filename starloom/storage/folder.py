"""Path utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def _relative_paths(self, file_statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        # Serialise to "{path,path}" in the JVM, so a long listing takes one Py4J call instead of three per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = self._files.makeQualified(self._location).toString()
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return (
            self._relative_paths(self._files.listStatus(self._location))
            if self.exists()
            else []
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return self._relative_paths(self._files.globStatus((self / pattern)._location))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def date_in_order(self, file_names: list[str]) -> None:
        """Set the files' modification times in 1 ms increments, starting at the folder's modification time."""
        base_mtime = self._files.getFileStatus(self._location).getModificationTime()
        for offset_ms, name in enumerate(file_names):
            self._files.setTimes((self / name)._location, base_mtime + offset_ms, -1)

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A new folder that this process will populate and can therefore safely delete."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._files.delete(self._location, True)


class Token:
    """A random identifier that is persisted as a subfolder name and can be rotated."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def current(self) -> str:
        names = self._folder.names()
        return names[-1] if names else self.renew()

    def renew(self) -> str:
        name = f"{len(self._folder.names()) + 1:06d}-{uuid.uuid4().hex[:12]}"
        (self._folder / name).make()
        return name
