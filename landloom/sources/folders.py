"""Directory listings and small marker files on any file system available to the Spark session."""

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


class Location:
    """A file or directory, accessed via the Hadoop FileSystem API to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = os.fspath(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.name = self._path.getName()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the location is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def first_data_file(self) -> str | None:
        """Return the name of this file, or of the first non-hidden file under this directory."""
        if self.is_file():
            return self.name
        if not self.exists():
            return None
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")) and (
                data_file := (self / name).first_data_file()
            ):
                return data_file
        return None

    def find(self, pattern: str) -> Iterator[str]:
        """Recursively yield the paths under this directory whose base name matches a glob."""
        depth_glob = "/"
        while self._files.globStatus(self._path.suffix(f"{depth_glob}*")):
            for status in (
                self._files.globStatus(self._path.suffix(depth_glob + pattern)) or []
            ):
                yield status.getPath().toString()
            depth_glob += "*/"

    def signature(self) -> list:
        """Return the path, mtime, size and file count of each glob match, for change detection."""
        metadata = []
        for status in self._files.globStatus(self._path) or []:
            summary = self._files.getContentSummary(status.getPath())
            metadata += [status.getPath().toString(), status.getModificationTime()]
            metadata += [summary.getLength(), summary.getFileCount()]
        return metadata

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Recursively replace file suffixes, for writers that do not support custom file names."""
        statuses = self._files.listFiles(self._path, True)
        while statuses.hasNext():
            source_path = statuses.next().getPath()
            if (name := source_path.getName()).endswith(old_suffix):
                target_path = source_path.getParent().suffix(
                    f"/{name.removesuffix(old_suffix)}{new_suffix}"
                )
                if not self._files.rename(source_path, target_path):
                    raise OSError(f"{source_path.toString()} could not be renamed")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self.path}")

    def keeps_text(self, text: str) -> bool:
        """Create this file with ``text`` if it is missing, and return whether its content matches."""
        if not self.exists():
            self.create_text(text)
        return self.read_text() == text

    def mark_complete(self, fingerprint: str = "") -> None:
        """Write this directory's completion marker, with a ``fingerprint`` of its inputs."""
        (self / COMPLETE_MARKER).create_text(fingerprint)

    def is_complete(self, fingerprint: str = "") -> bool:
        """Return whether this directory has a completion marker with the same ``fingerprint``."""
        marker = self / COMPLETE_MARKER
        return marker.exists() and marker.read_text() == fingerprint


class TempFolder(Location):
    """A new, uniquely named directory. Only its creator writes to it, and so can safely delete it."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
