"""Access storage at Hadoop URIs from Python code running in Spark tasks."""

from collections.abc import Callable
from urllib.parse import urlsplit

from pyarrow.fs import FileSystem

# Resolves a Hadoop directory URI to a file system and a path within it.
StorageOpener = Callable[[str], tuple[FileSystem, str]]

# Maps Hadoop object store schemes to their PyArrow equivalents.
_HADOOP_TO_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent. Unmapped schemes are left unchanged."""
    parts = urlsplit(hadoop_uri)
    if parts.scheme not in _HADOOP_TO_ARROW_SCHEMES:
        return hadoop_uri
    if parts.scheme.startswith("wasb"):
        parts = parts._replace(netloc=parts.netloc.replace(".blob.", ".dfs.", 1))
    return parts._replace(scheme=_HADOOP_TO_ARROW_SCHEMES[parts.scheme]).geturl()


def open_storage(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Open storage with the credentials PyArrow finds on the executor (a ``StorageOpener``)."""
    return FileSystem.from_uri(to_arrow_uri(hadoop_uri))
