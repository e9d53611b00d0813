"""File system access from Spark tasks, for I/O that Spark's readers and writers do not support."""

from urllib.parse import quote

import pyarrow.fs

# Maps Hadoop URI schemes to their Arrow equivalents, for file systems that both support.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
}


def is_reachable(path: str) -> bool:
    return path.partition(":")[0] in ARROW_SCHEMES


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Folder`` path string to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(uri)
