"""Folder operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path on shared storage. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: "str | Folder"):
        if not str(path):
            raise ValueError("a folder path must not be empty")
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._path_class(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self.path: str = self._path.toString()

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._path.getParent().toString())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def depth(self) -> int:
        """The number of path segments below the root of the file system."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
        return self.has(SUCCESS_MARKER)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def create_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(child._path)
        return child

    def names(self, subfolder: str = "") -> list[str]:
        """Return sorted names of entries visible to Spark, or ``[]`` if the folder is missing."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self._fs.globStatus(self._path_class(f"{escaped_path}/{pattern}")) or ()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, including hidden entries."""
        paths = (
            status.getPath().toString().split("/") for status in self._glob(pattern)
        )
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def count_matching(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, data: dict) -> None:
        """Write a small JSON file atomically, failing if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(data, indent=1).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def keep_setting(self, name: str, value: str) -> None:
        """Persist a setting that the folder's layout depends on, and reject any later change."""
        file_name = f"_{name}.json"
        if not self.has(file_name):
            self.write_json(file_name, {name: value})
        elif (stored_value := self.read_json(file_name)[name]) != value:
            raise ValueError(
                f"{self.path} is laid out with {name} {stored_value!r}, not {value!r}"
            )

    def move(self, source: str, target: str) -> None:
        """Rename an entry under this folder, failing if the target already exists."""
        source_path = self._entry(source)
        target_path = self._entry(target)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{target} already exists")
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(source_path, target_path):
            raise OSError(f"could not rename {source} to {target} in {self.path}")
        # If another writer created the target after the check, Hadoop moved the source inside it.
        nested_path = self._entry(f"{target}/{source_path.getName()}")
        if self._fs.exists(nested_path):
            self._fs.rename(nested_path, source_path)
            raise FileExistsError(f"{self.path}/{target} already exists")

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder to write to, and rename it to this path on success.

        Raises ``FileExistsError`` without making any changes if this path already exists.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        parent, name = self.parent, self.name
        with parent.staging() as staging_name:
            staging_folder = parent / f"{staging_name}/draft"
            yield staging_folder
            if not staging_folder.is_complete():
                self._fs.create(staging_folder._entry(SUCCESS_MARKER), False).close()
            parent.move(f"{staging_name}/draft", name)

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Yield the name of a new subfolder, hidden by default, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._entry(name), True)
