"""Small-file I/O and folder listings on any file system that Spark can access."""

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


def to_json(document: Any) -> str:
    """Serialize to indented JSON, with dates and times in ISO format and decimals as exact strings."""
    return json.dumps(
        document,
        indent=2,
        default=lambda value: getattr(value, "isoformat", value.__str__)(),
    )


class Folder:
    """A folder on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._file_system.exists(self._at(name))

    def address(self, name: str = "") -> str:
        """Return the fully qualified URI of the folder or an entry, including the file system scheme."""
        return self._file_system.makeQualified(self._at(name)).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names, skipping those that start with a dot or an underscore."""
        if not self.exists(subfolder):
            return []
        # Transferring one joined string over Py4J is much faster than fetching each entry separately.
        entries = self._file_system.listStatus(self._at(subfolder))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def size_of(self, name: str) -> int:
        """Return the recursive size in bytes of the entry ``name``, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def create(self, subfolder: str = "") -> None:
        """Create the folder, or a subfolder, if it is missing."""
        self._file_system.mkdirs(self._at(subfolder))

    def read_json(self, name: str) -> Any:
        """Read and parse the JSON file ``name``."""
        stream = self._file_system.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON file, overwriting it if it exists."""
        self.write_bytes(name, to_json(document).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._file_system.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def commit_json(self, name: str, document: Any) -> None:
        """Write a new JSON file atomically, so readers never see partial content."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_json(temp_name, document)
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move the entry ``name`` to a new path in an existing folder."""
        target = self._hadoop_path(destination)
        if self._file_system.exists(target):
            raise FileExistsError(destination)
        if not self._file_system.rename(self._at(name), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def move_contents(self, destination: str) -> None:
        """Move the folder's entries into ``destination`` concurrently, merging subfolders that exist in both."""

        def move_or_list(entry: str) -> list[str]:
            if self._file_system.isDirectory(
                self._hadoop_path(f"{destination}/{entry}")
            ):
                return [f"{entry}/{name}" for name in self.names(entry)]
            self.move(entry, f"{destination}/{entry}")
            return []

        self._file_system.mkdirs(self._hadoop_path(destination))
        entries = self.names()
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            while entries:
                entries = [
                    child
                    for children in pool.map(move_or_list, entries)
                    for child in children
                ]

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary path under ``parent``. It is deleted on success and kept for recovery on failure."""
    folder = Folder(spark, f"{parent}/work-{uuid4().hex}")
    yield folder.path
    folder._file_system.delete(folder._at(""), True)
