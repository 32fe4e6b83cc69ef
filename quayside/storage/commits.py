"""A durable, ordered log of a job's completed steps."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from quayside.storage.files import Folder


class CommitLog:
    """A log of numbered, labeled JSON documents in a folder. Supports only one writer at a time.

    Data is written first and committed here afterwards, so partial output from an interrupted
    job is never treated as complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known: list[str] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the log's file listing for a ``with`` block. The only new commits it sees are its own."""
        previous_listing, self._known = self._known, self._names()
        try:
            yield
        finally:
            self._known = previous_listing

    def append(self, label: str, document: Mapping[str, Any]) -> None:
        """Append a commit to the log."""
        names = self._names()
        sequence_number = int(names[-1].partition("-")[0]) + 1 if names else 1
        name = f"{sequence_number:010d}-{quote(label, safe='')}.json"
        self._folder.commit_json(name, document)
        names.append(name)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [_parse_label(name) for name in self._names()]

    def latest(self, label: str | None = None) -> dict[str, Any] | None:
        """Return the latest commit, optionally filtered by ``label``, or ``None`` if there is none."""
        name = next(
            (
                name
                for name in reversed(self._names())
                if label in (None, _parse_label(name))
            ),
            None,
        )
        return name and self._folder.read_json(name)

    def _names(self) -> list[str]:
        return self._folder.names() if self._known is None else self._known


def _parse_label(file_name: str) -> str:
    return unquote(file_name.partition("-")[2].removesuffix(".json"))
