"""Versioned outputs that are published atomically.

An output is a directory of numbered versions (`v000001`, `v000002`, ...), where the highest is current.
A writer writes to a hidden draft directory and publishes it with a single rename, so an interrupted job
publishes nothing, and a rerun supersedes the previous version without affecting its active readers.
Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from twintape.storage.files import FileSystem, NewFolder

_log = logging.getLogger(__name__)


class DraftVersion(NamedTuple):
    """An unpublished version: its staging path and the name it will be published under."""

    path: str
    name: str


class VersionedOutput:
    """A versioned output directory. Supports one writer at a time and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)
        self.published_here: dict[str, NewFolder] = {}

    def names(self) -> list[str]:
        """Return the names of all published versions, oldest first."""
        versions = [
            name
            for name in self._files.names_in(self.path)
            if re.fullmatch(r"v\d{6,}", name)
        ]
        return sorted(versions, key=lambda name: int(name[1:]))

    def latest_number(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return max((int(name[1:]) for name in self.names()), default=0)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.latest_number() > 0

    def current(self) -> str:
        """Return the path of the current version."""
        version = self.latest_number()
        if version == 0:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return f"{self.path}/{_format_version_name(version)}"

    @contextmanager
    def publish(self) -> Iterator[DraftVersion]:
        """Yield a draft version and publish it if the `with` block exits without an error."""
        name = _format_version_name(self.latest_number() + 1)
        folder = NewFolder(self._spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        try:
            yield DraftVersion(folder.path, name)
            folder.move_to(f"{self.path}/{name}")
        except BaseException:
            folder.discard()
            raise
        self.published_here[folder.path] = folder
        _log.info("published %s", folder.path)


def _format_version_name(version: int) -> str:
    return f"v{version:06d}"
