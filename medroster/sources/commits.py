"""Commit log that provides atomic batch commits and detects replayed batches.

A commit writes a JSON manifest and then creates an empty marker file, which is the commit point.
Each manifest lists all live commits as of its version, so no directory listing is needed and the
cost per batch does not grow with the length of the history.
"""

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession

from medroster.sources.storage import exists, read_text_file, write_text_file

BatchId = str | int


class Commit(NamedTuple):
    """A committed folder that covers versions `since` through `version`, inclusive."""

    version: int
    since: int
    batch_id: str

    @property
    def is_compaction(self) -> bool:
        """Whether this commit compacts earlier versions rather than adding a new batch."""
        return self.since < self.version


class CommitLog:
    """A folder's commit log, with versions starting at 1. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path}/_commits"
        self._last_seen = 0

    def last_version(self) -> int:
        """Return the latest version, or 0, using exponential search from the last one seen."""
        version = self._last_seen if self._is_made(self._last_seen) else 0
        step = 1
        while step:
            if self._is_made(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return version

    def live(self, version: int | None = None) -> list[Commit]:
        """Return the commits not superseded as of `version` (default: latest), oldest first."""
        version = self.last_version() if version is None else version
        manifest = (
            read_text_file(self.spark, f"{self._marker(version)}.json")
            if version
            else "[]"
        )
        return [Commit(*fields) for fields in json.loads(manifest)]

    def find(self, batch_id: BatchId) -> Commit | None:
        """Return the commit that originally wrote a batch, or None if it is not committed."""
        version = int(read_text_file(self.spark, self._claim(batch_id)) or 0)
        commit = self.live(version)[-1] if self._is_made(version) else None
        return commit if commit and commit.batch_id == str(batch_id) else None

    def read(self) -> list[Commit]:
        """Return the full commit history, oldest first."""
        return [self.live(version)[-1] for version in range(1, self.last_version() + 1)]

    def add(self, version: int, batch_id: BatchId, since: int | None = None) -> None:
        """Commit a version, superseding the versions from `since` onward if it is given."""
        if version != self.last_version() + 1:
            raise RuntimeError(f"Another writer has committed to {self.path}")
        commit = Commit(version, since or version, str(batch_id))
        live = [
            *(c for c in self.live(version - 1) if c.version < commit.since),
            commit,
        ]
        write_text_file(
            self.spark, f"{self._marker(version)}.json", json.dumps(live), replace=True
        )
        if not self.find(batch_id):
            write_text_file(
                self.spark, self._claim(batch_id), str(version), replace=True
            )
        write_text_file(self.spark, self._marker(version))

    def _is_made(self, version: int) -> bool:
        return version > 0 and exists(self.spark, self._marker(version))

    def _marker(self, version: int) -> str:
        return f"{self.path}/{version:010}"

    def _claim(self, batch_id: BatchId) -> str:
        return f"{self.path}/batch-{quote(str(batch_id), safe='')}"
