"""Commit log that makes multi-file writes atomic."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gradewatch.sources import files

_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]+"


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered JSON commit files. The latest holds the directory's current state.

    A writer stages its data in a new location and then commits a state that references it, so an
    interrupted job has no visible effect. Finding the latest commit takes O(log n) file lookups and
    finding a batch takes O(1); the history is never listed. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def state(self) -> dict | None:
        """Return the latest committed state, or None if there are no commits."""
        version = self.last_number()
        return self._read(version)["state"] if version else None

    def last_number(self) -> int:
        """Return the latest commit version using exponential search, or 0 if the log is empty."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        attempt_paths = files.matching(self.spark, self._attempts(batch_name), "[0-9]*")
        versions = [
            int(attempt_path.rpartition("/")[2]) for attempt_path in attempt_paths
        ]
        return any(
            self._exists(v) and self._read(v)["batch"] == batch_name for v in versions
        )

    def commit(self, state: dict, batch_name: str | None = None) -> None:
        """Commit ``state`` as the current state and mark ``batch_name``, if given, as committed."""
        version = self.last_number() + 1
        if batch_name is not None:
            attempt_path = f"{self._attempts(batch_name)}/{version}"
            if not files.exists(self.spark, attempt_path):
                files.write_text(self.spark, attempt_path, "")
        content = json.dumps({"batch": batch_name, "state": state})
        files.publish_text(self.spark, self._file(version), content)

    def _attempts(self, batch_name: str) -> str:
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch_name):
            raise ValueError(
                f"a batch name must match {_BATCH_NAME_PATTERN}: {batch_name!r}"
            )
        return f"{self.path}/_batches/batch-{batch_name}"

    def _file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _exists(self, version: int) -> bool:
        return files.exists(self.spark, self._file(version))

    def _read(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._file(version)))
