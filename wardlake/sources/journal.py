"""Commit log of completed work, stored as a directory of numbered single-line JSON files."""

import bisect
import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from wardlake.sources.files import HadoopFileSystems, join, parent


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. Rerun the job to start from the latest commit."""


class Journal:
    """Append-only log of immutable, atomically written entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = HadoopFileSystems(spark)

    def _path(self, number: int) -> str:
        return join(self.folder, f"{number:010d}.json")

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._path(number))

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Binary search avoids a full listing."""
        if not self._files.is_folder(parent(self.folder)):
            return 0
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=self._is_free)

    def read(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number."""
        return json.loads(self._files.first_line(self._path(number)))

    def write(self, number: int, entry: Mapping[str, Any]) -> None:
        """Commit an entry. `number` must be one greater than the latest this job has seen."""
        if not self._files.claim(self._path(number), json.dumps(entry)):
            raise ConcurrentWriteError(
                f"{self._path(number)} was written by another job"
            )
