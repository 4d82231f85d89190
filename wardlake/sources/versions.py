"""Versioned storage for atomically replacing a table or model.

Each version is written to a new directory, then referenced by a numbered one-line commit file:

    <location>/versions/<random name>/...
    <location>/commits/0000000007.json

Readers use the latest commit. If a job stops before committing, the previous version stays current,
and a job can safely read the version it is replacing. Jobs never delete versions written by other
jobs; `unused_folders` lists the directories that a retention job can remove.
"""

import uuid
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from wardlake.sources.files import HadoopFileSystems, base_name, join
from wardlake.sources.journal import Journal

MAX_RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class Version:
    """A committed version: its number (starting at 1), data path and writer-supplied metadata."""

    number: int
    path: str
    notes: Mapping[str, Any]


class Versions:
    """Reads and publishes the versions stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.commits = Journal(spark, join(location, "commits"))
        self._content_folder = join(location, "versions")
        self._files = HadoopFileSystems(spark)

    def get(self, number: int) -> Version:
        """Return the version with the given `number`."""
        commit = self.commits.read(number)
        return Version(
            number, join(self._content_folder, commit["folder"]), commit["notes"]
        )

    def current(self) -> Version | None:
        """Return the latest version, or None if nothing has been published."""
        number = self.commits.last_number()
        return self.get(number) if number else None

    def new_folder(self) -> str:
        """Return a unique directory path for the next version."""
        if self._files.exists(self.location):
            existing_names = {
                base_name(path) for path in self._files.children(self.location)
            }
            if not existing_names <= {"commits", "versions"}:
                raise FileExistsError(
                    f"{self.location} holds other data; choose a new location"
                )
        return join(self._content_folder, uuid.uuid4().hex)

    def publish(
        self, path: str, previous: Version | None, notes: Mapping[str, Any]
    ) -> Version:
        """Commit the fully written `path` as the next version if `previous` is still current."""
        number = previous.number + 1 if previous else 1
        self.commits.write(
            number, {"version": number, "folder": base_name(path), "notes": notes}
        )
        return Version(number, path, notes)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List directories not referenced by the latest `keep` versions.

        Call this only when no writer is running.
        """
        current = self.current()
        if current is None:
            return []
        numbers = range(max(current.number - keep, 0) + 1, current.number)
        retained = {
            base_name(version.path) for version in (current, *map(self.get, numbers))
        }
        version_dirs = self._files.children(self._content_folder)
        return [path for path in version_dirs if base_name(path) not in retained]


class JobVersions:
    """Tracks the versions published by one running job and retains only the latest `keep`."""

    def __init__(self, spark: SparkSession, keep: int = MAX_RETAINED_VERSIONS):
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self._files = HadoopFileSystems(spark)
        self._keep = keep
        self._published = deque()

    def add(self, version: Version) -> None:
        """Track a newly published version, deleting the oldest if over the retention limit."""
        self._published.append(version)
        if len(self._published) > self._keep:
            self._files.remove_own(self._published.popleft().path)
