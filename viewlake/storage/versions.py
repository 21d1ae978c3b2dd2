"""Track the version folders created by Parquet table rewrites and which were published.

Empty marker files record the start and end of each swap. They are used to recover partition
locations when the table is missing from the catalog, and to determine when a folder was superseded
so that it can be expired.
"""

import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from viewlake.storage.files import Folder

VERSIONS_FOLDER = "_versions"
WHOLE_TABLE = ""

_BEGUN, _ENDED = ".begun", ".ended"


@dataclass(frozen=True)
class VersionSwap:
    """A fully written version and the time its catalog swap completed (None if incomplete)."""

    version: Folder
    ended_at_ms: int | None


class TableVersions:
    """The versions of the table at a given location. Version names sort chronologically."""

    def __init__(
        self, spark: SparkSession, location: str, partition_column: str | None
    ):
        self.original = Folder(spark, location)
        self._all = self.original.subfolder(VERSIONS_FOLDER)
        self._partition_column = partition_column

    def new(self) -> Folder:
        return self._all.subfolder(f"{time.time_ns():020}-{uuid4().hex[:8]}")

    def begin_swap(self, version: Folder) -> None:
        self._all.touch(version.name + _BEGUN)

    def end_swap(self, version: Folder) -> None:
        self._all.touch(version.name + _ENDED)

    def swaps(self) -> list[VersionSwap]:
        """Return all started swaps, oldest first."""
        entries = self._all.entries()
        started = sorted(
            name.removesuffix(_BEGUN) for name in entries if name.endswith(_BEGUN)
        )
        return [
            VersionSwap(self._all.subfolder(name), entries.get(name + _ENDED))
            for name in started
        ]

    def unused(self) -> list[Folder]:
        """Return unpublished versions, which are either still being written or abandoned."""
        entries = self._all.entries()
        folders = (name for name in entries if not name.endswith((_BEGUN, _ENDED)))
        return [
            self._all.subfolder(name)
            for name in folders
            if name + _BEGUN not in entries
        ]

    def partitions_in(self, version: Folder) -> dict[str, str]:
        """Return the path of each partition in a version or in the original table location."""
        if self._partition_column is None:
            return {WHOLE_TABLE: version.path}
        prefix = f"{self._partition_column}="
        names = (name for name in version.entries() if name.startswith(prefix))
        return {name.removeprefix(prefix): f"{version.path}/{name}" for name in names}

    def latest_folders(self) -> dict[str, str]:
        """Return the latest location of each partition."""
        folders = self.partitions_in(self.original)
        for swap in self.swaps():
            folders |= self.partitions_in(swap.version)
        return folders
