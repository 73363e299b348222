"""File-based commit log for atomic metadata updates."""

import json

from pyspark.sql import SparkSession

from orderlake import storage
from orderlake.errors import ConcurrentWriteError

# Shard entries into directories of this size so that finding the latest avoids a full listing.
ENTRIES_PER_FOLDER = 1000


class CommitLog:
    """Append-only log of versioned JSON entries. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self.version = 0
        # A crashed writer may have left the last shard without an entry.
        for shard in reversed(storage.list_child_names(spark, root)):
            if latest_file := storage.find_max_matching_name(
                spark, f"{root}/{shard}/*.json"
            ):
                self.version = int(latest_file.removesuffix(".json"))
                break

    def read(self, version: int | None = None) -> dict:
        """Read an entry, defaulting to the latest. Version 0 is the empty initial state."""
        version = self.version if version is None else version
        return (
            json.loads(storage.read_text(self._spark, self._path(version)))
            if version
            else {}
        )

    def append(self, entry: dict) -> None:
        """Append an entry, raising if another writer has committed since this log was opened."""
        if not storage.publish_text(
            self._spark, self._path(self.version + 1), json.dumps(entry)
        ):
            raise ConcurrentWriteError(
                f"{self._root} changed after version {self.version} was read"
            )
        self.version += 1

    def _path(self, version: int) -> str:
        return f"{self._root}/{version // ENTRIES_PER_FOLDER:09d}/{version:012d}.json"
