"""Committed versions of a table written by a stream's micro-batches.

Version ``n`` is written to ``data/<n>-<id>`` and becomes visible only when
``commits/<n>`` names that folder; the marker is written after the data, so
an interrupted batch leaves an unreferenced folder and a replayed batch finds
its marker and does nothing.  A short note (such as the event-time clock)
travels with the marker.  A version may also point at existing immutable
data elsewhere (the starting snapshot), which is then read in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staywatch.session import list_names, path_exists, read_text, write_text


#: Marks a version whose data lives outside the versions folder.
EXTERNAL = "@"
#: Marks a version that holds only what changed since the one before.
DELTA = "delta-"


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    note: str = ""


class CommittedVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, number: int) -> str:
        return f"{self.root}/commits/{number:012d}"

    def numbers(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/commits") if n.isdigit())

    def get(self, number: int) -> Version:
        lines = read_text(self.spark, self._marker(number)).split("\n")
        return Version(number, lines[0], lines[1] if len(lines) > 1 else "")

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def is_committed(self, number: int) -> bool:
        return path_exists(self.spark, self._marker(number))

    def path(self, version: Version) -> str:
        if version.folder.startswith(EXTERNAL):
            return version.folder[len(EXTERNAL):]
        return f"{self.root}/data/{version.folder}"

    def is_external(self, version: Version) -> bool:
        return version.folder.startswith(EXTERNAL)

    def is_delta(self, version: Version) -> bool:
        return version.folder.startswith(DELTA)

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise RuntimeError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(version))

    def commit_external(self, number: int, path: str, note: str = "") -> Version:
        """Make existing, immutable data at ``path`` version ``number`` without copying it."""
        if self.is_committed(number):
            return self.get(number)
        folder = EXTERNAL + path
        write_text(self.spark, self._marker(number), f"{folder}\n{note}")
        return Version(number, folder, note)

    def commit(self, number: int, df: DataFrame, note: str = "", delta: bool = False) -> Version:
        """Write ``df`` as version ``number`` (skipped if already committed)."""
        if self.is_committed(number):
            return self.get(number)
        folder = f"{DELTA if delta else ''}{number}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        write_text(self.spark, self._marker(number), f"{folder}\n{note}")
        return Version(number, folder, note)
