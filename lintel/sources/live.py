"""Mutable Parquet tables with atomic commits, so an interrupted write cannot corrupt them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lintel.operators.versions import get_latest_versions, split_by_keys
from lintel.storage import Folder

MANIFEST = "current.json"

# Compaction skips a leading part that exceeds this multiple of the total size of all later parts.
TIER_RATIO = 2


class LiveTable:
    """A table that is overwritten atomically and stays readable while the next snapshot is built.

    New rows are written to a new numbered part, then committed by a single rename of the manifest.
    A retired part is retained for in-flight readers until another part is retired. It is then
    deleted if this instance wrote it; parts written by earlier runs are never touched.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._written: set[str] = set()
        self._retired: set[str] = set()

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self.folder.has(MANIFEST)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self._parts())

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`."""
        self._publish(rows, beside=[])

    def _parts(self) -> list[str]:
        return self.folder.read_json(MANIFEST)["parts"] if self.exists() else []

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.folder.read_json(MANIFEST)["schema"])
        return self.folder.spark.read.schema(schema).parquet(
            *map(self.folder.child, parts)
        )

    def _publish(self, rows: DataFrame, beside: Sequence[str]) -> None:
        active_parts = self._parts()
        new_part = f"rows-{int(active_parts[-1].removeprefix('rows-')) + 1 if active_parts else 0}"
        self.folder.write_table(new_part, rows)
        self._written.add(new_part)
        self.folder.write_json(
            MANIFEST, {"parts": [*beside, new_part], "schema": rows.schema.jsonValue()}
        )
        if retired_parts := set(active_parts).difference(beside):
            for name in self._retired & self._written:
                self.folder.discard(name)
            self._retired = retired_parts


class KeyedTable(LiveTable):
    """A merge-on-read table that exposes the row with the highest version for each key.

    An upsert writes only the incoming rows and periodically compacts them with the latest small
    parts, so each row is rewritten a logarithmic number of times. Reads resolve the latest version
    without shuffling rows whose key appears only in the first part. Upserts are idempotent and may
    arrive out of order, so a stream can replay a batch after a restart.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        version: Sequence[str],
        max_parts: int = 16,
    ) -> None:
        super().__init__(folder)
        self.keys = keys
        self.version = version
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        base_part, *delta_parts = self._parts()
        if not delta_parts:
            return self._scan([base_part])
        changes_df = self._scan(delta_parts)
        matched_df, unmatched_df = split_by_keys(
            self._scan([base_part]), changes_df, self.keys
        )
        return unmatched_df.union(
            get_latest_versions(matched_df.union(changes_df), self.keys, self.version)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and update existing keys where the incoming version is newer."""
        retained_parts = parts = self._parts()
        if len(parts) >= self.max_parts:
            sizes = [
                sum(size for _, size, _ in self.folder.files(part)) for part in parts
            ]
            is_large = (
                size > TIER_RATIO * sum(sizes[n:])
                for n, size in enumerate(sizes[:-1], 1)
            )
            retained_parts = parts[: len(list(takewhile(bool, is_large)))]
            rows = self._scan(parts[len(retained_parts) :]).unionByName(rows)
        self._publish(
            get_latest_versions(rows, self.keys, self.version), beside=retained_parts
        )

    def compact(self) -> None:
        """Compact the table into a single part that any Parquet reader can read directly."""
        if len(self._parts()) > 1:
            self.replace(self.read())
