"""Shared storage for checkpoints, output tables and small state files.

All I/O uses the Hadoop FileSystem API, so a location can be local, HDFS or an object store, and
written data survives executor loss.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.runtime import run_concurrently, configured

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Folder:
    """A storage location for a job's named tables and state files.

    Writes only overwrite the named child entry, never the folder itself.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.child(name))

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        if not name or name in (".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry in a folder")
        return f"{self.path.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        file_system, path = self._resolve(self.child(name))
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve(self.path)
        if not file_system.exists(path):
            return []
        entry_names = (
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def files(self, name: str) -> list[tuple[str, int, int]]:
        """List (path, size, mtime) for a file, or recursively for a folder's non-hidden files."""
        file_system, path = self._resolve(self.child(name))
        file_stats = []
        stack = [file_system.getFileStatus(path)]
        while stack:
            status = stack.pop()
            path = status.getPath()
            if status.isDirectory():
                children = file_system.listStatus(path)
                stack += [
                    entry
                    for entry in children
                    if not entry.getPath().getName().startswith(("_", "."))
                ]
            else:
                file_stats.append(
                    (path.toString(), status.getLen(), status.getModificationTime())
                )
        return sorted(file_stats)

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries the caller created in the current run."""
        file_system, path = self._resolve(self.child(name))
        file_system.delete(path, True)

    def has_table(self, name: str) -> bool:
        """Return whether the table has a `_SUCCESS` marker from a completed write."""
        return (self / name).has("_SUCCESS")

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the Parquet table and read it back, which truncates the lineage."""
        rows.write.mode("overwrite").parquet(self.child(name))
        return self.read_table(name, rows.schema)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with `write_table`."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.child(name))

    def write_json(self, name: str, state: Any) -> None:
        """Overwrite a small state file with a single rename, so readers never see a partial write."""
        file_system, temp_path = self._resolve(
            self.child(f"_{name}.{uuid.uuid4().hex}")
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(state, allow_nan=False).encode())
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, self._resolve(self.child(name))[1], options)

    def read_json(self, name: str) -> Any:
        """Read a state file written by `write_json`."""
        file_system, path = self._resolve(self.child(name))
        if not file_system.exists(path):
            raise FileNotFoundError(self.child(name))
        stream = file_system.open(path)
        try:
            return json.loads(
                self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            )
        finally:
            stream.close()

    def _resolve(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lintel-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_run_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique subfolder of the shared folder for this run."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which queries delete their shuffle files as soon as they finish."""
    return configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def stored(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame as a new table in shared storage and clean up its shuffle files.

    Unlike a checkpoint, the table has accurate size statistics and supports column pruning. Joins
    therefore broadcast it only if it is small; otherwise adaptive execution splits its skewed keys.
    """
    spark = rows.sparkSession
    with shuffle_cleanup(spark):
        return (folder or get_shared_folder(spark)).write_table(
            f"table-{uuid.uuid4().hex}", rows
        )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield `stored` bound to a temporary folder for intermediate tables, deleted on exit."""
    shared_folder = get_shared_folder(spark)
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield partial(stored, folder=shared_folder / name)
    finally:
        shared_folder.discard(name)


@contextmanager
def revisions(spark: SparkSession) -> Iterator[Store]:
    """Like `scratch`, for an iteratively updated table: each write deletes the previous revision."""
    shared_folder = get_shared_folder(spark)
    name = f"scratch-{uuid.uuid4().hex}"
    folder = shared_folder / name
    revision_counter = count()

    def write_revision(rows: DataFrame) -> DataFrame:
        revision = next(revision_counter)
        revision_df = stored(rows, folder / f"revision-{revision}")
        if revision:
            folder.discard(f"revision-{revision - 1}")
        return revision_df

    try:
        yield write_revision
    finally:
        shared_folder.discard(name)
