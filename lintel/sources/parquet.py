"""Input tables stored as `NAME.parquet`, each a single file or a folder of files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from lintel.storage import Folder


def table_exists(folder: Folder, name: str) -> bool:
    """Return whether the table exists in the folder."""
    return folder.has(f"{name}.parquet")


def read_table(folder: Folder, name: str) -> DataFrame:
    """Read the table as a batch DataFrame."""
    return folder.read_table(f"{name}.parquet")


def read_table_stream(
    folder: Folder, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream of existing and newly added files."""
    # The file source accepts a single file only as a glob pattern, which also works for a folder.
    pattern = escape_glob(folder.child(name)) + ".{parquet}"
    reader = folder.spark.readStream.schema(read_table(folder, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def compute_fingerprint(
    folder: Folder, table_names: Iterable[str], settings: object = None
) -> str:
    """Return a short hash of the folder path, the named tables' file metadata and the settings."""
    entries = (
        f"{name}.{extension}"
        for name in table_names
        for extension in ("parquet", "csv")
    )
    files = [folder.files(entry) for entry in entries if folder.has(entry)]
    state = repr((folder.path.rstrip("/"), files, settings))
    return hashlib.sha256(state.encode()).hexdigest()[:16]
