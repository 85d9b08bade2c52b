"""Streaming ingestion of CSV deliveries whose lines may arrive out of order."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lintel.runtime import cached, repartition_if_small
from lintel.sources.deliveries import (
    LINE_COLUMNS,
    headers_of,
    parse_lines,
    read_lines,
    rejected_lines,
    tally_lines,
    valid_rows,
)
from lintel.sources.parquet import escape_glob
from lintel.storage import Folder
from lintel.streaming.runner import build_checkpointed_writer

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1000
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


@dataclass(frozen=True)
class DeliveryLoader:
    """Appends valid lines to the typed table `rows` and rejected ones to `quarantine`.

    Each micro-batch overwrites its own `batch_no` partition of each table, so replays are
    idempotent. Headers are persisted for later batches, and lines that arrive before their header
    are buffered until it arrives.
    """

    folder: Folder
    types: Mapping[str, str]
    key: str
    target: str

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build a writer that ingests a stream of lines."""
        return build_checkpointed_writer(
            lines_df.select(*LINE_COLUMNS), self.folder
        ).foreachBatch(self.load_batch)

    def file_writer(self, path: str) -> DataStreamWriter:
        """Build a writer that ingests files arriving in `path` and assigns increasing file IDs."""
        reader = self.folder.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        stream_df = reader.option("maxFilesPerTrigger", FILES_PER_BATCH).load(
            escape_glob(path)
        )

        def load_files(files_df: DataFrame, batch_id: int) -> None:
            # Deduplicate because the source can list a file more than once.
            paths = [escape_glob(row.path) for row in files_df.distinct().collect()]
            lines_df = read_lines(files_df.sparkSession, paths)
            renumbered_df = lines_df.withColumn(
                "file_id", col("file_id") + batch_id * FILES_PER_BATCH
            )
            self.load_batch(renumbered_df.select(*LINE_COLUMNS), batch_id)

        return build_checkpointed_writer(
            stream_df.select("path"), self.folder
        ).foreachBatch(load_files)

    def load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Load a micro-batch together with the lines buffered by the previous batch."""
        folder = Folder(lines_df.sparkSession, self.folder.path)
        partition = f"batch_no={batch_id}"
        if batch_id:
            lines_df = lines_df.union(
                (folder / "waiting").read_table(
                    f"batch_no={batch_id - 1}", lines_df.schema
                )
            )
        new_headers_df = (folder / "headers").write_table(
            partition, headers_of(lines_df)
        )
        headers_df = folder.read_table("headers", new_headers_df.schema).join(
            lines_df.select("file_id").distinct(), "file_id", "left_semi"
        )
        parsed_df = parse_lines(
            repartition_if_small(lines_df),
            headers_df,
            self.types,
            self.key,
            self.target,
        )
        with cached(parsed_df):
            with_header_df = parsed_df.filter("origin IS NOT NULL")
            outputs = {
                "rows": valid_rows(with_header_df),
                "quarantine": rejected_lines(with_header_df),
                "tallies": tally_lines(with_header_df),
                "waiting": parsed_df.filter("origin IS NULL").select(*LINE_COLUMNS),
            }
            for name, df in outputs.items():
                (folder / name).write_table(partition, df)
            if n_buffered := outputs["waiting"].count():
                log.warning(
                    "%d lines in %s wait for a header",
                    n_buffered,
                    folder.child("waiting"),
                )

    def tallies(self) -> DataFrame:
        """Return cumulative counts of loaded, rejected and empty lines per file."""
        counts = (
            F.sum(name).alias(name) for name in ("n_loaded", "n_rejected", "n_empty")
        )
        return (
            self.folder.read_table("tallies").groupBy("file_id", "origin").agg(*counts)
        )
