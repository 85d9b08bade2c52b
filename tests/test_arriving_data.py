"""Test that streaming results are independent of input batching, arrival order and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lintel.boosting.settings import Settings
from lintel.operators import lookups
from lintel.plans import streams, streams_sql
from lintel.plans.homes import Homes
from lintel.plans.models import Setup
from lintel.storage import Folder
from tests.support import assert_same_rows, read, run_sql


class IncrementalInput:
    """A copy of the input tables in which one table is delivered in randomly ordered batches."""

    def __init__(self, source_dir: str, folder: Path, table: str, n_parts: int) -> None:
        filename = f"{table}.parquet"
        self.data_dir = str(
            shutil.copytree(
                source_dir, folder / "data", ignore=shutil.ignore_patterns(filename)
            )
        )
        self._target = folder / "data" / filename
        self._rows = pq.read_table(f"{source_dir}/{filename}")
        self._target.mkdir()
        self._parts = np.array_split(
            np.random.default_rng(1).permutation(len(self._rows)), n_parts
        )

    def deliver(self) -> None:
        pq.write_table(
            self._rows.take(self._parts.pop()),
            self._target / f"part-{len(self._parts)}.parquet",
        )

    def empty_delivered_files(self) -> None:
        for part_file in self._target.iterdir():
            pq.write_table(self._rows[:0], part_file)


def inject_failure_after_writes(monkeypatch, n_writes: int) -> None:
    """Make the job fail immediately after `n_writes` table writes."""
    write_table = Folder.write_table
    written_tables = []

    def write_then_fail(folder, name, df):
        written_tables.append(write_table(folder, name, df))
        if len(written_tables) == n_writes:
            raise RuntimeError("stopped on purpose")
        return written_tables[-1]

    monkeypatch.setattr(Folder, "write_table", write_then_fail)


def test_csv_lines_are_buffered_until_header_and_loaded_once(
    spark, rough_dir, tmp_path, monkeypatch
):
    source = IncrementalInput(rough_dir, tmp_path, "home_csv_lines", n_parts=3)
    out = Homes(spark, source.data_dir).output("stream_ingest_csv", None)
    source.deliver()
    streams.stream_ingest_csv(spark, source.data_dir)
    assert not (out / "delivered").read_table("waiting").isEmpty()
    source.deliver()
    inject_failure_after_writes(monkeypatch, 3)
    with pytest.raises(Exception, match="stopped on purpose"):
        streams.stream_ingest_csv(spark, source.data_dir)
    source.deliver()
    expected = run_sql(rough_dir, streams_sql.STREAM_INGEST_CSV)
    assert_same_rows(streams.stream_ingest_csv(spark, source.data_dir), expected)
    assert (out / "delivered").read_table("rows").count() == sum(
        expected["n_loaded"].to_pylist()
    )
    assert (out / "delivered").read_table("quarantine").count() == sum(
        expected["n_rejected"].to_pylist()
    )


def test_feed_versions_are_deduplicated_across_restarts(
    spark, rough_dir, tmp_path, monkeypatch
):
    # Force a stream-static join for neighborhoods, as used for high-cardinality columns.
    monkeypatch.setattr(lookups, "INLINE_ENTRIES", (0, 40))
    source = IncrementalInput(rough_dir, tmp_path, "home_feed", n_parts=2)
    for _ in range(2):
        source.deliver()
        features_df = streams.stream_prepare_feed(spark, source.data_dir)
    assert_same_rows(features_df, run_sql(rough_dir, streams_sql.STREAM_PREPARE_FEED))


def test_feed_is_scored_incrementally_without_rereading_or_retraining(
    spark, rough_dir, tmp_path, monkeypatch
):
    def score_feed():
        config = Setup(Settings(n_trees=2, max_depth=1))
        return streams.stream_score_feed(spark, source.data_dir, setup=config)

    source = IncrementalInput(rough_dir, tmp_path, "home_feed", n_parts=2)
    source.deliver()
    score_feed()
    monkeypatch.delattr(streams, "fit_final")
    source.empty_delivered_files()
    source.deliver()
    inject_failure_after_writes(monkeypatch, 1)
    with pytest.raises(Exception, match="stopped on purpose"):
        score_feed()
    feed = read(rough_dir, "home_feed").sort_values(
        ["changed_at", "feed_id"], na_position="first"
    )
    latest_feed_ids = feed.groupby("id").feed_id.last()
    assert_same_rows(score_feed().select("id", "feed_id"), latest_feed_ids.items())
