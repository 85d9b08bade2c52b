"""Streaming aggregations that maintain tables of running statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lintel.operators.encode import rank_by_mean, aggregate_target
from lintel.operators.profile import count_missing
from lintel.sources.live import KeyedTable, LiveTable
from lintel.storage import Folder
from lintel.streaming.runner import build_checkpointed_writer


def get_missing_counts_table(folder: Folder, period_col: str) -> KeyedTable:
    """Return the `build_missing_counts_writer` sink, versioned by each period's growing row count."""
    return KeyedTable(folder, keys=[period_col, "col_name"], version=["n_rows"])


def build_missing_counts_writer(
    stream_df: DataFrame, columns: Sequence[str], period_col: str, folder: Folder
) -> DataStreamWriter:
    """Build a writer that upserts missing counts per period. With no watermark, late rows count."""
    table = get_missing_counts_table(folder, period_col)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    counts_df = count_missing(stream_df, columns, by=[period_col])
    return (
        build_checkpointed_writer(counts_df, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def build_ranking_writer(
    stream_df: DataFrame, category_col: str, target_col: str, ranks_table: LiveTable
) -> DataStreamWriter:
    """Build a writer that ranks categories by mean target. State is a count and sum per category."""

    def overwrite_ranks(batch_df: DataFrame, _batch_id: int) -> None:
        ranks_table.replace(rank_by_mean(batch_df, category_col))

    totals_df = aggregate_target(stream_df, [category_col], target_col)
    return (
        build_checkpointed_writer(totals_df, ranks_table.folder)
        .outputMode("complete")
        .foreachBatch(overwrite_ranks)
    )
