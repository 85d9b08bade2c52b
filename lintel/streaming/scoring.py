"""Streaming feature preparation and scoring of versioned records with a saved recipe and model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lintel.operators.preparation import Preparation
from lintel.sources.live import KeyedTable
from lintel.storage import Folder
from lintel.streaming.runner import build_checkpointed_writer


def build_feature_writer(
    versions_df: DataFrame,
    recipe: Preparation,
    version_key: str,
    passthrough_cols: Sequence[str],
    folder: Folder,
) -> DataStreamWriter:
    """Build a writer that appends one row per distinct version to the folder's `features` table.

    The watermark is deliberately omitted: late versions must be kept and late duplicates dropped.
    """
    features_df = recipe.matrix(
        versions_df.dropDuplicates([version_key]), [version_key, *passthrough_cols]
    )
    return (
        build_checkpointed_writer(features_df, folder)
        .format("parquet")
        .option("path", folder.child("features"))
    )


def build_score_writer(
    versions_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    scores_table: KeyedTable,
) -> DataStreamWriter:
    """Build a writer that upserts the score of each key's latest version into `scores_table`.

    `score_fn` must preserve the key and version columns. The table resolves the latest version
    itself, so the streaming query is stateless.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scores_table.upsert(score_fn(batch_df))

    return build_checkpointed_writer(versions_df, scores_table.folder).foreachBatch(
        upsert_batch
    )
