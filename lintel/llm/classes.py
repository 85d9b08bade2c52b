"""Cluster near duplicates from the links found within tiles, without materializing all pairs.

A tile is a bounded set of items compared by one task. Its summary has one row per linked item, with
the item's link count and the smallest item reachable from it. This preserves both link counts and
connectivity in space linear in the tile size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from lintel.llm.components import connected_components
from lintel.storage import Store

TILE_SUMMARY_SCHEMA = "node long, n_links long, root long"


def summarize_tile_links(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return the link count and component root of each linked node in a tile.

    `left` and `right` are the link endpoints, as indices into `nodes`, which must be ascending.
    A link to a node is weighted by the number of copies it represents, given in `copy_counts`.
    """
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copy_counts[right])
    np.add.at(n_links, right, copy_counts[left])
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    summary = pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]})
    return summary.filter(pa.array(n_links > 0))


def assign_duplicate_classes(
    members_df: DataFrame, summaries_df: DataFrame, store: Store
) -> DataFrame:
    """Replace the `node` and `copies` columns of `members_df` with `n_links` and `class_id`.

    `summaries_df` must be materialized and count each pair of nodes in at most one tile.
    """
    roots_df = connected_components(
        summaries_df.selectExpr("node AS a", "root AS b"), store
    )
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = store(link_counts_df.join(roots_df, "node", "left"))
    return members_df.join(linked_df, "node", "left").select(
        *members_df.drop("node", "copies").columns,
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("class_id"),
    )
