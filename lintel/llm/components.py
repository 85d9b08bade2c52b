"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from lintel.storage import Store

LINKS_PER_TASK = 250_000

# Large-star/small-star rounds per query when all edges fit in a single task.
STEPS_AT_ONCE = 4


def connected_components(links_df: DataFrame, store: Store) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `root`, the smallest reachable node.

    Roots themselves get no row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until only stars remain, in a number of rounds roughly logarithmic in the longest path. The edge
    count never grows. Both sides of each join are materialized, so Spark can split the skewed
    partition of a large star.
    """
    directed_df = links_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = store(directed_df.filter("node != root").distinct())
    n_tasks = 1 + edges_df.count() // LINKS_PER_TASK
    if n_tasks == 1:
        return _connected_components_single_partition(edges_df, store)
    while True:
        symmetric_df = edges_df.union(edges_df.select("root", "node"))
        neighbor_stats_df = symmetric_df.groupBy("node").agg(
            F.min("root").alias("low"), count("*").alias("n")
        )
        neighbor_stats_df = store(neighbor_stats_df.coalesce(n_tasks))
        if neighbor_stats_df.filter("low < node AND n > 1").isEmpty():
            return edges_df
        large_star_df = edges_df.join(
            neighbor_stats_df.selectExpr("node AS root", "low"), "root"
        ).select("node", least("root", "low").alias("root"))
        min_root_df = store(
            large_star_df.groupBy("node")
            .agg(F.min("root").alias("low"))
            .coalesce(n_tasks)
        )
        small_star_df = large_star_df.join(min_root_df, "node").selectExpr(
            "IF(root = low, node, root) AS node", "low AS root"
        )
        edges_df = store(small_star_df.distinct().coalesce(n_tasks))


def _connected_components_single_partition(
    edges_df: DataFrame, store: Store
) -> DataFrame:
    """Run the same steps with window functions, to avoid join overhead on small graphs."""
    symmetric_expr = (
        "inline(array(struct(node, root), struct(root AS node, node AS root)))"
    )
    while True:
        edges_df = edges_df.coalesce(1)
        for _ in range(STEPS_AT_ONCE):
            edges_df = (
                edges_df.selectExpr(symmetric_expr)
                .withColumn("low", F.min("node").over(Window.partitionBy("root")))
                .filter("node > root")
                .select("node", least("root", "low").alias("root"))
                .withColumn("low", F.min("root").over(Window.partitionBy("node")))
                .selectExpr("IF(root = low, node, root) AS node", "low AS root")
            )
        edges_df = store(edges_df.distinct())
        symmetric_df = edges_df.coalesce(1).selectExpr(symmetric_expr)
        neighbor_stats_df = symmetric_df.groupBy("node").agg(
            F.min("root").alias("low"), count("*").alias("n")
        )
        if neighbor_stats_df.filter("low < node AND n > 1").isEmpty():
            return edges_df
