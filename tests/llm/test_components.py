"""Tests for connected components on small and large edge sets."""

import random

from lintel.llm import components
from lintel.runtime import small_table
from lintel.storage import scratch
from tests.support import assert_same_rows


def count_stored_tables_for_chain(spark, n_nodes: int) -> int:
    chain = random.Random(4).sample(range(n_nodes), n_nodes)
    tables = []
    edges_df = small_table(spark, zip(chain, chain[1:]), "a BIGINT, b BIGINT")
    with scratch(spark) as store:
        actual = components.connected_components(
            edges_df, lambda df: tables.append(df) or store(df)
        )
        assert_same_rows(actual, [(node, 0) for node in range(1, n_nodes)])
    return len(tables)


def test_small_graph_requires_few_queries(spark):
    assert count_stored_tables_for_chain(spark, 60) <= 4


def test_graph_spanning_multiple_tasks_is_merged_iteratively(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    assert count_stored_tables_for_chain(spark, 60) > 4
