"""Tests for virtual-slot sharding and slot map rebalancing."""

import numpy as np

from lintel.llm.sharding import SlotMap, assign_shards, rebalance_slot_map, write_shards
from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tests.support import assert_same_rows


def assert_contiguous_positions(assignments) -> None:
    for _, positions in assignments.groupby("shard").position:
        assert sorted(positions) == list(range(len(positions)))


def test_shards_are_balanced_and_adding_a_shard_moves_little_data(spark, out):
    # A third of the rows have identical text.
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'copy', repeat('é', int(id * id % 701))) AS text",
    )
    initial, rerun, resharded = (
        assign_shards(documents_df, n_shards, out)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for n_shards in (8, 8, 9)
    )
    for assignments, n_shards in ((initial, 8), (resharded, 9)):
        loads = assignments.groupby("shard")["size"].sum()
        assert (
            list(loads.index) == list(range(n_shards))
            and loads.max() < 1.005 * loads.min()
        )
        assert_contiguous_positions(assignments)
    assert initial.equals(rerun)
    assert (
        initial["size"][initial.shard != resharded.shard].sum()
        < 1.2 * initial["size"].sum() / 9
    )
    assert (SlotMap.load(out, 1).n_shards, SlotMap.load(out).version) == (8, 2)


def test_removing_a_shard_reassigns_only_its_slots():
    sizes = np.random.default_rng(12).integers(0, 1000, 2000)
    initial_map = rebalance_slot_map(SlotMap(0, 0, [-1] * 2000), sizes, 5)
    moved = (
        np.array(rebalance_slot_map(initial_map, sizes, 4).shards) != initial_map.shards
    )
    assert set(np.array(initial_map.shards)[moved]) == {4}


def test_assigns_and_writes_all_edge_case_rows(spark, out):
    rows = make_edge_case_rows()
    write_shards(
        assign_shards(make_corpus_df(spark, rows), 3, out), out.child("shards")
    )
    written_df = out.read_table("shards")
    expected = [(*row, "row", len((row[1] or "").encode()) + 8) for row in rows]
    assert_same_rows(written_df.select("doc_id", "text", "row", "size"), expected)
    assert_contiguous_positions(written_df.toPandas())
