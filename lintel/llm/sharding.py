"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record always hashes to the same slot. Rebalancing updates only the small slot map, so when the
corpus or the shard count changes, only records in reassigned slots move to another shard.
"""

from __future__ import annotations

import heapq
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from lintel.llm.columns import text_or_empty
from lintel.runtime import small_table
from lintel.storage import Folder

N_SLOTS = 8192
# Capped because the slot map, one row per slot, is collected to the driver and broadcast.
MAX_SLOTS = 2**20
RECORD_OVERHEAD = 8

# Rebalance until the largest and smallest shards differ by at most this fraction of the mean size.
BALANCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map, where `shards[slot]` is the shard assigned to a virtual slot."""

    version: int
    n_shards: int
    shards: list[int]

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> SlotMap | None:
        """Load the given version (default: latest), or return None if the folder has no slot map."""
        filenames = [name for name in folder.names() if name.startswith("slots-")]
        if not filenames:
            return None
        return cls(
            **folder.read_json(
                _slot_map_filename(version) if version else filenames[-1]
            )
        )

    def save(self, folder: Folder) -> None:
        """Write this version to its own JSON file, preserving earlier versions."""
        folder.write_json(_slot_map_filename(self.version), asdict(self))


def assign_shards(
    documents: DataFrame, n_shards: int, slot_map_folder: Folder, n_slots: int = N_SLOTS
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard`, `position` (0-based within the shard) and `map_version`.

    The latest map in `slot_map_folder` is rebalanced for the input and saved as a new version if it
    changes. `n_slots` applies only when creating the first map. A row's size is the UTF-8 byte
    length of its text plus 8.

    Null text counts as zero bytes, and long texts are never split. The slot is a hash of `doc_id`,
    or of the text if `doc_id` is null. Rows with duplicate ids get consecutive positions. Existing
    columns named like the added ones are overwritten, and empty input yields an empty result.
    """
    previous_map = SlotMap.load(slot_map_folder)
    n_slots = len(previous_map.shards) if previous_map else n_slots
    if not 0 < n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"{n_shards} shards of {n_slots} slots are out of range")
    slotted_df = documents.drop("shard", "position", "map_version").withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD,
            "virtual_slot": _virtual_slot(n_slots),
        }
    )
    slot_sizes, slot_counts = np.zeros((2, n_slots), np.int64)
    slot_totals_df = slotted_df.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, count in slot_totals_df.collect():
        slot_sizes[slot], slot_counts[slot] = size, count

    current_map = rebalance_slot_map(
        previous_map or SlotMap(0, 0, [-1] * n_slots), slot_sizes, n_shards
    )
    if current_map != previous_map:
        current_map.save(slot_map_folder)

    slot_rows, shard_offsets = [], [0] * n_shards
    for slot, shard in enumerate(current_map.shards):
        slot_rows.append((slot, shard, shard_offsets[shard], current_map.version))
        shard_offsets[shard] += int(slot_counts[slot])
    schema = "virtual_slot int, shard int, position long, map_version int"
    slot_offsets_df = broadcast(small_table(documents.sparkSession, slot_rows, schema))
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return slotted_df.join(slot_offsets_df, "virtual_slot", "left").withColumn(
        "position", col("position") + row_number().over(slot_window) - 1
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard and sorted by position."""
    partitioned_df = assigned_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance_slot_map(
    previous_map: SlotMap, slot_sizes: np.ndarray, n_shards: int
) -> SlotMap:
    """Rebalance the map for the given slot sizes, keeping the same version if nothing changes.

    Unassigned slots are assigned greedily, largest first, to the least-loaded shard. Slots then
    move one at a time from more heavily loaded shards to the least-loaded one while that reduces
    the skew.
    """
    shards = np.array(previous_map.shards)
    is_assigned = (shards >= 0) & (shards < n_shards)
    # Add one byte per slot so that empty slots are distributed evenly for future records.
    weights = slot_sizes + 1
    loads = np.bincount(shards[is_assigned], weights[is_assigned], n_shards).astype(
        float
    )
    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        shard = shards[slot] = load_heap[0][1]
        loads[shard] += weights[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while np.ptp(loads) > BALANCE_TOLERANCE * loads.mean():
        target_shard = loads.argmin()
        # Each move's gain is half the resulting reduction in the sum of squared loads.
        gains = weights * (loads[shards] - loads[target_shard] - weights)
        if gains.max() <= 0:
            break
        source_shard = shards[np.where(gains > 0, loads[shards], -1).argmax()]
        slot = np.where(shards == source_shard, gains, 0).argmax()
        loads[source_shard] -= weights[slot]
        loads[target_shard] += weights[slot]
        shards[slot] = target_shard

    is_unchanged = (n_shards, shards.tolist()) == (
        previous_map.n_shards,
        previous_map.shards,
    )
    return (
        previous_map
        if is_unchanged
        else SlotMap(previous_map.version + 1, n_shards, shards.tolist())
    )


def _virtual_slot(n_slots: int) -> Column:
    doc_id = col("doc_id").cast("long")
    key_hash = when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id))
    return pmod(key_hash, lit(n_slots)).cast("int")


def _slot_map_filename(version: int) -> str:
    return f"slots-{version:08d}.json"
