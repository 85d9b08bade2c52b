"""Helpers for tokenizers that run in Python workers."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lintel.llm.columns import text_or_empty

MAX_VOCABULARY_BYTES = 64 * 2**20
BATCH_BYTES = 4 * 2**20
CACHE_BITS = 21
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(
    spark: SparkSession,
    path: str,
    factory: Callable[[bytes], Built],
    validator: Callable[[bytes], object] | None = None,
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a getter for `factory(content)`, cached per worker.

    The file only needs to exist on the driver. `factory` runs there first so that an invalid file
    fails before any task starts. Pass `validator` to run a cheaper check instead.
    """
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    content = Path(path).read_bytes()
    (validator or factory)(content)
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_or_build


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the `doc_id` and `text` columns that tokenization tasks take as input."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about `BATCH_BYTES` of text to bound task memory."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[text_col]).to_numpy()) // BATCH_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def merge_pairs(text: str, get_rank: Callable[[str, str], float]) -> list[str]:
    """Byte-pair encode a short text by repeatedly merging the leftmost lowest-ranked pair."""
    parts = list(text)
    ranks = [get_rank(*pair) for pair in pairwise(parts)]
    while ranks and (min_rank := min(ranks)) < math.inf:
        idx = ranks.index(min_rank)
        parts[idx] += parts.pop(idx + 1)
        del ranks[idx]
        if idx > 0:
            ranks[idx - 1] = get_rank(parts[idx - 1], parts[idx])
        if idx < len(ranks):
            ranks[idx] = get_rank(parts[idx], parts[idx + 1])
    return parts


class VectorizedCache:
    """Applies a function to arrays of non-negative integers, memoized in a fixed-size cache."""

    def __init__(self, compute: Callable[[int], int]):
        self._compute = compute
        self._keys = np.full(2**CACHE_BITS, -1, np.int64)
        self._values = np.zeros(2**CACHE_BITS, np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        values = self._values.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.fromiter(
                map(self._compute, new_keys.tolist()), np.int64, len(new_keys)
            )
            values[misses] = computed[inverse]
            new_slots, first_idx = np.unique(self._slots(new_keys), return_index=True)
            self._keys[new_slots], self._values[new_slots] = (
                new_keys[first_idx],
                computed[first_idx],
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - CACHE_BITS)).view(
            np.int64
        )
