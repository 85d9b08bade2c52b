"""Pack tokenized documents into sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import json
import string
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)
from tokenizers import Tokenizer

from lintel.llm.workers import (
    select_id_and_text,
    split_batches_by_size,
    broadcast_vocabulary,
)
from lintel.storage import stored

ID_BYTES = 4

# Target pieces per packing group, large enough that its last, partly filled sequences waste little.
GROUP_PIECES = 2**15

# Number of words whose token ids a worker caches before clearing the cache.
KEPT_WORDS = 1_000_000


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` offset in the
    document's token ids, its `length`, and the `ids` as little-endian unsigned 32-bit integers.
    `tokenizer_path` must point to a file in the `tokenizers` library's format.

    Null or empty text produces only the end id. Each row is treated as a separate document, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    get_encoder = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, WordEncoder, _validate_tokenizer_file
    )
    end_id_bytes = _serialize_ids([end_id])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            ids = [get_encoder().encode(text) + end_id_bytes for text in texts]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            )

    piece_bytes = capacity * ID_BYTES
    return (
        select_id_and_text(documents)
        .mapInArrow(encode_batches, "doc_id long, ids binary")
        .selectExpr(
            "doc_id",
            f"""posexplode(transform(sequence(1, length(ids), {piece_bytes}),
                                     at -> substring(ids, at, {piece_bytes}))) AS (piece, ids)""",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Pieces must have `doc_id`, `piece` and a `length` from 1 to `capacity`. They are hash
    partitioned into groups of bounded size, each a representative sample of the lengths. The task
    that packs a group receives the lengths but not the token ids. Ties in length are broken by id,
    and duplicate rows are each packed once. Existing `sequence_id` and `offset` columns are
    replaced, and empty input gives empty output.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    indexed_rows = stored(rows.withColumn("number", monotonically_increasing_id()))
    n_groups = 1 + indexed_rows.count() // GROUP_PIECES

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bins, offsets = pack_sum_of_squares(group["length"].to_pylist(), capacity)
        sequence_ids = bins * n_groups + group["group"][0].as_py()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_rows.select("number", "row.doc_id", "row.piece", "row.length")
        .withColumn("group", pmod(xxhash64("doc_id", "piece", "length"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    return indexed_rows.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` and list its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items of the given lengths in order and return the bin and offset of each.

    Let N(g) be the number of open bins with remaining capacity (gap) g. Each item goes into the bin
    that minimises the sum of N(g) squared, which keeps many gap sizes available for exact fits.
    Ties are broken by tightest fit.
    """
    infeasible_cost = 4 * len(lengths) + 4
    # Change in the sum of squares when N(g) is decremented or incremented. An empty bin is always
    # available, and full bins are not counted.
    remove_cost = np.full(capacity + 1, infeasible_cost)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit {capacity} places"
            )
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            bins_by_gap[old_gap].append(n_bins)
            n_bins += 1
        bins_by_gap[new_gap].append(bins_by_gap[old_gap].pop())
        bins[i], offsets[i] = bins_by_gap[new_gap][-1], capacity - old_gap
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                n = len(bins_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * n if n else infeasible_cost
                ), 2 * n + 1
    return bins, offsets


def _validate_tokenizer_file(content: bytes) -> None:
    """Raise ValueError if `content` is not a tokenizer file.

    This avoids loading the tokenizer, because the process would never release its memory.
    """
    keys = json.loads(
        content, object_pairs_hook=lambda pairs: [key for key, _ in pairs]
    )
    if not isinstance(keys, list) or "model" not in keys:
        raise ValueError("the file describes no tokenizer")


class WordEncoder(dict):
    """Encode text as token ids, caching them per word if the tokenizer discards whitespace."""

    def __init__(self, content: bytes):
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " One two,  3\n\n'll\t.\r\x0bfour\x0cfive "
        self._by_word = self._ids(probe) == b"".join(
            map(self._ids, probe.split())
        ) and all(token.split() == [token] for token in added_tokens)
        # Enable fast paths if the tokenizer only lower-cases ASCII letters and splits off a
        # trailing period or comma.
        letters = string.ascii_letters
        self._is_plain = not any(
            token[-1] in f"{letters}.," for token in added_tokens
        ) and all(
            self._ids(letters + punct) == self._model_ids(letters) + self._ids(punct)
            for punct in ".,"
        )

    def encode(self, text: bytes) -> bytes:
        """Return the serialized token ids of UTF-8 encoded text."""
        if not self._by_word:
            return self._ids(text.decode())
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if self._is_plain and word.isalpha():
            ids = (
                self._model_ids(word.decode()) if word.islower() else self[word.lower()]
            )
        elif self._is_plain and word.endswith((b".", b",")) and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._ids(word.decode())
        self[word] = ids
        return ids

    def _model_ids(self, word: str) -> bytes:
        return _serialize_ids(
            [token.id for token in self._model.tokenize(word.lower())]
        )

    def _ids(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
