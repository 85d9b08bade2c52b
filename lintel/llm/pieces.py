"""SentencePiece encoding and decoding using a Viterbi search vectorized across words.

For a unigram model, the search maximises the sum of the piece scores. A BPE model has merge ranks
instead, and its encoding is the unique path on which every adjacent pair of pieces is unchanged
when BPE-encoded in isolation. The search allows only those transitions, so it reproduces the
reference token ids for both model types.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from lintel.llm.workers import (
    GOLDEN_RATIO,
    VectorizedCache,
    select_id_and_text,
    split_batches_by_size,
    merge_pairs,
    broadcast_vocabulary,
)

# SentencePiece format constants: the space symbol, model types, piece types, and the score
# penalty for an unknown character relative to the lowest-scoring piece.
SPACE_SYMBOL = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNKNOWN_PENALTY = 10

# Batch size limits: characters per Viterbi search and rows per decode call.
SEARCH_BATCH_CHARS = 2**17
DECODE_BATCH_ROWS = 1024
PAIR_HASH_BITS = 24


def encode_documents(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Tokenize each document and return its `doc_id` and token `ids`, without BOS or EOS tokens.

    If `verify` is set, the ids are decoded and `round_trip` reports whether the result matches the
    input text. It is false when the model's normalisation is lossy, as it is for U+2581.

    Null or empty text yields no ids, and long texts and words are never truncated. Ties between
    paths are broken in favour of the longest final piece. Rows are processed independently, even
    with null or duplicate ids. Other columns are ignored, and empty input yields an empty result.
    """
    get_model = broadcast_vocabulary(documents.sparkSession, model_path, PieceModel)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            result = {
                "doc_id": batch["doc_id"],
                "ids": get_model().encode(batch["text"].to_pylist()),
            }
            if verify:
                result["round_trip"] = pc.equal(
                    get_model().decode(result["ids"]), batch["text"]
                )
            yield pa.record_batch(result)

    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token `ids` and return its `doc_id` and `text`.

    A null `ids` array yields empty text. Null or out-of-vocabulary ids decode as the unknown piece,
    and each invalid UTF-8 byte as U+FFFD. Rows are otherwise handled as in `encode_documents`.
    """
    get_model = broadcast_vocabulary(encoded_df.sparkSession, model_path, PieceModel)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                chunk = batch.slice(start, DECODE_BATCH_ROWS)
                yield chunk.select(["doc_id"]).append_column(
                    "text", get_model().decode(chunk["ids"])
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    input_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceModel:
    """Vectorized encoder and decoder for a SentencePiece model.

    The `sentencepiece` library is used only for vocabulary lookups and text normalisation.
    """

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        piece_types, model_type, self._has_dummy_prefix = _describe(content)
        if model_type not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces can be read"
            )
        self._pieces = [processor.id_to_piece(i) for i in range(len(piece_types))]
        self._unknown = processor.unk_id()
        vocab = {
            self._pieces[i]: i
            for i, piece_type in enumerate(piece_types)
            if piece_type == NORMAL
        }
        self._longest = max(map(len, vocab))
        piece_hashes = np.array([_hash_piece(piece) for piece in vocab], np.uint64)
        self._keys = np.sort(piece_hashes)
        self._key_ids = np.array(list(vocab.values()), np.int32)[
            np.argsort(piece_hashes)
        ]
        self._byte_ids = np.flatnonzero(np.array(piece_types) == BYTE).astype(np.int32)
        char_pairs = _to_code_points(
            "".join(a + b for piece in vocab for a, b in pairwise(piece))
        )
        self._joinable = np.zeros(2**PAIR_HASH_BITS, bool)
        self._joinable[_hash_char_pairs(char_pairs[::2], char_pairs[1::2])] = True

        # The extra trailing score is for the sentinel id -1, meaning no matching piece.
        self._scores = np.full(len(piece_types) + 1, -np.inf, np.float32)
        self._ranks = {piece: -processor.get_score(i) for piece, i in vocab.items()}
        scores = [
            -rank if model_type == UNIGRAM else 0 for rank in self._ranks.values()
        ]
        self._scores[list(vocab.values())] = scores
        self._scores[self._unknown] = min(scores) - UNKNOWN_PENALTY
        self._may_follow = (
            VectorizedCache(self._stay_apart) if model_type == BPE else None
        )

        special_surfaces = {
            CONTROL: b"",
            UNKNOWN: processor.decode([self._unknown]).encode(),
        }
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else special_surfaces.get(
                    piece_type, piece.replace(SPACE_SYMBOL, " ").encode()
                )
            )
            for piece, piece_type in zip(self._pieces, piece_types)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids, splitting words between characters that no piece spans."""
        normalised = [self._library.normalize(text) for text in texts]
        text_offsets = np.cumsum([0, *map(len, normalised)])
        code_points = _to_code_points("".join(normalised))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[
            _hash_char_pairs(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(code_points)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_by_word.values.to_numpy()
        offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        repeated_unknowns = (
            np.flatnonzero((ids[1:] == self._unknown) & (ids[:-1] == self._unknown)) + 1
        )
        repeated_unknowns = np.setdiff1d(repeated_unknowns, offsets)
        offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, repeated_unknowns)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = []
        for raw, (start, end) in zip(joined.to_pylist(), pairwise(offsets)):
            non_control_ids = (
                i for i in map(int, ids[start:end]) if not self._library.is_control(i)
            )
            if (
                raw
                and self._has_dummy_prefix
                and self._pieces[next(non_control_ids)].startswith(SPACE_SYMBOL)
            ):
                raw = raw[1:]
            try:
                texts.append(raw.decode())
            except UnicodeDecodeError:
                escaped = raw.decode(errors="surrogateescape")
                texts.append(re.sub("[\udc80-\udcff]", "�", escaped))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy() // 4
        word_offsets = np.append(0, np.cumsum(lengths))
        code_points = np.frombuffer(words.buffers()[2] or b"", "<u4", word_offsets[-1])
        ids_by_end = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            starts = word_offsets[:-1][lengths == length]
            batch_size = max(SEARCH_BATCH_CHARS // length, 1)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                ids_by_end[positions] = self._viterbi(code_points[positions])
        is_unknown = ids_by_end == self._unknown
        id_counts = (ids_by_end >= 0).astype(np.int32)
        if len(self._byte_ids):
            unknown_chars = code_points[is_unknown]
            id_counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
        ids = np.repeat(ids_by_end, id_counts)
        if len(self._byte_ids):
            utf8_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        offsets = np.append(0, np.cumsum(id_counts))[word_offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return the best-path piece id ending at each character, or -1. Each column is a word."""
        length, n_words = words.shape
        lattice = self._lattice(words)
        word_idx = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words), np.float32)
        last_ids = np.full((length + 1, n_words), self._unknown, np.int64)
        backpointers = np.zeros((length + 1, n_words), np.int64)
        for end in range(1, length + 1):
            min_start = max(end - self._longest, 0)
            candidate_ids = lattice[end - 1, min_start - end :]
            path_scores = best_scores[min_start:end] + self._scores[candidate_ids]
            if self._may_follow:
                has_piece = candidate_ids >= 0
                is_allowed = self._may_follow(
                    last_ids[min_start:end][has_piece] << 32 | candidate_ids[has_piece]
                )
                path_scores[has_piece] = np.where(
                    is_allowed, path_scores[has_piece], -np.inf
                )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                path_scores[best_idx, word_idx],
                candidate_ids[best_idx, word_idx],
            )
            backpointers[end] = min_start + best_idx
        ids_by_end = np.full(words.shape, -1, np.int32)
        ends = np.full(n_words, length)
        while len(word_idx):
            ids_by_end[ends - 1, word_idx] = last_ids[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return ids_by_end

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice: [i, -k, word] is the id of the length-k piece ending at i, or -1."""
        max_width = min(len(words), self._longest)
        lattice = np.full((len(words), max_width, words.shape[1]), -1, np.int32)
        hashes = np.ones((len(words) + 1, words.shape[1]), np.uint64)
        for width in range(1, max_width + 1):
            hashes = hashes[:-1] * GOLDEN_RATIO + words[width - 1 :]
            idx = np.searchsorted(self._keys[:-1], hashes)
            lattice[width - 1 :, -width] = np.where(
                self._keys[idx] == hashes, self._key_ids[idx], -1
            )
        lattice[:, -1][lattice[:, -1] < 0] = self._unknown
        return lattice

    def _stay_apart(self, packed_pair: int) -> bool:
        pieces = [
            self._pieces[i] for i in divmod(packed_pair, 2**32) if i != self._unknown
        ]
        return pieces == merge_pairs(
            "".join(pieces), lambda a, b: self._ranks.get(a + b, math.inf)
        )


def _hash_piece(piece: str) -> int:
    value = 1
    for character in piece:
        value = (value * int(GOLDEN_RATIO) + ord(character)) % 2**64
    return value


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(4099) + second) & np.uint32(2**PAIR_HASH_BITS - 1)


def _describe(content: bytes) -> tuple[list[int], int, bool]:
    """Parse metadata the library does not expose: piece types, model type and dummy-prefix flag."""
    model = _parse_protobuf_fields(content)
    trainer_spec, normalizer_spec = (
        _parse_protobuf_fields(b"".join(model[number])) for number in (2, 3)
    )
    piece_types = [
        [NORMAL, *_parse_protobuf_fields(piece)[3]][-1] for piece in model[1]
    ]
    return (
        piece_types,
        [UNIGRAM, *trainer_spec[3]][-1],
        bool([True, *normalizer_spec[3]][-1]),
    )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
