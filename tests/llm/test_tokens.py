"""Tests for token counts, SentencePiece ids and sequence packing against reference tokenizers."""

import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lintel.llm import packing, token_counts
from lintel.llm.pieces import PieceModel, decode_documents, encode_documents
from lintel.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY, PIECE_MODEL
from lintel.llm.workers import resolve_vocabulary_path
from lintel.runtime import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_edge_case_rows,
    generate_delimiter_texts,
)
from tests.support import assert_same_rows

# In these texts, each chunk's initial tokenizer state depends on all of the preceding text.
PERIODIC_TEXTS = [
    "x" + "ab" * 3000,
    " " * 3001 + "b",
    "=" * 2777,
    "q" + "abcdefg" * 500,
    "a" + "1" * 999,
]


def test_token_counts_match_reference_tokenizer(spark):
    path = resolve_vocabulary_path(COUNTING_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    short_texts = generate_delimiter_texts(1500)
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            *PERIODIC_TEXTS,
            *short_texts,
            "".join(short_texts),
            "a" * token_counts.CHUNK,
        ]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for doc_id, text in rows
    ]
    assert_same_rows(
        token_counts.count_tokens(make_corpus_df(spark, rows), path), expected
    )


def test_state_cache_eviction_does_not_change_counts(monkeypatch):
    content = Path(resolve_vocabulary_path(COUNTING_VOCABULARY)).read_bytes()
    transducer = token_counts.CountingTransducer(content)
    texts = generate_delimiter_texts(50)
    expected = transducer.count(texts).tolist()
    monkeypatch.setattr(token_counts, "KEPT_ENTRIES", 0)
    assert transducer.count(texts[::-1]).tolist() == expected[::-1]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            make_corpus_df(spark, []), resolve_vocabulary_path(PACKING_VOCABULARY)
        )


def test_packing_loads_tokenizer_only_on_executors(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(packing, "Tokenizer", None)
    packing.tokenize_pieces(
        make_corpus_df(spark, []), resolve_vocabulary_path(PACKING_VOCABULARY), 8, 1
    )
    (tmp_path / "other.json").write_text('{"words": []}')
    with pytest.raises(ValueError, match="no tokenizer"):
        packing.tokenize_pieces(
            make_corpus_df(spark, []), str(tmp_path / "other.json"), 8, 1
        )


def test_encode_and_decode_match_sentencepiece(spark):
    path = resolve_vocabulary_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    rows = make_edge_case_rows(
        [*EDGE_CASE_TEXTS, *PERIODIC_TEXTS, *generate_delimiter_texts(1000)]
    )
    expected_ids = [reference.encode(text or "") for _, text in rows]
    encoded = encode_documents(make_corpus_df(spark, rows), path, verify=True).toArrow()
    assert_same_rows(
        encoded,
        [
            (doc_id, ids, "▁" not in (text or ""))
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )
    assert_same_rows(
        decode_documents(spark.createDataFrame(encoded), path),
        [
            (doc_id, reference.decode(ids) or "")
            for (doc_id, _), ids in zip(rows, expected_ids)
        ],
    )


def test_decodes_edge_case_ids(spark):
    path = resolve_vocabulary_path(PIECE_MODEL)
    reference = SentencePieceProcessor(model_file=path)
    valid_ids = [[1, 272, 2], [0, 272], [231, 187, 272], [35, 272]]
    rows = [*enumerate(valid_ids), (8, None), (9, [None, -1, 2**40])]
    expected = [
        *enumerate(map(reference.decode, valid_ids)),
        (8, ""),
        (9, reference.decode([0, 0, 0])),
    ]
    ids_df = small_table(spark, rows, "doc_id BIGINT, ids ARRAY<BIGINT>").coalesce(1)
    assert_same_rows(decode_documents(ids_df, path), expected)


def test_unigram_model_selects_highest_scoring_segmentation():
    def encode_field(number: int, payload: bytes) -> bytes:
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Build a synthetic model whose scores sum without floating-point rounding error.
    rng = random.Random(8)
    vocabulary = {"".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(150)}
    piece_protos = b"".join(
        encode_piece(text, -rng.randint(1, 800) / 64) for text in sorted(vocabulary)
    )
    model_proto = (
        encode_piece("<unk>", 0, piece_type=2)
        + piece_protos
        + encode_field(3, encode_field(1, b"identity"))
    )
    samples = ["".join(rng.choices("aabbcc z", k=n % 31)) for n in range(500)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert PieceModel(model_proto).encode(samples).to_pylist() == reference.encode(
        samples
    )


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, COUNTING_VOCABULARY])
def test_packing_round_trips_every_document(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "GROUP_PIECES", 1000)
    path = resolve_vocabulary_path(vocabulary)
    rows = make_edge_case_rows([*EDGE_CASE_TEXTS, *generate_delimiter_texts(1000)])
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, i // 128, i, ids[i : i + 128]) for i in range(0, len(ids), 128)
        ]

    pieces_df = packing.tokenize_pieces(
        make_corpus_df(spark, rows), path, capacity=128, end_id=1
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'y' AS number"), capacity=128
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    n_ids = sum(len(row[3]) for row in expected)
    assert (
        sum(map(len, sequences.values())) == n_ids
        and max(map(len, sequences.values())) == 128
    )
    assert len(sequences) < 1.02 * n_ids / 128


def test_bin_packing_minimizes_sum_of_squares_at_each_step():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(n * n for gap, n in Counter(gaps).items() if 0 < gap < 20)

    lengths, gaps = random.Random(9).choices(range(1, 21), k=300), []
    for length, bin_index, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        gaps += [20] * (20 not in gaps)
        costs = {
            i: (sum_of_squares([*gaps[:i], gap - length, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= length
        }
        assert (
            costs[bin_index] == min(costs.values()) and offset == 20 - gaps[bin_index]
        )
        gaps[bin_index] -= length
