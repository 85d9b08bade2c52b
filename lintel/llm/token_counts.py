"""Exact token counting for a byte-level BPE tokenizer using a finite-state transducer.

The pre-tokenization rule and merges are compiled into one deterministic transducer over code
points. Each transition outputs the number of tokens it finalizes, so tokens are never materialized.
Texts are split into chunks that are processed in parallel. Each chunk yields a map from entry
states to exit states and counts, and a parallel prefix scan composes the maps of each text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lintel.llm.workers import (
    VectorizedCache,
    select_id_and_text,
    split_batches_by_size,
    merge_pairs,
    broadcast_vocabulary,
)

# Input symbols are Unicode code points plus two sentinels: end of text and special token.
END, SPECIAL = 0x110000, 0x110001
SYMBOL_BITS = 21
SYMBOL_MASK = 2**SYMBOL_BITS - 1

CHUNK = 120
LOOK_BACK = 20

# Above this many cached states and encodings, a worker clears its caches and recompiles on demand.
KEPT_ENTRIES = 1_200_000

# Suffixes that byte-level pre-tokenizers split into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# (character class of the current word, pending bytes whose tokens are not yet final, buffered
# characters that need lookahead to be assigned to a word)
TransducerState = tuple[str, str, str]
START: TransducerState = ("none", "", "")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, the UTF-8 size `n_bytes` and the token count `n_tokens` for each row.

    `tokenizer_path` must be a byte-level BPE file from the `tokenizers` library, and the counts
    match that library's. No special tokens are added; one that appears in the text counts as a
    single token. Null text is treated as empty, and text is never truncated. Rows are processed
    independently, even if their ids are null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    get_transducer = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, CountingTransducer
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = get_transducer().count(batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_id_and_text(documents).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )


class CountingTransducer:
    """Token-counting transducer for one tokenizer. Transitions are compiled lazily on first use."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        _check_supported(config)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._unfinished = {
            token[:n] for token in model["vocab"] for n in range(len(token))
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or r"\A(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._forget()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._states) + len(self._encodings) > KEPT_ENTRIES:
            self._forget()
        padded = [self._symbols(text) for text in texts]
        n_chunks = np.array([len(symbols) // (4 * CHUNK) for symbols in padded])
        chunks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, CHUNK)
        lanes, successors, counts = self._state_maps(chunks)
        # Pointer jumping: each step composes every span of chunks with the next, doubling its length.
        while (active := np.flatnonzero(successors >= 0)).size:
            counts[active] += counts[successors[active]]
            successors[active] = successors[successors[active]]
        return counts[np.searchsorted(lanes, (np.cumsum(n_chunks) - n_chunks) << 32)]

    def _symbols(self, text: str) -> bytes:
        parts = (part.encode("utf-32-le") for part in self._specials.split(text))
        symbols = SPECIAL.to_bytes(4, "little").join(parts)
        return symbols + END.to_bytes(4, "little") * (CHUNK - len(symbols) // 4 % CHUNK)

    def _state_maps(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the state maps as sorted lanes (chunk << 32 | entry state), successors and counts.

        Each chunk's map covers the possible exit states of the previous chunk. That chunk's last
        symbols almost always predict the state; more states are added until every exit is covered.
        A lane's successor is the index of the next lane, or -1 at the end of a text.
        """
        chunk_ids = np.arange(len(chunks))
        predicted_states, _ = self._run(
            chunks[:, -LOOK_BACK:], np.zeros_like(chunk_ids)
        )
        is_last = chunks[:, -1] == END
        run_ends = np.flatnonzero(
            np.append((chunks[1:] != chunks[:-1]).any(axis=1), True)
        )
        frontier = chunk_ids << 32 | np.roll(predicted_states, 1)
        lanes = targets = counts = np.empty(0, np.int64)
        while len(frontier):
            chunk_idx = frontier >> 32
            exit_states, n_emitted = self._run(chunks[chunk_idx], frontier & 0xFFFFFFFF)
            next_lanes = np.where(
                is_last[chunk_idx], -1, (chunk_idx + 1) << 32 | exit_states
            )
            lanes = np.append(lanes, frontier)
            targets = np.append(targets, next_lanes)
            counts = np.append(counts, n_emitted)
            unvisited = np.setdiff1d(next_lanes[next_lanes >= 0], lanes)
            # Periodic text never resynchronizes, so add the state to a whole run of equal chunks.
            run_lengths = (
                run_ends[np.searchsorted(run_ends, unvisited >> 32)]
                - (unvisited >> 32)
                + 1
            )
            offsets = np.arange(run_lengths.sum()) - np.repeat(
                np.cumsum(run_lengths) - run_lengths, run_lengths
            )
            frontier = np.setdiff1d(
                np.repeat(unvisited, run_lengths) + (offsets << 32), lanes
            )
        order = np.argsort(lanes)
        lanes, targets = lanes[order], targets[order]
        return (
            lanes,
            np.where(targets < 0, -1, np.searchsorted(lanes, targets)),
            counts[order],
        )

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = self._transitions(states << SYMBOL_BITS | symbols)
            states = transitions >> SYMBOL_BITS
            counts += transitions & SYMBOL_MASK
        return states, counts

    def _forget(self) -> None:
        self._states, self._numbers = [START], {START: 0}
        self._characters: dict[str, tuple[str, str]] = {}
        self._encodings: dict[str, tuple[int, ...]] = {}
        self._transitions = VectorizedCache(self._compile)

    def _compile(self, key: int) -> int:
        """Map a packed (state, symbol) key to its packed (next state, tokens emitted) transition."""
        state = self._states[key >> SYMBOL_BITS]
        symbol = key & SYMBOL_MASK
        if symbol >= END:
            return self._finish(state) + (symbol == SPECIAL)
        next_state, n_emitted = self._step(state, chr(symbol))
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return self._numbers[next_state] << SYMBOL_BITS | n_emitted

    def _step(
        self, state: TransducerState, character: str
    ) -> tuple[TransducerState, int]:
        word_kind, pending, buffered = state
        kind, byte_chars = self._describe(character)
        if word_kind == "none":
            if character == "'":
                return ("apostrophe", "", byte_chars), 0
            return (
                ((kind, "", byte_chars), 0)
                if kind == "space"
                else self._settle(kind, byte_chars)
            )
        if word_kind == "apostrophe":
            if buffered + character in CONTRACTIONS:
                return START, len(self._tokens(buffered + character))
            if any(suffix.startswith(buffered + character) for suffix in CONTRACTIONS):
                return (word_kind, "", buffered + character), 0
            if buffered == "'":
                return self._step(("other", buffered, ""), character)
            n_flushed, (next_state, n_emitted) = 1, self._step(
                ("letter", buffered[1:], ""), character
            )
        elif kind == word_kind == "space":
            return self._settle(kind, pending + buffered, byte_chars)
        elif kind == word_kind:
            return self._settle(kind, pending + byte_chars)
        elif buffered == self._describe(" ")[1]:
            n_flushed = len(self._tokens(pending))
            next_state, n_emitted = self._settle(kind, buffered + byte_chars)
        else:
            n_flushed = len(self._tokens(pending)) + len(self._tokens(buffered))
            next_state, n_emitted = self._step(START, character)
        return next_state, n_flushed + n_emitted

    def _settle(
        self, kind: str, pending: str, buffered: str = ""
    ) -> tuple[TransducerState, int]:
        """Emit the leading tokens of the current word that further input cannot change.

        For any continuation, some token starts at a position where the remaining bytes are a proper
        prefix of a token, and the bytes before a token boundary encode as they would in isolation.
        """
        if pending in self._unfinished:
            return (kind, pending, buffered), 0
        split_points = (
            n for n in range(1, len(pending) + 1) if pending[n:] in self._unfinished
        )
        stable_lengths = commonprefix([self._tokens(pending[:n]) for n in split_points])
        return (kind, pending[sum(stable_lengths) :], buffered), len(stable_lengths)

    def _finish(self, state: TransducerState) -> int:
        kind, pending, buffered = state
        return (
            len(buffered)
            if kind == "apostrophe"
            else len(self._tokens(pending + buffered))
        )

    def _tokens(self, byte_chars: str) -> tuple[int, ...]:
        """Return the token lengths from encoding these bytes as a complete word."""
        if byte_chars not in self._encodings:
            tokens = merge_pairs(
                byte_chars, lambda *pair: self._ranks.get(pair, math.inf)
            )
            self._encodings[byte_chars] = tuple(map(len, tokens))
        return self._encodings[byte_chars]

    def _describe(self, character: str) -> tuple[str, str]:
        """Return a character's class, per the tokenizer's Unicode tables, and its byte encoding."""
        if character not in self._characters:
            pre_tokenize = self._splitter.pre_tokenize_str
            probes = {"letter": "a", "number": "1", "other": "!"}
            matches = (
                kind
                for kind, probe in probes.items()
                if len(pre_tokenize(probe + character)) == 1
            )
            self._characters[character] = (
                next(matches, "space"),
                pre_tokenize(character)[0][0],
            )
        return self._characters[character]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only a plain byte-level BPE can be compiled")
