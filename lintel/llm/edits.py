"""Column expressions for the edit similarity of two lines."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    call_function,
    ceil,
    concat,
    concat_ws,
    exists,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    octet_length,
    replace,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lintel.llm.columns import let

# Levenshtein thresholds as fractions of the maximum distance. Narrow bands are tried first, since
# most near duplicates differ by only a few edits.
BAND_SHARES = (1 / 64, 1 / 16, 1 / 4, 1.0)

# For the piecewise upper bound, lines are split at every WORDS_PER_PIECE shared words, into at most
# about MOST_PIECES segments. Both affect performance only.
WORDS_PER_PIECE, MOST_PIECES = 4, 256

# Lines with more than REPETITIVE words per distinct shared word are instead split into fixed-size
# segments of EVEN_PIECE words.
REPETITIVE, EVEN_PIECE = 8, 64

# Upper bounds are rarely conclusive for lines that share less than FEW_SHARED of their distinct
# words, so such lines skip them if at most DIRECT_LENGTH characters long. Affects performance only.
FEW_SHARED, DIRECT_LENGTH = 0.7, 4000

HISTOGRAM_CHARS = f" {string.ascii_lowercase}"


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the largest edit distance meeting `min_similarity`, given the longer line's length."""
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two word arrays, joined by spaces, have at least the given edit similarity.

    Similarity is one minus the Levenshtein distance divided by the longer length. That distance
    takes quadratic time, so it is computed only when the linear-time bounds are inconclusive, and
    after stripping the words that both lines start or end with.
    """
    first_words_differ = get(left, 0) != get(right, 0)

    def check_similarity(lengths: Column) -> Column:
        max_distance = max_edit_distance(array_max(lengths), min_similarity)
        n_shared = size(array_intersect(left, right))
        has_low_overlap = n_shared < FEW_SHARED * size(array_distinct(left))
        full_texts = (concat_ws(" ", side) for side in (left, right))
        is_within_distance = (
            call_function("levenshtein", *full_texts, max_distance) >= 0
        )
        return (
            when(F.abs(lengths[0] - lengths[1]) > max_distance, False)
            .when(
                (array_max(lengths) <= DIRECT_LENGTH)
                & first_words_differ
                & has_low_overlap,
                is_within_distance,
            )
            .when(_positional_word_distance(left, right) <= max_distance, True)
            .when(_edit_distance_upper_bound(left, right) <= max_distance, True)
            .when(piecewise_distance(left, right) <= max_distance, True)
            .otherwise(
                let(
                    _strip_common_affixes(left, right),
                    lambda texts: _within_edit_distance(texts, max_distance),
                )
            )
        )

    return let(
        array(*(F.length(concat_ws(" ", side)) for side in (left, right))),
        check_similarity,
    )


def char_histogram(words: Column) -> Column:
    """Count each of `HISTOGRAM_CHARS` in a line, with a final bucket for all other characters."""

    def build_histogram(text: Column) -> Column:
        def count_char(char: Column) -> Column:
            return octet_length(text) - octet_length(replace(text, char, lit("")))

        def append_other_count(counts: Column) -> Column:
            return array_append(
                counts, aggregate(counts, F.length(text), lambda acc, x: acc - x)
            )

        return let(
            transform(lit(list(HISTOGRAM_CHARS)), count_char), append_other_count
        )

    return let(concat_ws(" ", words), build_histogram)


def passes_histogram_filter(
    left: Column, right: Column, min_similarity: float
) -> Column:
    """Prefilter two lines by their `char_histogram`, returning false only if they are dissimilar.

    Each unmatched character takes an edit, which gives a lower bound on the edit distance.
    """

    def array_sum(counts: Column) -> Column:
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    n_shared = array_sum(zip_with(left, right, lambda x, y: least(x, y)))
    max_length = greatest(array_sum(left), array_sum(right))
    return let(
        max_length,
        lambda length: length - n_shared <= max_edit_distance(length, min_similarity),
    )


def piecewise_distance(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance by summing over segments between shared words.

    With scattered edits, the cost is then quadratic in the segment length instead of the line
    length. An anchor word is skipped if its first occurrences in the two lines are misaligned.
    """
    sides = {"left": left, "right": right}
    n_words = greatest(size(left), size(right))
    # Oversized segments count as fully replaced, which keeps the bound cheap to compute.
    max_segment_words = greatest(lit(EVEN_PIECE), 16 * n_words / MOST_PIECES)

    def make_boundary(get_position: Callable[[Column], Column]) -> Column:
        positions = (
            get_position(words).cast("int").alias(name) for name, words in sides.items()
        )
        return struct(*positions, lit(0).alias("cost"))

    def add_segment(acc: Column, boundary: Column) -> Column:
        def segment_cost(texts: Column) -> Column:
            is_oversized = (
                greatest(*(boundary[name] - acc[name] for name in sides))
                > max_segment_words
            )
            return (
                when(texts[0] == texts[1], 0)
                .when(is_oversized, greatest(F.length(texts[0]), F.length(texts[1])))
                .otherwise(levenshtein(texts[0], texts[1]))
            )

        segments = (
            F.slice(words, acc[name] + 1, boundary[name] - acc[name])
            for name, words in sides.items()
        )
        texts = array(*(concat_ws(" ", segment, lit("")) for segment in segments))
        return boundary.withField("cost", acc["cost"] + let(texts, segment_cost))

    def add_segment_if_aligned(acc: Column, boundary: Column) -> Column:
        left_size, right_size = (boundary[name] - acc[name] for name in sides)
        is_aligned = (right_size > 0) & (
            F.abs(left_size - right_size) <= WORDS_PER_PIECE + left_size / 2
        )
        return when(is_aligned, add_segment(acc, boundary)).otherwise(acc)

    def find_boundaries(shared_words: Column) -> Column:
        step = greatest(lit(WORDS_PER_PIECE), ceil(size(shared_words) / MOST_PIECES))
        anchors = F.filter(
            shared_words, lambda _, i: i % step == (size(shared_words) - 1) % step
        )
        anchor_boundaries = transform(
            anchors,
            lambda anchor: make_boundary(lambda words: array_position(words, anchor)),
        )
        positions = sequence(lit(0), least(size(left), size(right)), lit(EVEN_PIECE))
        fixed_boundaries = transform(
            positions, lambda position: make_boundary(lambda _: position)
        )
        return when(
            n_words > REPETITIVE * size(shared_words), fixed_boundaries
        ).otherwise(anchor_boundaries)

    return aggregate(
        let(array_intersect(left, right), find_boundaries),
        make_boundary(lambda _: lit(0)),
        add_segment_if_aligned,
        lambda acc: add_segment(acc, make_boundary(size))["cost"],
    )


def _within_edit_distance(texts: Column, max_distance: Column) -> Column:
    def is_within_band(fraction: Column) -> Column:
        band = (max_distance * fraction).cast("int")
        return call_function("levenshtein", texts[0], texts[1], band) >= 0

    return exists(lit(list(BAND_SHARES)), is_within_band)


def _positional_word_distance(left: Column, right: Column) -> Column:
    """Compute the cost of substituting whole words by position and appending any extra words."""

    def word_cost(x: Column, y: Column) -> Column:
        max_length = greatest(F.length(x), F.length(y))
        return (
            when(x == y, 0)
            .when(x.isNull() | y.isNull(), max_length + 1)
            .otherwise(max_length)
        )

    return aggregate(zip_with(left, right, word_cost), lit(0), lambda acc, x: acc + x)


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Bound the cost of substituting whole words and inserting the extras at one best position."""
    n_paired = least(size(left), size(right))
    n_extra = F.abs(size(left) - size(right))

    def substitution_costs(start: Column) -> Column:
        return zip_with(
            *(F.slice(side, start, n_paired) for side in (left, right)),
            lambda x, y: when(x == y, 0).otherwise(greatest(F.length(x), F.length(y))),
        )

    def compute_bound(suffix_costs: Column) -> Column:
        deltas = zip_with(
            substitution_costs(lit(1)), suffix_costs, lambda new, old: new - old
        )
        best_delta = aggregate(
            reverse(deltas), lit(0), lambda acc, x: least(acc + x, lit(0))
        )
        max_word_length = array_max(
            transform(concat(left, right), lambda word: octet_length(word))
        )
        insertion_cost = when(
            n_extra > 0, n_extra.cast("long") * (max_word_length + 1) + best_delta
        )
        return aggregate(
            suffix_costs, lit(0), lambda acc, x: acc + x
        ) + insertion_cost.otherwise(0)

    return let(substitution_costs(-n_paired), compute_bound)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    def common_prefix_length(first: Column, second: Column) -> Column:
        matches = zip_with(first, second, lambda x, y: x.eqNullSafe(y))
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    def strip_affixes(affix_lengths: Column) -> Column:
        n_stripped = least(affix_lengths[0] + affix_lengths[1], size(left), size(right))
        remainders = (
            F.slice(side, affix_lengths[0] + 1, size(side) - n_stripped)
            for side in (left, right)
        )
        return array(*(concat_ws(" ", words, lit("")) for words in remainders))

    return let(
        array(
            common_prefix_length(left, right),
            common_prefix_length(reverse(left), reverse(right)),
        ),
        strip_affixes,
    )
