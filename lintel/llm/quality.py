"""Rule-based quality filtering, with all threshold rules compiled into a single projection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lintel.llm.columns import let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Baseline limits on word count and repetition, enforced regardless of the configured thresholds.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Common English, French, German and Spanish stop words.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_lines",
    "n_stop_words",
    "n_capitals",
    "n_stutters",
)


@dataclass(frozen=True)
class Threshold:
    """A quality rule requiring `count`, divided by `per` if given, to be within [`low`, `high`].

    `count` and `per` must be in `COUNT_COLUMNS`. Ratios are unreliable for short texts, so the rule
    applies only when `per` is at least `from_size`.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")
    from_size: int = 1

    def __post_init__(self):
        if not {self.count, self.per or self.count} <= set(COUNT_COLUMNS):
            raise ValueError(
                f"{self.name} names a count other than {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true when `counts` violates this rule."""
        denominator = counts[self.per] if self.per else lit(1)
        in_range = try_divide(counts[self.count], denominator).between(
            self.low, self.high
        )
        return (denominator >= self.from_size) & ~coalesce(in_range, lit(True))


DEFAULT_THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", low=2.5, high=15),
    Threshold("symbols", "n_symbols", "n_words", high=0.1),
    Threshold("capitals", "n_capitals", "word_chars", high=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", low=0.02, from_size=50),
    Threshold("stutters", "n_stutters", "n_words", high=0.3),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Threshold("short_lines", "n_short_lines", "n_lines", high=0.8, from_size=10),
)


def assess_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each document.

    Returns `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `failed_rules` (rule names) and `kept`.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts
    duplicates of an earlier line, `n_short_lines` counts lines with fewer than three words,
    `n_stutters` counts words equal to the previous word, and `n_repeat_words` counts words covered
    by a 5-gram that occurs more than once in the text.

    Null or empty text has no words and fails, and long texts are never truncated. Rows are
    evaluated independently, even with null or duplicate ids. Other columns are ignored, and empty
    input yields an empty result.
    """
    return documents.select(
        "doc_id", inline(array(build_quality_expression(thresholds, stop_words)))
    )


def filter_by_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass the `assess_quality` checks, with all columns unchanged."""
    return documents.filter(
        build_quality_expression(thresholds, stop_words)["kept"].eqNullSafe(True)
    )


def build_quality_expression(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Compile the thresholds into a single expression over `text` that computes each count once."""

    def evaluate_rules(counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        violations = (when(rule.is_broken(counts), rule.name) for rule in thresholds)
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in COUNT_COLUMNS),
            base_failed.alias("base_failed"),
            failed_rules.alias("failed_rules"),
            (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        )

    text = text_or_empty()
    words_and_lines = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            words_and_lines, lambda x: _counts(text, x["words"], x["lines"], stop_words)
        ),
        evaluate_rules,
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    three_word_pattern = r"^(?:\s*+\S++){3}"
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS,
            let(_hash_word_windows(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": size(lines),
        "n_short_lines": size(
            F.filter(lines, lambda line: ~line.rlike(three_word_pattern))
        ),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _hash_word_windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts, lambda start: xxhash64(*(words[start + i] for i in range(WINDOW_WORDS)))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram windows.

    Sorting by hash makes duplicates adjacent. Each duplicate window counts only the words before
    the next one starts, so overlaps are not double-counted.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )
