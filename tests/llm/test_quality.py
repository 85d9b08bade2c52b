"""Tests for the quality rules against a pure-Python reference and held-out labels."""

import random
import re
from collections import Counter

from lintel.llm import queries
from lintel.llm.quality import (
    COUNT_COLUMNS,
    Threshold,
    assess_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_words,
    make_edge_case_rows,
    uses_python_udf,
)
from tests.support import assert_same_rows, read


def expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(10)
    parts = ["a ", "a ", "a ", "b ", "b\n", "\n", "#é\t", "c ", "\r\n"]
    repetitive = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    rows = make_edge_case_rows(
        [*EDGE_CASE_TEXTS, *repetitive, "a " * 5, "a " * 6, "so it goes on\n" * 20_000]
    )
    actual = assess_quality(make_corpus_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed"
    )
    assert_same_rows(
        actual, [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_its_target_defect(spark):
    # Deliberately corrupt one synthetic text in a different way for each rule.
    words = generate_words(random.Random(11), 60)
    prose = " ".join(f"{word} the" if n % 3 else word for n, word in enumerate(words))
    texts = {
        None: prose,
        "word_length": " ".join(word * 4 for word in words[:40]),
        "symbols": prose.replace(" the ", " the | "),
        "capitals": prose.upper(),
        "stop_words": " ".join(words),
        "stutters": " ".join(f"{word} {word}" for word in prose.split()),
        "duplicate_lines": prose + "\nRead more" * 5,
        "short_lines": prose.replace(" ", "\n"),
    }
    documents_df = make_corpus_df(spark, list(enumerate(texts.values())))
    expected = [(n, [name] if name else [], not name) for n, name in enumerate(texts)]
    assert_same_rows(
        assess_quality(documents_df).select("doc_id", "failed_rules", "kept"), expected
    )
    assert_same_rows(
        filter_by_quality(documents_df), [(0, prose, *CONFLICTING_COLUMNS)]
    )
    assert (
        filter_by_quality(
            documents_df, [Threshold("length", "n_words", high=60)]
        ).count()
        == 2
    )


def test_rules_match_labels_without_shuffle_or_python_udf(spark, medium_dir):
    assessed_df = queries.quality_rules(spark, medium_dir)
    assert not uses_python_udf(assessed_df)
    assert "Exchange" not in assessed_df._jdf.queryExecution().executedPlan().toString()
    labelled = assessed_df.toPandas().merge(read(medium_dir, "labels"))
    assert labelled.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert labelled.query("quality == 0").kept.mean() < 0.05
