"""Character-level bucketing that finds similar lines regardless of how many words differ.

Every line is keyed by MinHash bands of its wide character n-grams. Short lines are also keyed by
bands of narrow n-grams, fewer of which are changed by an edit. Tiny lines have too few n-grams for
either, so they are keyed by their deletion neighborhood up to the allowed edit distance.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_count,
    call_function,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    overlay,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from lintel.llm.edits import max_edit_distance
from lintel.runtime import configured
from lintel.storage import Store

WIDE_GRAM, NARROW_GRAM = 8, 4
SHORT_LINE, TINY_LINE = 64, 14

# Lines whose wide n-grams have Jaccard similarity 0.5 share a band with probability 0.986.
N_BANDS, BAND_HASHES = 32, 3
N_HASHES = N_BANDS * BAND_HASHES

# Number of bands shuffled at a time. This bounds disk usage and does not affect results.
BANDS_PER_PASS = 8

# A sketch stores four bits of each MinHash value. About 12 values match for lines that share a band
# by chance; about 33 match at Jaccard similarity 0.3, where banding starts to find most pairs.
SKETCH_COLUMNS = [f"sketch{n}" for n in range(N_HASHES // 16)]
MIN_SKETCH_MATCHES = 22
NIBBLE_LOW_BIT_MASK = 0x1111_1111_1111_1111

# Number of n-grams per aggregation input row. Batching amortizes the cost of looking up and
# updating a line's minima, and does not affect results.
GRAMS_PER_ROW = 16

# Let hash products wrap on overflow, and compute all minima in a single code-generated loop.
HASHING_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.codegen.maxFields": str(2 * N_HASHES),
    "spark.sql.codegen.hugeMethodLimit": "65535",
}


def compute_minhash_signatures(lines: DataFrame, store: Store) -> DataFrame:
    """Compute the MinHash bands and sketch of `text`, with one row per `node` and n-gram `width`.

    `length` is the character count, and `short` holds the text of short lines and is otherwise
    empty. Input already partitioned by any column other than `text` is not shuffled again.
    """
    keys = [*lines.drop("text").columns, "length", "width", "short"]
    is_short = f"length <= {SHORT_LINE}"
    widths = f"IF({is_short}, array({WIDE_GRAM}, {NARROW_GRAM}), array({WIDE_GRAM}))"
    multipliers = random.Random(0).sample(range(1, 2**31, 2), N_HASHES)
    gram_cols = [f"gram{n}" for n in range(GRAMS_PER_ROW)]
    # Slice n-grams from UTF-16 bytes, where seeking to an offset does not require scanning the text.
    padded = (
        "encode(repeat(' ', width - 1) || text || repeat(' ', width - 1), 'UTF-16BE')"
    )
    last_start = "octet_length(padded) - 2 * width + 1"

    def gram_expr(n: int) -> str:
        start = f"least(start + {2 * n}, {last_start})"
        return f"hash(substring(padded, {start}, 2 * width)) AS {gram_cols[n]}"

    def minhash_expr(n: int) -> Column:
        return expr(
            f"min(least({', '.join(f'{col} * {multipliers[n]}' for col in gram_cols)})) AS m{n}"
        )

    def band_expr(n: int) -> str:
        *band_cols, extra_col = (
            f"m{(n * BAND_HASHES + i) % N_HASHES}" for i in range(BAND_HASHES + 1)
        )
        # Unrelated lines share more narrow n-grams than wide ones, so narrow bands use an extra hash.
        return f"hash(width, {', '.join(band_cols)}, IF(width = {NARROW_GRAM}, {extra_col}, 0)) AS band{n}"

    def sketch_expr(n: int) -> str:
        # The lambda keeps these outputs out of the aggregation's generated method. Including them
        # makes that method too large for the JVM to JIT-compile, so it is interpreted for every line.
        nibbles = ", ".join(f"m{16 * n + i} & 15" for i in reversed(range(16)))
        return f"aggregate(array({nibbles}), 0L, (high, low) -> high << 4 | low) AS {SKETCH_COLUMNS[n]}"

    output_exprs = [
        *map(band_expr, range(N_BANDS)),
        *map(sketch_expr, range(len(SKETCH_COLUMNS))),
    ]
    with configured(lines.sparkSession, HASHING_CONF):
        return store(
            lines.withColumn("length", length("text"))
            .selectExpr(
                "*", f"explode({widths}) AS width", f"IF({is_short}, text, '') AS short"
            )
            .selectExpr(*keys, f"{padded} AS padded")
            .selectExpr(
                "*", f"explode(sequence(1, {last_start}, {2 * GRAMS_PER_ROW})) AS start"
            )
            .selectExpr(*keys, *map(gram_expr, range(GRAMS_PER_ROW)))
            .groupBy(*keys)
            .agg(*map(minhash_expr, range(N_HASHES)))
            .selectExpr("node", "length", "width", "short", *output_exprs)
        )


def iter_bucket_entries(
    signatures: DataFrame, min_similarity: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of (`node`, `length`, `bucket`). No bucket is split across DataFrames."""
    bands = [xxhash64(lit(n), f"band{n}") for n in range(N_BANDS)]
    for start in range(0, N_BANDS, BANDS_PER_PASS):
        buckets = explode(array(*bands[start : start + BANDS_PER_PASS]))
        yield signatures.select("node", "length", buckets.alias("bucket"))
    tiny_lines = signatures.filter(f"length <= {TINY_LINE} AND width = {WIDE_GRAM}")
    variants = _deletion_neighborhood(
        F.col("short"), max_edit_distance(F.col("length"), min_similarity)
    )
    buckets = explode(transform(variants, lambda text: xxhash64(text)))
    yield tiny_lines.select("node", "length", buckets.alias("bucket"))


def build_line_summaries(signatures: DataFrame) -> DataFrame:
    """Return each `node` with an `outline` struct of the fields `passes_sketch_filter` needs."""
    summary = struct("length", "short", *SKETCH_COLUMNS).alias("outline")
    return signatures.filter(f"width = {WIDE_GRAM}").select("node", summary)


def passes_sketch_filter(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two line summaries indicate a likely match rather than a chance collision.

    Pairs of short lines are compared by edit distance and all others by sketch, so the text of long
    lines is not needed.
    """

    def count_mismatches(name: str) -> Column:
        bits = (shiftright(left[name].bitwiseXOR(right[name]), n) for n in range(4))
        return bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), bits).bitwiseAND(NIBBLE_LOW_BIT_MASK)
        )

    max_length = greatest(left["length"], right["length"])
    max_distance = max_edit_distance(max_length, min_similarity)
    distance = call_function("levenshtein", left["short"], right["short"], max_distance)
    sketches_match = (
        N_HASHES - sum(map(count_mismatches, SKETCH_COLUMNS)) >= MIN_SKETCH_MATCHES
    )
    return when(max_length <= SHORT_LINE, distance >= 0).otherwise(sketches_match)


def _deletion_neighborhood(text: Column, n_deletions: Column) -> Column:
    """Return all variants of `text` with up to `n_deletions` characters deleted.

    Similar lines share at least one variant.
    """

    def expand_deletions(variant: Column) -> Column:
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, lit(1)))

    return aggregate(
        array_repeat(lit(0), n_deletions),
        array(text).cast("array<string>"),
        lambda variants, _: array_distinct(
            flatten(transform(variants, expand_deletions))
        ),
    )
