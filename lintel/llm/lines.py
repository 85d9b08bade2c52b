"""Corpus-wide exact and near-duplicate line removal. No Python code runs on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lintel.llm import grams
from lintel.llm.columns import ROW_KEY, join_annotations, let, row_key_columns
from lintel.llm.components import connected_components
from lintel.llm.edits import (
    max_edit_distance,
    are_similar,
    char_histogram,
    passes_histogram_filter,
)
from lintel.runtime import configured
from lintel.storage import Store, scratch, stored

OCCURRENCE = [*ROW_KEY, "line_no"]
MEMBER = ["node", "simhash", "length"]
SLICE = ["bucket", "slice"]
BETWEEN_WORDS = r"[^\p{L}\p{N}\p{M}]+"

# Target lines per slice. Buckets are split into slices so that several tasks can share the work.
SLICE_LINES = 2048

# A bucket is large (`is_crowd`) if more than CROWD_OUTSIDERS of its lines are outside its largest
# group. Its pairs are never materialized, and while there are spare cores it uses smaller slices
# of about CROWD_SLICE_LINES lines.
CROWD_OUTSIDERS, CROWD_SLICE_LINES = 16, 64

# Prefilter lines with the covering tables only if there are at most this many per possible key.
SCREENED_PER_KEY = 32

# Maximum number of line keys (16 bytes each) to broadcast when filtering the documents.
BROADCAST_LINES = 2_000_000

# Approximate maximum lines per block, which bounds the words an edit distance task holds in memory.
# BY_BLOCK lets tables partitioned by block be joined on block and line without another shuffle.
BLOCK_LINES = 20_000
BY_BLOCK = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Minimum number of pairs per line at which the character histogram prefilter pays off.
SCREENED_PAIRS = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for matching two distinct normalised lines as near duplicates.

    Their similarity, 1 - edit distance / longer length, must be at least `min_similarity`. Lines
    are compared if they share a character n-gram bucket (see `grams`), or if their 64-bit SimHashes
    match on `equal_blocks` of `blocks` blocks and differ in at most `max_distance` bits. By the
    pigeonhole principle, enough blocks match whenever at most `blocks - equal_blocks` bits differ.
    """

    blocks: int = 6
    equal_blocks: int = 3
    max_distance: int = 10
    min_similarity: float = 0.8

    def __post_init__(self):
        if (
            not 0 < self.equal_blocks <= self.blocks <= 64
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"{self} is out of range")

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of `equal_blocks` blocks."""
        return [
            sum(subset)
            for subset in combinations(self.block_masks(), self.equal_blocks)
        ]

    def covering_masks(self) -> list[int]:
        """Return fewer, shorter masks that cover every match found by `masks`.

        One half of the blocks always contains at least half of the matching blocks.
        """
        halves = self.block_masks()[::2], self.block_masks()[1::2]
        size = (self.equal_blocks + 1) // 2
        return [sum(subset) for half in halves for subset in combinations(half, size)]

    def block_masks(self) -> list[int]:
        """Return the bit mask of each block."""
        bit_values = [2**bit for bit in range(63)] + [-(2**63)]
        return [sum(bit_values[start :: self.blocks]) for start in range(self.blocks)]


def dedup_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines across documents, keeping one per connected component of similar lines.

    Text is split on line feeds, and lines are normalised to lower-case runs of letters and digits.
    The first occurrence by `doc_id` and line number is kept. `removed_lines` lists the zero-based
    numbers of the removed lines and replaces any existing column of that name. All other columns
    pass through.

    Lines with no letters or digits are always kept. Null text stays null, and text with all its
    lines removed becomes empty. Null ids sort last. Rows with the same id and text count as one
    document and get the same result; other rows that share an id are ordered by a hash of their
    text. Empty input gives empty output. Lines are compared in full, regardless of length.
    """
    with scratch(documents.sparkSession) as store:
        occurrences = compute_fingerprints(documents, config, store)
        lines = store(
            occurrences.groupBy("digest", "simhash")
            .agg(F.min(struct(*OCCURRENCE)).alias("first"))
            .select(monotonically_increasing_id().alias("node"), "simhash", "first.*")
        )
        roots = _cluster_similar_lines(documents, lines, config, store)
        exact_duplicates = occurrences.join(lines, OCCURRENCE, "left_anti").select(
            *OCCURRENCE
        )
        removed = stored(
            exact_duplicates.union(_find_near_duplicates_to_drop(lines, roots, store))
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_list("line_no")).alias("removed"))
        )
    text = col("row.text")
    removed_lines = col("removed")
    deduped_text = let(
        split(text, "\n"), lambda text_lines: _remove_lines(text_lines, removed_lines)
    )
    row = (
        col("row")
        .withField("text", when(removed_lines.isNull(), text).otherwise(deduped_text))
        .withField("removed_lines", coalesce(removed_lines, array().cast("array<int>")))
    )
    return join_annotations(documents, removed).select(row.alias("row")).select("row.*")


def compute_fingerprints(
    documents: DataFrame, config: LineDedupConfig, store: Store
) -> DataFrame:
    """Compute the `digest` and `simhash` of the words of each line that has at least one word.

    The projection is sparse: each distinct word votes on the bits of a single block, selected by
    its hash. An edit therefore affects only the blocks of the edited words, whereas dense voting
    would flip bits across all blocks of a short line.
    """
    lines = _split_lines(documents)
    keys = [*OCCURRENCE, "digest"]
    # 16-bit counters can overflow; lines at risk are recomputed below with 32-bit counters.
    with configured(documents.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        fingerprints = store(
            _compute_simhashes(
                lines.withColumn("digest", xxhash64("words")), keys, config, 16
            )
        )
    overflowed = fingerprints.filter("simhash IS NULL")
    if overflowed.isEmpty():
        return fingerprints
    to_recompute = overflowed.distinct().withColumn("node", struct(*keys))
    recomputed = _compute_simhashes(
        _load_line_words(documents, to_recompute).select("node.*", "words"),
        keys,
        config,
        32,
    )
    return fingerprints.filter("simhash IS NOT NULL").union(store(recomputed))


def _compute_simhashes(
    lines: DataFrame, keys: Sequence[str], config: LineDedupConfig, lane_bits: int
) -> DataFrame:
    """Compute the `simhash` of each line's `words`, or null if the votes could overflow a lane.

    Votes are summed before the shuffle, with several lanes packed into each 64-bit counter: 2 for a
    set bit, 0 for an unset bit and 1 outside the word's block. Adding a bias to a lane carries into
    `carry_bit` if and only if the lane holds a majority. Ties are broken by spare bits of the
    block's minimum hash. A block with no words derives its bits from the whole line, so that short
    lines do not all collide in one bucket. Duplicate rows vote more than once, which does not
    change any majority, minimum or mean.
    """
    shifts = range(lane_bits)
    carry_bit = lane_bits - 2
    lane_mask = sum(2**bit for bit in range(0, 64, lane_bits))
    blocks = [f"BIGINT('{mask}')" for mask in config.block_masks()]
    word_block = (
        f"array({', '.join(blocks)})[int(pmod(xxhash64(bits), {config.blocks}))]"
    )
    counters = (
        f"sum((shiftright(yes, {n}) & {lane_mask}) + (shiftright(not_no, {n}) & {lane_mask})) AS c{n}"
        for n in shifts
    )
    line_hash = "xxhash64(min(bits), sum(shiftright(bits, 32)) DIV count(*))"
    tie_breakers = " | ".join(
        f"(coalesce(shiftright(min(IF(block = {block}, bits, NULL)), 1), {line_hash}) & {block})"
        for block in blocks
    )

    def build_carry_expr(bias: str) -> str:
        bits = (
            f"shiftleft(shiftright(c{n} + {bias}, {carry_bit}) & {lane_mask}, {n})"
            for n in shifts
        )
        return f"({' | '.join(bits)})"

    simhash = f"{build_carry_expr('to_win')} | ({build_carry_expr('to_draw')} & ties)"
    return (
        lines.select(*keys, explode(array_distinct("words")).alias("word"))
        .filter("word != ''")
        .select(*keys, xxhash64("word").alias("bits"))
        .withColumn("block", expr(word_block))
        .selectExpr("*", "bits & block AS yes", "bits | ~block AS not_no")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            expr(tie_breakers).alias("ties"),
            *map(expr, counters),
        )
        .withColumn("to_draw", expr(f"({2**carry_bit} - n) * {lane_mask}"))
        .withColumn("to_win", col("to_draw") - lane_mask)
        .select(*keys, expr(f"IF(n < {2**carry_bit}, {simhash}, NULL) AS simhash"))
    )


def _split_lines(documents: DataFrame) -> DataFrame:
    lines = documents.select(*row_key_columns(), "text").select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(*OCCURRENCE, _parts(col("line")).alias("words"))


def _parts(line: Column) -> Column:
    """Split a line into normalised words. Leading or trailing separators give an empty string."""
    return split(lower(line), BETWEEN_WORDS)


def _filter_simhash_candidates(
    lines: DataFrame, config: LineDedupConfig, store: Store
) -> DataFrame:
    """Filter out lines whose SimHash cannot be close to that of any other line.

    Most lines have no match, and a few tables of short keys detect this more cheaply than the full
    set of tables. The filter is skipped if there are too many lines for such short keys, which does
    not affect the final result.
    """
    masks = config.covering_masks()
    key_bits = min((mask % 2**64).bit_count() for mask in masks)
    if lines.count() > SCREENED_PER_KEY << min(key_bits, 24):
        return lines
    simhash_counts = store(lines.groupBy("simhash").count())
    entries = simhash_counts.select("simhash", _explode_bucket_keys(masks))
    distance = expr("bit_count(simhash ^ other)")
    is_near = expr("bucket = other_bucket") & distance.between(1, config.max_distance)
    near_matches = entries.join(
        entries.toDF("other", "other_bucket"), is_near, "left_semi"
    )
    candidates = near_matches.select("simhash").union(
        simhash_counts.filter("count > 1").select("simhash")
    )
    return store(lines.join(candidates.hint("shuffle_hash"), "simhash", "left_semi"))


def _explode_bucket_keys(masks: Sequence[int]) -> Column:
    keys = (
        f"xxhash64({n}, simhash & BIGINT('{mask}'))" for n, mask in enumerate(masks)
    )
    return expr(f"explode(array({', '.join(keys)})) AS bucket")


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")


def _cluster_similar_lines(
    documents: DataFrame, lines: DataFrame, config: LineDedupConfig, store: Store
) -> DataFrame:
    """Cluster the distinct lines into connected components, returned as (`node`, `root`).

    Each line is first compared with the leader of each of its buckets, which connects large sets of
    near duplicates in linear time. Lines too short or too long to match the leader are then
    compared with their neighbours by length, also in linear time. Finally, all pairs still in
    different groups are compared, so the result is the same as an all-pairs comparison within each
    bucket. For dissimilar lines that share a long substring this takes quadratic time, but their
    pairs are never materialized.
    """
    text = concat_ws(" ", array_remove("words", ""))
    texts = _split_lines(documents).select(*OCCURRENCE, text.alias("text"))
    first_occurrences = lines.select(*OCCURRENCE, "node").hint("shuffle_hash")
    signatures = grams.compute_minhash_signatures(
        texts.join(first_occurrences, OCCURRENCE), store
    )
    bucket_tables = _iter_all_bucket_entries(lines, signatures, config, store)
    members = reduce(
        DataFrame.unionByName,
        (_drop_singleton_buckets(table, store) for table in bucket_tables),
    )
    member_nodes = members.select("node").distinct().hint("shuffle_hash")
    summaries = store(
        grams.build_line_summaries(signatures).join(member_nodes, "node", "left_semi")
    )
    compared_pairs: list[DataFrame] = []

    def load_words(nodes: DataFrame) -> DataFrame:
        return store(
            _load_line_words(documents, store(lines.join(nodes.distinct(), "node")))
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = store(
            _exclude_compared_pairs(
                _filter_candidate_pairs(pairs, config), compared_pairs
            )
        )
        if candidates.isEmpty():
            return candidates
        compared_pairs.append(candidates)
        words = load_words(candidates.select(explode(array("a", "b")).alias("node")))
        with configured(documents.sparkSession, BY_BLOCK):
            return store(_similar_pairs(candidates, words, config.min_similarity))

    def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
        return (
            roots
            if edges.isEmpty()
            else connected_components(edges.union(roots), store)
        )

    leader_pairs = _join_line_summaries(
        _pair_with_bucket_leader(members, store), summaries, config
    )
    roots = connected_components(verify_pairs(leader_pairs), store)
    unresolved = _find_multi_group_buckets(members, roots, store)
    roots = merge_components(
        roots,
        verify_pairs(
            _join_line_summaries(_pair_adjacent_lines(unresolved), summaries, config)
        ),
    )
    remaining = store(
        _find_multi_group_buckets(unresolved, roots, store).join(
            summaries.hint("shuffle_hash"), "node"
        )
    )
    edges = verify_pairs(_pair_across_groups(remaining.filter("NOT is_crowd")))
    large_buckets = store(
        _filter_members_with_candidates(remaining.filter("is_crowd"), config)
    )
    if not large_buckets.isEmpty():
        edges = edges.union(
            _link_large_buckets(
                large_buckets, load_words(large_buckets.select("node")), config, store
            )
        )
    return merge_components(roots, edges)


def _iter_all_bucket_entries(
    lines: DataFrame, signatures: DataFrame, config: LineDedupConfig, store: Store
) -> Iterator[DataFrame]:
    """Yield tables that assign lines to each `bucket`. `simhash` is null in non-SimHash buckets."""
    lengths = signatures.filter(col("width") == grams.WIDE_GRAM).select(
        "node", "length"
    )
    candidates = store(
        _filter_simhash_candidates(lines, config, store)
        .join(lengths, "node")
        .select(*MEMBER)
    )
    yield candidates.select(*MEMBER, _explode_bucket_keys(config.masks()))
    for entries in grams.iter_bucket_entries(signatures, config.min_similarity):
        yield entries.withColumn("simhash", lit(None).cast("long"))


def _drop_singleton_buckets(entries: DataFrame, store: Store) -> DataFrame:
    """Keep only the entries of buckets with more than one line."""
    shared_buckets = store(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return store(entries.join(shared_buckets.hint("shuffle_hash"), "bucket"))


def _pair_with_bucket_leader(members: DataFrame, store: Store) -> DataFrame:
    """Pair each line with its bucket's leader (the lowest `node`) as the `other` line."""
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("other"),
        *(
            min_by(name, "node").alias(f"other_{name}")
            for name in ("simhash", "length")
        ),
    )
    return members.join(store(leaders).hint("shuffle_hash"), "bucket").filter(
        "node != other"
    )


def _find_multi_group_buckets(
    members: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return the members of buckets that span multiple groups, with their `root` and `slice`."""
    members_with_roots = store(
        members.select("bucket", *MEMBER)
        .join(roots.hint("shuffle_hash"), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    group_sizes = members_with_roots.groupBy("bucket", "root").count()
    n_lines = F.sum("count")
    n_cores = members.sparkSession.sparkContext.defaultParallelism
    n_parallel_slices = least(n_lines / CROWD_SLICE_LINES, lit(2 * n_cores))
    multi_group_buckets = store(
        group_sizes.groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            ceil(n_lines / SLICE_LINES).alias("n_slices"),
            ceil(greatest(n_lines / SLICE_LINES, n_parallel_slices)).alias(
                "n_crowd_slices"
            ),
            (n_lines - F.max("count") > CROWD_OUTSIDERS).alias("is_crowd"),
            count("*").alias("n_groups"),
        )
        .filter("n_groups > 1")
    )
    unresolved = members_with_roots.join(
        multi_group_buckets.hint("shuffle_hash"), "bucket"
    )
    return store(unresolved.withColumn("slice", _slice_id()))


def _pair_adjacent_lines(members: DataFrame) -> DataFrame:
    """Pair lines from different groups that are adjacent when their slice is sorted by length."""
    by_length = Window.partitionBy("bucket", "slice").orderBy("length", "node")
    lag_columns = {
        f"other_{name}": lag(name).over(by_length)
        for name in ("simhash", "length", "root")
    }
    pairs = members.withColumns({"other": lag("node").over(by_length), **lag_columns})
    return pairs.filter("root != other_root")


def _pair_across_groups(members: DataFrame) -> DataFrame:
    """Pair lines from different groups in each bucket, without self-joining its largest group.

    Both sides carry all their columns, so filters run inside the join and rejected pairs are never
    shuffled or stored. Each task buffers one slice at a time.
    """
    pairs = _prefix_other_columns(_replicate_minority_members(members)).join(
        members.hint("merge"), _same_slice_condition()
    )
    return pairs.filter("root = largest OR root < other_root")


def _replicate_minority_members(members: DataFrame) -> DataFrame:
    """Replicate the members outside their bucket's largest group to every slice of the bucket."""
    all_slices = expr("explode(sequence(0, n_slices - 1))")
    return members.filter("root != largest").withColumn("slice", all_slices)


def _prefix_other_columns(members: DataFrame) -> DataFrame:
    return members.toDF(
        *("other" if name == "node" else f"other_{name}" for name in members.columns)
    )


def _same_slice_condition() -> Column:
    return expr("bucket = other_bucket AND slice = other_slice")


def _filter_members_with_candidates(
    members: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Keep the members that have a candidate match in another group of the same bucket.

    This prunes large buckets caused by chance collisions before any of their words are loaded.
    """

    def semi_join_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
        condition = (
            _same_slice_condition()
            & expr("root != other_root")
            & _is_candidate_pair(config)
        )
        return left.join(
            _prefix_other_columns(right).hint("merge"), condition, "left_semi"
        )

    minority = _replicate_minority_members(members)
    matched = semi_join_candidates(members.filter("root = largest"), minority).union(
        semi_join_candidates(minority, members)
    )
    return matched.distinct()


def _link_large_buckets(
    large_buckets: DataFrame, words: DataFrame, config: LineDedupConfig, store: Store
) -> DataFrame:
    """Return the edges between groups in large buckets, comparing lines inside the join.

    Two lines that share several buckets of the same type are compared only in the first. One edge
    to the largest group is enough, so a minority line stops at its first match in each slice of it.
    """
    by_bucket = Window.partitionBy("node", "simhash").orderBy("bucket")
    earlier_buckets = collect_list("bucket").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    )
    words_with_histograms = words.withColumn("letters", char_histogram(col("words")))
    members = store(
        large_buckets.drop("is_crowd", "n_slices")
        .withColumnRenamed("n_crowd_slices", "n_slices")
        .withColumns({"slice": _slice_id(), "earlier": earlier_buckets})
        .join(words_with_histograms.hint("merge"), "node")
    )
    is_match = (
        when(~_is_candidate_pair(config), False)
        .when(arrays_overlap("earlier", "other_earlier"), False)
        .when(
            ~passes_histogram_filter(
                col("letters"), col("other_letters"), config.min_similarity
            ),
            False,
        )
        .otherwise(are_similar(col("words"), col("other_words"), config.min_similarity))
    )
    n_partitions = _get_block_count(members.sparkSession, members.count())

    def join_matches(candidates: DataFrame, predicate: str, how: str) -> DataFrame:
        left, right = (
            df.repartition(n_partitions, *SLICE)
            for df in (_replicate_minority_members(members), candidates)
        )
        # Spark would not push this filter into the join, which would then emit every pair.
        condition = _same_slice_condition() & when(expr(predicate), is_match)
        return left.join(_prefix_other_columns(right).hint("merge"), condition, how)

    largest_matches = join_matches(
        members.filter("root = largest"), "root != other_root", "left_semi"
    )
    minority_matches = join_matches(
        members.filter("root != largest"), "root > other_root", "inner"
    )
    edges = largest_matches.select("root", "largest").union(
        minority_matches.select("root", "other_root")
    )
    return store(edges.toDF("a", "b").distinct())


def _slice_id() -> Column:
    return pmod(xxhash64("node"), "n_slices")


def _get_block_count(spark: SparkSession, n_lines: int) -> int:
    return max(4 * spark.sparkContext.defaultParallelism, 1 + n_lines // BLOCK_LINES)


def _join_line_summaries(
    pairs: DataFrame, summaries: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Join both lines' summaries to the distinct pairs that pass the coarse filter."""
    close_pairs = pairs.filter(_passes_coarse_filter(config)).select(
        *MEMBER, "other", "other_simhash", "other_length"
    )
    other_summaries = summaries.toDF("other", "other_outline").hint("shuffle_hash")
    return (
        close_pairs.distinct()
        .join(summaries.hint("shuffle_hash"), "node")
        .join(other_summaries, "other")
    )


def _passes_coarse_filter(config: LineDedupConfig) -> Column:
    """Check that a pair's length difference and SimHash distance, if any, are within bounds."""
    max_edits = max_edit_distance(
        greatest("length", "other_length"), config.min_similarity
    )
    distance = expr("coalesce(bit_count(simhash ^ other_simhash), 0)")
    return (expr("abs(length - other_length)") <= max_edits) & (
        distance <= config.max_distance
    )


def _is_candidate_pair(config: LineDedupConfig) -> Column:
    """Check whether a pair with line summaries qualifies for an edit distance comparison."""
    passes_sketch = grams.passes_sketch_filter(
        col("outline"), col("other_outline"), config.min_similarity
    )
    return _passes_coarse_filter(config) & (col("simhash").isNotNull() | passes_sketch)


def _filter_candidate_pairs(pairs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Filter pairs with line summaries to the edit distance candidates, returned as (`a`, `b`)."""
    candidates = pairs.filter(_is_candidate_pair(config))
    return candidates.selectExpr(
        "least(node, other) AS a", "greatest(node, other) AS b"
    )


def _exclude_compared_pairs(
    pairs: DataFrame, compared_pairs: Sequence[DataFrame]
) -> DataFrame:
    """Return the distinct pairs not found in any `compared_pairs` table, using a single shuffle."""
    seen = (table.withColumn("is_new", lit(False)) for table in compared_pairs)
    flagged = reduce(DataFrame.union, seen, pairs.withColumn("is_new", lit(True)))
    return (
        flagged.groupBy("a", "b")
        .agg(every("is_new").alias("new"))
        .filter("new")
        .drop("new")
    )


def _load_line_words(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Load the normalised words of the given lines from their source documents."""
    lines_by_document = lines.groupBy(*ROW_KEY).agg(
        collect_list(struct("node", "line_no")).alias("lines")
    )
    texts = documents.select(*row_key_columns(), "text")
    if lines.count() <= BROADCAST_LINES:
        texts = texts.join(broadcast(lines.select(*ROW_KEY)), ROW_KEY, "left_semi")

    def select_lines(all_lines: Column) -> Column:
        def extract_words(line: Column) -> Column:
            words = array_remove(_parts(all_lines[line["line_no"]]), "")
            return struct(line["node"].alias("node"), words.alias("words"))

        return transform("lines", extract_words)

    unique_documents = texts.join(
        lines_by_document.hint("shuffle_hash"), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    return unique_documents.select(inline(let(split("text", "\n"), select_lines)))


def _similar_pairs(
    pairs: DataFrame, words: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the pairs that meet `min_similarity`.

    Each line is shuffled once per block of its candidates rather than once per pair.
    """
    n_lines = words.count()
    n_blocks = _get_block_count(words.sparkSession, n_lines)
    block = pmod(xxhash64("b"), lit(n_blocks)).alias("block")
    line = struct("words")
    is_match = are_similar(col("left.words"), col("right.words"), min_similarity)
    if pairs.count() >= SCREENED_PAIRS * n_lines:
        line = line.withField("letters", char_histogram(col("words")))
        passes_histogram = passes_histogram_filter(
            col("left.letters"), col("right.letters"), min_similarity
        )
        is_match = when(passes_histogram, is_match)
    lines = words.select("node", line)
    left = (
        pairs.groupBy("a", block)
        .agg(collect_list("b").alias("partners"))
        .join(lines.toDF("a", "left").hint("merge"), "a")
        .repartition(n_blocks, "block")
        .select("a", "left", "block", explode("partners").alias("b"))
    )
    right = lines.toDF("b", "right").select("*", block).repartition(n_blocks, "block")
    return (
        left.join(right.hint("shuffle_hash"), ["block", "b"])
        .filter(is_match)
        .select("a", "b")
    )


def _find_near_duplicates_to_drop(
    lines: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return the first occurrence of each clustered line, except the earliest in each group."""
    groups = roots.union(roots.select("root", "root").distinct())
    clustered_lines = store(lines.join(groups, "node").select("root", *OCCURRENCE))
    earliest = clustered_lines.groupBy("root").agg(
        F.min(struct(*OCCURRENCE)).alias("first")
    )
    return clustered_lines.select(*OCCURRENCE).join(
        earliest.select("first.*"), OCCURRENCE, "left_anti"
    )
