"""Main text extraction from web pages by per-host template inference (Arasu and Garcia-Molina, 2003).

A token is an element or text block identified by its DOM path. Tokens with the same occurrence
count on every page of a host come from the same part of its template and form an equivalence
class. The template consists of the frequent classes that are ordered and nested. Its variable
regions are called slots, and the slot with the most prose is taken to be the article.

Occurrence vectors are compared by a sum of hashes, which avoids gathering all of a host's pages
in a single task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    lower,
    regexp_extract,
    xxhash64,
)

from lintel.llm.markup import TextBlock, Element, Page
from lintel.llm.workers import split_batches_by_size
from lintel.storage import Store, scratch, stored

TEXT, ARTICLE_TEXT, ELEMENT, BOX = range(4)
TOKEN_COLUMNS = (
    "host",
    "page",
    "token",
    "parent",
    "kind",
    "place",
    "n",
    "n_blocks",
    "prose",
)

# Articles can share lines too, so text mixed with variable text is treated as boilerplate only if
# it appears on at least this many pages and is at most this fraction of the prose at its path.
MIN_CONFIDENT_PAGES = 8
MAX_INSERT_SHARE = 0.1

# Repeating classes are record lists, such as comments. Discount their prose by this fraction.
RECORD_DISCOUNT = 0.75


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Extract the article from each page's `html` and return `page_id`, `url` and `text`.

    The text has one block per line, with character references decoded and whitespace collapsed
    within each block. A class is frequent if it appears on at least `min_pages` pages and at least
    `min_share` of its host's pages. Elements marked up as menus, ads, comments or similar
    boilerplate are also removed, since their text may vary between pages. A page that matches no
    template falls back to its article element, or else to the container with the most prose.

    Null or empty HTML yields empty text, and long pages are never truncated. No template is used
    when the URL is null or has no host, or when all of a host's pages have the same text. Every
    input row produces an output row, even with a null or duplicate id. Other columns are ignored,
    and empty input yields an empty result.
    """
    host = lower(regexp_extract("url", r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages_with_host_df = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(host, lit("")).alias("host_name"),
        coalesce("html", lit("")).alias("html"),
    ).withColumn("host", xxhash64("host_name"))
    with scratch(pages.sparkSession) as store:
        occurrences_df = store(
            _extract_token_occurrences(pages_with_host_df.filter("host_name != ''"))
        )
        frequent_tokens_df = _find_frequent_tokens(
            occurrences_df, min_pages, min_share, store
        )
        schema = "host long, fixed array<long>, slots array<long>"
        templates_df = stored(
            frequent_tokens_df.groupBy("host").applyInArrow(_infer_template, schema)
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            columns = (
                batch[name].to_pylist()
                for name in ("html", "host_name", "fixed", "slots")
            )
            texts = [
                _extract_page_text(
                    Page(html, host_name), set(fixed_tokens or ()), slots or ()
                )
                for html, host_name, fixed_tokens, slots in zip(*columns)
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    joined_df = pages_with_host_df.join(templates_df, "host", "left")
    return joined_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct token, with its first position and per-page totals."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            rows = [
                (host, page, token, *stats)
                for host, page, host_name, html in zip(*batch.to_pydict().values())
                for token, stats in _collect_token_stats(Page(html, host_name)).items()
            ]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.record_batch(columns, names=TOKEN_COLUMNS)

    keyed_df = pages.select(
        "host", xxhash64("page_id", "html").alias("page"), "host_name", "html"
    )
    return keyed_df.mapInArrow(
        tokenize_batches, ", ".join(f"{name} long" for name in TOKEN_COLUMNS)
    )


def _collect_token_stats(page: Page) -> dict[int, list]:
    """Map each token to [parent, kind, first position, count, direct block count, subtree prose]."""
    count_idx, n_blocks_idx, prose_idx = 3, 4, 5
    token_stats: dict[int, list] = {}
    for element in page.elements:
        parent = element.parent and element.parent.token
        kind = BOX if element.box is element else ELEMENT
        token_stats.setdefault(element.token, [parent, kind, element.place, 0, 0, 0])[
            count_idx
        ] += 1
    for block in page.blocks:
        kind = ARTICLE_TEXT if block.element.article else TEXT
        stats = token_stats.setdefault(
            block.token, [block.element.token, kind, block.place, 0, 0, 0]
        )
        stats[count_idx] += 1
        stats[prose_idx] += block.prose
        token_stats[block.element.token][n_blocks_idx] += 1
    for stats in reversed(token_stats.values()):
        if stats[0] is not None:
            token_stats[stats[0]][prose_idx] += stats[prose_idx]
    return token_stats


def _find_frequent_tokens(
    occurrences_df: DataFrame, min_pages: int, min_share: float, store: Store
) -> DataFrame:
    """Return the tokens of frequent classes, with their occurrence `vector` and `in_order` flag.

    `in_order` is true if the token has the same rank within its class on every page. The result
    for each host is bounded by 1 / `min_share` times its average token count per page.
    """
    page_counts_df = store(
        occurrences_df.filter("parent IS NULL").groupBy("host").count()
    )
    frequent_tokens_df = store(
        occurrences_df.groupBy("host", "token", "parent", "kind")
        .agg(
            count("*").alias("pages"),
            xxhash64(F.sum(F.hash("page", "n")), count("*"), F.sum("n")).alias(
                "vector"
            ),
            F.min("place").alias("place"),
            *(F.sum(name).alias(name) for name in ("n", "n_blocks", "prose")),
        )
        .filter(col("pages") >= min_pages)
        .join(page_counts_df, "host")
        .filter(col("pages") >= min_share * col("count"))
    )
    class_window = Window.partitionBy("page", "vector").orderBy("place")
    order_flags_df = (
        occurrences_df.join(frequent_tokens_df.select("token", "vector"), "token")
        .withColumn("rank", dense_rank().over(class_window))
        .groupBy("token")
        .agg((F.min("rank") == F.max("rank")).alias("in_order"))
    )
    return frequent_tokens_df.join(order_flags_df, "token")


def _infer_template(table: pa.Table) -> pa.Table:
    """Infer a host's `fixed` text tokens and candidate article `slots`, ranked by prose weight."""
    # A parent precedes its child on every page containing the child, so this order is top-down.
    tokens = {
        row["token"]: SimpleNamespace(**row)
        for row in table.sort_by("place").to_pylist()
    }
    fixed_tokens, slots, record_roots = [], [], set()
    for members in _find_valid_classes(tokens):
        fixed_tokens += _find_template_texts(members, tokens)
        root = members[0]
        if root.n == root.pages:
            slots += [token.token for token in members if token.kind == BOX]
        elif any(token.parent == root.token for token in members):
            record_roots.add(root.token)

    attributed_prose: Counter[int] = Counter()
    template_tokens = {*fixed_tokens, *slots}
    weights = {}
    for token_id, token in reversed(tokens.items()):
        remaining_prose = token.prose - attributed_prose[token_id]
        weights[token_id] = remaining_prose / token.pages
        discount = (
            1
            if token_id in template_tokens
            else RECORD_DISCOUNT if token_id in record_roots else 0
        )
        attributed_prose[token.parent] += (
            attributed_prose[token_id] + discount * remaining_prose
        )
    slots.sort(key=weights.get, reverse=True)
    main_slots = [slot for slot in slots if weights[slot] > weights[slots[0]] / 2]
    token_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "host": table["host"][:1],
            "fixed": pa.array([fixed_tokens if main_slots else []], token_list_type),
            "slots": pa.array([main_slots], token_list_type),
        }
    )


def _find_template_texts(
    members: list[SimpleNamespace], tokens: dict[int, SimpleNamespace]
) -> list[int]:
    """Return the text tokens of a valid class that qualify as template boilerplate."""
    texts_by_path = defaultdict(list)
    fixed_tokens = []
    for token in members:
        if token.kind <= ARTICLE_TEXT:
            texts_by_path[token.parent].append(token)
    for path, texts in texts_by_path.items():
        is_constant = sum(text.n for text in texts) == tokens[path].n_blocks
        is_small_insert = (
            sum(text.prose for text in texts) <= MAX_INSERT_SHARE * tokens[path].prose
        )
        is_confident = texts[0].pages >= MIN_CONFIDENT_PAGES and (
            is_constant or is_small_insert
        )
        if is_confident or (is_constant and texts[0].kind == TEXT):
            fixed_tokens += [text.token for text in texts]
    return fixed_tokens


def _find_valid_classes(
    tokens: dict[int, SimpleNamespace],
) -> list[list[SimpleNamespace]]:
    """Return the ordered and nested equivalence classes, each with its members in top-down order.

    A subtree whose position varies between pages is split into its own class. A class is nested if
    each of its text tokens descends from an element of the same class, which rules out the lines
    of a widely duplicated article.
    """
    classes = defaultdict(list)
    for token in tokens.values():
        parent = tokens.get(token.parent)
        token.within = parent.within | {parent.label} if parent else frozenset()
        subtree_roots = (
            root for vector, root in token.within if root and vector == token.vector
        )
        token.label = (
            token.vector,
            None if token.in_order else next(subtree_roots, token.token),
        )
        classes[token.label].append(token)
    return [
        members
        for label, members in classes.items()
        if all(token.kind > ARTICLE_TEXT or label in token.within for token in members)
    ]


def _extract_page_text(
    page: Page, fixed_tokens: Collection[int], slots: Sequence[int]
) -> str:
    def get_content_blocks(start: int, end: int) -> list[TextBlock]:
        blocks = page.blocks[start:end]
        return [
            block
            for block in blocks
            if not block.is_furniture and block.token not in fixed_tokens
        ]

    elements_by_token = {element.token: element for element in page.elements}
    slot = next(
        (elements_by_token[token] for token in slots if token in elements_by_token),
        None,
    )
    region = slot or page.elements[0]
    if region_blocks := get_content_blocks(region.first_block, region.end_block):
        article_blocks = [block for block in region_blocks if block.element.article]
        main_container = _find_main_container(
            region_blocks if slot else article_blocks or region_blocks
        )
        region = main_container.article or slot or main_container
    region = region.article or region
    blocks = get_content_blocks(region.first_block, region.end_block)
    if not region.article and all(block.element.tag != "h1" for block in blocks):
        preceding_blocks = get_content_blocks(0, region.first_block)
        blocks = [block for block in preceding_blocks if block.element.tag == "h1"][
            -1:
        ] + blocks
    return "\n".join(block.text for block in blocks)


def _find_main_container(blocks: Sequence[TextBlock]) -> Element:
    """Return the container with the most prose, counting direct child containers at lower weight."""
    prose_scores: Counter[Element] = Counter()
    for block in blocks:
        container = block.element.box
        prose_scores[container] += block.prose
        if container.parent and not container.article:
            prose_scores[container.parent.box] += 0.6 * block.prose
    return max(prose_scores, key=prose_scores.get)
