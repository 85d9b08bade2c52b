"""Small synthetic corpora and related test helpers."""

import random

from lintel.runtime import small_table

SYLLABLES = "ka lo mi nu pe ra so ti ve zu é ñ".split()

# Inputs that every operator must handle: null, blank, unusual characters, and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "naïve é 中文 😀 \x00   \x1c ▁ İΣ",
    "it's <|endoftext|> we'll   they'r  \n\n 12.5",
    "x" * 30_001,
    " ".join(f"w{i}" for i in range(40_000)),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = ("row", "version", "node", "words", "size", "count", "a.b")


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_deleted] = generate_words(rng, n_inserted)
    return words


def generate_delimiter_texts(n: int) -> list[str]:
    """Generate `n` short texts from characters that tokenizers split on."""
    rng = random.Random(3)
    parts = [*" \n\t'srevlmdt a1é中😀!.,=▁ \x1ćΣ", "<|endoftext|>", "  ", "The", "'ll"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


def make_edge_case_rows(texts=EDGE_CASE_TEXTS) -> list[tuple]:
    """The texts with ids, and then a row without an id and a repeated row."""
    return [*enumerate(texts), (None, "a row without an id"), (4, texts[4])]


def make_corpus_df(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows plus `CONFLICTING_COLUMNS`."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    documents_df = small_table(spark, rows, "doc_id BIGINT, text STRING")
    return documents_df.repartition(3).selectExpr("*", *extra_columns)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
