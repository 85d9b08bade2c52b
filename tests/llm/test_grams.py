"""Tests for line-level MinHash signatures."""

import re

from lintel.llm import grams
from lintel.runtime import configured, small_table

# HotSpot never JIT-compiles a method larger than this many bytes, however often it runs.
HUGE_METHOD_LIMIT = 8000


def test_generated_methods_fit_jit_size_limit(spark, capsys):
    texts_df = small_table(spark, [(0, "a short line")], "node BIGINT, text STRING")
    keyed_df = texts_df.selectExpr(
        "*", "node + 1 AS doc_order", "node + 2 AS version", "int(node) AS no"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        grams.compute_minhash_signatures(
            keyed_df.repartition("node"), lambda df: df.explain("codegen")
        )
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) <= HUGE_METHOD_LIMIT for size in sizes)
