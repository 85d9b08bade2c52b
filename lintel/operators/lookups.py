"""Fitted lookup tables of any size that map a column's levels to numeric values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lintel.functions.sql import map_lookup
from lintel.operators.columns import assign
from lintel.operators.joins import join_lookup

# (max total entries, max entries per column). A column's entries are inlined as literals in the
# query plan if either limit is satisfied. Other columns use a join, with the same result.
INLINE_ENTRIES = (512, 64)


class LookupTable:
    """A table of (`col_name`, `key`, `value`) entries with string keys and numeric values."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    def assign(
        self,
        rows: DataFrame,
        keys: Mapping[str, str],
        build_expr: Callable[[str, str], str],
    ) -> DataFrame:
        """Look up each column's SQL key expression and set the column to `build_expr(column, value)`.

        The value is null if the key is not found. Supports streaming DataFrames.
        """
        inline_maps, large_cols = self._constants
        value_exprs, temp_cols = {}, []
        for name, key_expr in keys.items():
            if name not in large_cols:
                value_exprs[name] = map_lookup(key_expr, inline_maps[name])
                continue
            value_exprs[name] = f"_looked_up_{len(temp_cols)}"
            temp_cols.append(value_exprs[name])
            col_entries_df = self.entries.filter(col("col_name") == name)
            lookup_df = col_entries_df.selectExpr(
                "key AS _key", f"value AS {value_exprs[name]}"
            )
            keyed_df = rows.withColumn("_key", expr(f"CAST({key_expr} AS STRING)"))
            if rows.isStreaming:
                rows = keyed_df.join(lookup_df, "_key", "left").drop("_key")
            else:
                rows = join_lookup(keyed_df, lookup_df, ["_key"]).drop("_key")
        return assign(
            rows, {name: build_expr(name, value_exprs[name]) for name in keys}
        ).drop(*temp_cols)

    @cached_property
    def _constants(self) -> tuple[dict[str, dict[str, float]], list[str]]:
        max_total, max_per_column = INLINE_ENTRIES
        entries = self.entries.limit(max_total + 1).collect()
        large_cols = []
        if len(entries) > max_total:
            entry_counts = self.entries.groupBy("col_name").count().collect()
            large_cols = [
                name for name, n_entries in entry_counts if n_entries > max_per_column
            ]
            entries = self.entries.filter(~col("col_name").isin(large_cols)).collect()
        inline_maps = defaultdict(dict)
        for name, key, value in sorted(entries):
            inline_maps[name][key] = value
        return inline_maps, large_cols
