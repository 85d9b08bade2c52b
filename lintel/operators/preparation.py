"""Fit, persist and apply a preprocessing recipe that transforms raw rows into a feature matrix."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, when, zeroifnull

from lintel.functions.sql import Value, array_of, quoted
from lintel.functions.transforms import box_cox, to_nullable_double
from lintel.operators.columns import (
    assign,
    count_values,
    melt_numbers,
    melt_categoricals,
    require_columns,
)
from lintel.operators.encode import apply_codes, get_base_levels, code_lookup_expr
from lintel.operators.impute import fill_constants, compute_group_medians, learn_modes
from lintel.operators.joins import materialize_lookup
from lintel.operators.lookups import LookupTable
from lintel.operators.ordering import running_totals
from lintel.operators.profile import count_missing, compute_modes, find_skewed_columns
from lintel.operators.recipe import ColumnRule, Recipe
from lintel.runtime import run_concurrently, small_table
from lintel.storage import Folder

STATE_FILE = "preparation.json"
MEDIANS_SCHEMA = "col_name STRING, key STRING, value DOUBLE"
VOCABULARY_SCHEMA = "slot_no INT, feature STRING, col_name STRING, raw_level STRING"

# Sentinel slot indices for a column's base level (which has no feature) and for unseen levels.
BASE_LEVEL, UNSEEN_LEVEL = -1, -2


class Feature(NamedTuple):
    """A feature's name, source column and, for dummy variables, categorical level."""

    name: str
    column: str
    level: str | None = None


@dataclass(frozen=True)
class Preparation:
    """A recipe with its fitted modes, group medians, dummy levels and columns to transform.

    Applies imputation, sum features, ordinal encoding, Box-Cox and dummy encoding, in that order.
    Every step is row-wise, so batch and streaming DataFrames are handled identically. Medians and
    levels are stored as DataFrames to support high cardinality. Only the dense `matrix`, which has
    one element per feature, needs the full feature list on the driver.
    """

    recipe: Recipe
    modes: dict[str, Value]
    transformed: list[str]
    medians: LookupTable
    list_vocabulary: Callable[[], DataFrame]

    @classmethod
    def learn(cls, rows: DataFrame, recipe: Recipe) -> Preparation:
        """Fit the recipe on `rows`. Pass only training rows to avoid data leakage."""
        _require_inputs(rows, recipe)
        (modes, levels), medians = run_concurrently(
            rows.sparkSession,
            lambda fit_fn: fit_fn(rows, recipe),
            [_learn_categories, _learn_medians],
        )
        build_vocabulary = partial(_assign_feature_slots, levels, recipe.quantities)
        fitted = cls(
            recipe, modes, recipe.quantities, LookupTable(medians), build_vocabulary
        )
        if recipe.skew_threshold is None:
            return fitted
        skewed = find_skewed_columns(
            fitted.coded(rows), recipe.quantities, recipe.skew_threshold
        )
        return replace(fitted, transformed=skewed)

    @classmethod
    def is_saved(cls, folder: Folder) -> bool:
        """Return whether `folder` contains a saved fitted recipe."""
        return folder.has(STATE_FILE)

    @classmethod
    def load(cls, folder: Folder) -> Preparation:
        """Load a fitted recipe written by `save`."""
        state = folder.read_json(STATE_FILE)
        recipe = state["recipe"]
        tables_dir = folder / state["tables"]
        rules = [ColumnRule(**rule) for rule in recipe.pop("rules")]
        return cls(
            Recipe(rules, **recipe),
            state["modes"],
            state["transformed"],
            LookupTable(tables_dir.read_table("medians", MEDIANS_SCHEMA)),
            partial(tables_dir.read_table, "vocabulary", VOCABULARY_SCHEMA),
        )

    def save(self, folder: Folder) -> None:
        """Write the fitted tables to a new directory, then commit by writing the state file."""
        subdir = f"preparation-{uuid.uuid4().hex}"
        tables = {"medians": self.medians.entries, "vocabulary": self.vocabulary}
        (folder / subdir).write_tables(
            {name: df.hint("rebalance") for name, df in tables.items()}
        )
        fitted_state = {
            "modes": self.modes,
            "transformed": self.transformed,
            "tables": subdir,
        }
        folder.write_json(STATE_FILE, {"recipe": asdict(self.recipe), **fitted_state})

    @cached_property
    def vocabulary(self) -> DataFrame:
        """All numeric features and fitted levels, with `slot_no` assigned by name (code point)."""
        return materialize_lookup(self.list_vocabulary())

    @property
    def slots(self) -> DataFrame:
        """The `vocabulary` entries included in the feature matrix, i.e. all but base levels."""
        return self.vocabulary.filter("slot_no >= 0")

    @cached_property
    def features(self) -> list[Feature]:
        """The `slots` collected to the driver, in slot order."""
        return [Feature(*feature) for _, *feature in sorted(self.slots.collect())]

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in slot order."""
        return [feature.name for feature in self.features]

    def filled(self, rows: DataFrame) -> DataFrame:
        """Impute missing values and add the sum features. A sum is null if any term is missing."""
        _require_inputs(rows, self.recipe)
        group_col = self.recipe.median_group
        imputed_df = self.medians.assign(
            rows,
            {name: quoted(group_col) for name in self.recipe.filled_by("group_median")},
            lambda name, median: f"coalesce({to_nullable_double(quoted(name))}, {median})",
        )
        sum_exprs = {
            name: " + ".join(to_nullable_double(quoted(term)) for term in terms)
            for name, terms in self.recipe.sums.items()
        }
        return assign(
            fill_constants(imputed_df, self.recipe.constants | self.modes), sum_exprs
        )

    def coded(self, rows: DataFrame) -> DataFrame:
        """Apply `filled`, then ordinal-encode the coded columns."""
        return apply_codes(self.filled(rows), self.recipe.level_codes)

    def sparse(self, rows: DataFrame) -> DataFrame:
        """Compute the final numeric features and map each dummy column's level to its slot."""
        quantities = {
            name: (
                box_cox(quoted(name), self.recipe.power)
                if name in self.transformed
                else to_nullable_double(quoted(name))
            )
            for name in self.recipe.quantities
        }
        return self._level_slots.assign(
            assign(self.coded(rows), quantities),
            {name: quoted(name) for name in self.recipe.treated("dummy")},
            lambda name, slot: f"coalesce(int({slot}), nvl2({quoted(name)}, {UNSEEN_LEVEL}, NULL))",
        )

    def matrix(
        self, rows: DataFrame, keep: Sequence[str], audit: bool = False
    ) -> DataFrame:
        """Return the `keep` columns and a dense `features` array.

        Null and unseen levels are encoded as all zeros. With `audit`, also count each row's null
        features (`n_gaps`) and unseen levels (`n_unseen`).
        """
        segments, start = [array_of([], "DOUBLE")], 0
        for dummy_col, group in groupby(
            self.features, lambda f: f.level is not None and f.column
        ):
            names = [quoted(feature.column) for feature in group]
            if dummy_col is False:
                segments.append(array_of(names, "DOUBLE"))
            else:
                segments.append(_one_hot(names[0], start, len(names)))
            start += len(names)
        select_exprs = [
            *map(quoted, keep),
            f"concat({', '.join(segments)}) AS features",
        ]
        if audit:
            is_null = (f"{quoted(name)} IS NULL" for name in self.recipe.quantities)
            is_unseen = (
                f"{quoted(c)} = {UNSEEN_LEVEL}" for c in self.recipe.treated("dummy")
            )
            select_exprs += [
                f"size(filter({array_of(flags, 'BOOLEAN')}, flag -> flag)) AS {name}"
                for name, flags in (("n_gaps", is_null), ("n_unseen", is_unseen))
            ]
        return self.sparse(rows).selectExpr(*select_exprs)

    def remaining_gaps(self, rows: DataFrame) -> DataFrame:
        """Compute `n_missing` per column after the 'filled' and 'coded' stages in a single scan."""
        names = [*self.recipe.inputs, *self.recipe.sums]
        codes = self.recipe.level_codes
        encoded_df = assign(
            self.filled(rows),
            {f"coded {name}": code_lookup_expr(name, codes) for name in codes},
        )
        counts_df = count_missing(
            encoded_df, [*names, *(f"coded {name}" for name in codes)]
        )
        entries = [("filled", name, name) for name in names]
        entries += [
            ("coded", name, f"coded {name}" if name in codes else name)
            for name in names
        ]
        stages_df = small_table(
            rows.sparkSession,
            entries,
            "stage_name STRING, col_name STRING, counted STRING",
        )
        missing_df = counts_df.selectExpr("col_name AS counted", "n_missing")
        return stages_df.join(missing_df, "counted").drop("counted")

    def feature_index(self, rows: DataFrame) -> DataFrame:
        """Return each feature slot with its source column and its non-zero and missing counts."""
        dummy_cols = self.recipe.treated("dummy")
        is_dummy = col("col_name").isin(dummy_cols)
        value = col("value")
        level_slot = when(is_dummy, value).otherwise(0).cast("int").alias("level_slot")
        counts_df = (
            melt_numbers(self.sparse(rows), [*self.recipe.quantities, *dummy_cols])
            .groupBy("col_name", level_slot)
            .agg(
                count_if(is_dummy | (value != 0)).alias("n_nonzero"),
                count_if(value.isNull()).alias("n_missing"),
            )
        )
        slots_df = self.slots.withColumn(
            "level_slot", expr("IF(raw_level IS NULL, 0, slot_no)")
        )
        return slots_df.join(counts_df, ["col_name", "level_slot"], "left").select(
            *self.slots.columns,
            *(zeroifnull(c).alias(c) for c in ("n_nonzero", "n_missing")),
        )

    @cached_property
    def _level_slots(self) -> LookupTable:
        levels = self.vocabulary.filter("raw_level IS NOT NULL")
        return LookupTable(
            levels.selectExpr("col_name", "raw_level AS key", "slot_no AS value")
        )


def _one_hot(slot_expr: str, start: int, width: int) -> str:
    """Build SQL that one-hot encodes `width` slots from `start` by slicing a constant array."""
    padded_array = (
        f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
    )
    slice_start = f"least(greatest({start + width + 1} - {slot_expr}, 1), {width + 2})"
    return f"slice({padded_array}, {slice_start}, {width})"


def _require_inputs(rows: DataFrame, recipe: Recipe) -> None:
    group_cols = [recipe.median_group] if recipe.filled_by("group_median") else []
    required_cols = set(recipe.inputs).union(group_cols, *recipe.sums.values())
    require_columns(rows, required_cols, "the table to prepare")


def _learn_categories(
    rows: DataFrame, recipe: Recipe
) -> tuple[dict[str, Value], DataFrame]:
    """Compute the modes and dummy levels, sharing one value count of the categorical columns."""
    dummy_cols = recipe.treated("dummy")
    mode_cols = recipe.filled_by("mode")
    str_mode_cols = [name for name in mode_cols if recipe.types[name] == "string"]
    long_df = melt_categoricals(
        fill_constants(rows, recipe.constants), sorted({*dummy_cols, *str_mode_cols})
    )
    # Dummy columns need every level; the other columns need only the most frequent one.
    is_dummy = col("col_name").isin(dummy_cols)
    counts_df = count_values(long_df).withColumn("level", when(is_dummy, col("value")))
    levels_df = compute_modes(counts_df, ["col_name", "level"])
    levels_df = materialize_lookup(
        levels_df.selectExpr("col_name", "value", "n_top AS n")
    )

    modes = learn_modes(rows, [name for name in mode_cols if name not in str_mode_cols])
    modes_df = compute_modes(
        levels_df.filter(col("col_name").isin(str_mode_cols)), ["col_name"]
    )
    modes |= {row.col_name: row.value for row in modes_df.collect()}
    return dict(sorted(modes.items())), levels_df.filter(is_dummy).drop("n")


def _learn_medians(rows: DataFrame, recipe: Recipe) -> DataFrame:
    median_dfs = [
        compute_group_medians(rows, column, recipe.median_group).select(
            lit(column), col(quoted(recipe.median_group)).cast("string"), "median"
        )
        for column in recipe.filled_by("group_median")
    ]
    empty_df = small_table(rows.sparkSession, [], MEDIANS_SCHEMA)
    return materialize_lookup(reduce(DataFrame.union, median_dfs, empty_df))


def _assign_feature_slots(levels: DataFrame, quantities: Sequence[str]) -> DataFrame:
    dummies_df = levels.join(broadcast(get_base_levels(levels)), "col_name").selectExpr(
        "concat(col_name, '_', value) AS feature",
        "col_name",
        "value AS raw_level",
        "int(value <> base) AS width",
    )
    numeric_entries = [(name, name, None, 1) for name in quantities]
    schema = "feature STRING, col_name STRING, raw_level STRING, width INT"
    vocab_df = dummies_df.union(
        small_table(levels.sparkSession, numeric_entries, schema)
    )
    n_entries = levels.count() + len(quantities)
    return running_totals(
        vocab_df, [], vocab_df.columns[:3], ["width"], n_entries
    ).selectExpr(
        f"int(IF(width = 0, {BASE_LEVEL}, width_through - 1)) AS slot_no",
        *vocab_df.columns[:3],
    )
