"""Declarative configuration for transforming a table's columns into features."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace

from lintel.functions.sql import Value

COLUMN_TYPES = ("bigint", "int", "double", "string")
TREATMENTS = ("key", "target", "dropped", "numeric", "coded", "dummy")

# Constant imputation rules: "zero" means the attribute is absent, "typ" typical functionality.
CONSTANT_FILLS: dict[str, Value] = {"zero": 0, "typ": "Typ"}
FILL_RULES = ("none", "mode", "group_median", *CONSTANT_FILLS)


@dataclass(frozen=True)
class ColumnRule:
    """A column's data type, imputation rule and treatment (its role or encoding)."""

    name: str
    type: str
    fill: str = "none"
    treatment: str = "numeric"

    def __post_init__(self) -> None:
        checks = (
            (self.type, COLUMN_TYPES),
            (self.fill, FILL_RULES),
            (self.treatment, TREATMENTS),
        )
        for value, allowed in checks:
            if value not in allowed:
                raise ValueError(
                    f"column {self.name}: {value!r} is not one of {', '.join(allowed)}"
                )
        is_categorical = self.type == "string" or self.treatment in ("coded", "dummy")
        if self.fill == "group_median" and is_categorical:
            raise ValueError(
                f"column {self.name}: a category cannot be filled with a median"
            )


@dataclass(frozen=True)
class Recipe:
    """The preprocessing settings that are configured manually rather than fitted from data.

    `codes` maps each coded column's levels to ordinal codes, and `sums` maps derived features to
    the columns they add up. `median_group` is the grouping column for `group_median` imputation.
    The Box-Cox transform with `power` applies to all numeric features or, if `skew_threshold` is
    set, only to those whose absolute skew exceeds it.
    """

    rules: list[ColumnRule]
    codes: dict[str, dict[str, float]] = field(default_factory=dict)
    sums: dict[str, list[str]] = field(default_factory=dict)
    median_group: str | None = None
    power: float = 0.3
    skew_threshold: float | None = None

    def __post_init__(self) -> None:
        if self.filled_by("group_median") and self.median_group is None:
            raise ValueError("the group_median rule needs a median_group")

    def treated(self, *treatments: str) -> list[str]:
        """Return the columns with any of the given treatments."""
        return [rule.name for rule in self.rules if rule.treatment in treatments]

    def filled_by(self, *fill_rules: str) -> list[str]:
        """Return the input columns with any of the given fill rules."""
        inputs = set(self.inputs)
        return [
            rule.name
            for rule in self.rules
            if rule.fill in fill_rules and rule.name in inputs
        ]

    def only(self, names: Collection[str]) -> Recipe:
        """Prune the recipe to what the given columns and sums require, so nothing else is fit."""
        sums = {name: terms for name, terms in self.sums.items() if name in names}
        columns = set(names).union(*sums.values())
        return replace(
            self, rules=[rule for rule in self.rules if rule.name in columns], sums=sums
        )

    @property
    def types(self) -> dict[str, str]:
        """The declared type of every column."""
        return {rule.name: rule.type for rule in self.rules}

    @property
    def inputs(self) -> list[str]:
        """The input columns: all columns except the key and the target."""
        return self.treated("dropped", "numeric", "coded", "dummy")

    @property
    def constants(self) -> dict[str, Value]:
        """The fill value of each column that is imputed with a constant."""
        return {
            name: CONSTANT_FILLS[fill]
            for fill in CONSTANT_FILLS
            for name in self.filled_by(fill)
        }

    @property
    def level_codes(self) -> dict[str, dict[str, float]]:
        """The level-to-code mapping of each coded column, empty if none is configured."""
        return {name: self.codes.get(name, {}) for name in self.treated("coded")}

    @property
    def quantities(self) -> list[str]:
        """The features that are numeric after ordinal encoding: all except dummy variables."""
        return [*self.treated("numeric", "coded"), *self.sums]
