"""Input tables, constants and preprocessing rules shared by all home price jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from lintel import __version__
from lintel.functions.transforms import log_label, to_nullable_double
from lintel.operators.columns import cast_columns, get_numeric_columns, require_columns
from lintel.operators.preparation import Preparation
from lintel.operators.recipe import ColumnRule, Recipe
from lintel.operators.rows import drop_where, union_with_origin
from lintel.runtime import MAX_REPORT_ROWS, collect_at_most
from lintel.session import tune_for_wide_rows
from lintel.sources.csv import read_csv
from lintel.sources.parquet import compute_fingerprint, table_exists, read_table
from lintel.storage import Folder, get_shared_folder

KEY, PRICE = "id", "sale_price"
CLASS = "ms_sub_class"
FRONTAGE = "lot_frontage"
NEIGHBORHOOD = "neighborhood"

# Values of the `origin` column for training (sold) and scoring (unsold) homes.
TRAIN, SCORE = "train", "score"

# Very large homes that sold cheaply; they would bias a model toward lower prices for larger homes.
OUTLIER_CONDITION = f"{to_nullable_double('gr_liv_area')} > 4000 AND {to_nullable_double(PRICE)} < 300000"

# Total floor area is a better predictor of price than the area of any single floor.
FLOOR_AREA_SUMS = {"total_sf": ["total_bsmt_sf", "first_flr_sf", "second_flr_sf"]}

# Columns that order a home's versions in the feed; the greatest values mark the latest version.
FEED_VERSION_COLUMNS = ("changed_at", "feed_id")

# Source file and line of a home ingested from CSV. These columns are not features.
PROVENANCE_COLUMNS = ("file_id", "line_no")

# Dependencies of a recipe and model fitted on the sold homes only. MODEL_TABLES adds the unsold
# homes, whose category levels are included in the fit.
SALES_TABLES = ("homes_train", "column_rules", "level_codes")
MODEL_TABLES = (*SALES_TABLES, "homes_score")
TABLES = (*MODEL_TABLES, "price_template", "home_csv_lines", "home_feed")


def remove_outliers(df: DataFrame) -> DataFrame:
    """Drop outliers from the sold homes, keeping rows with a missing area or price."""
    return drop_where(df, expr(OUTLIER_CONDITION))


def with_label(df: DataFrame) -> DataFrame:
    """Add the log price as the `label` column; log prices are roughly normally distributed."""
    return df.withColumn("label", expr(log_label(PRICE)))


class Homes:
    """Lazily loaded input tables from one data directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        recipe_dir: str | None = None,
        power: float = Recipe.power,
    ) -> None:
        self.spark = tune_for_wide_rows(spark)
        self.power = power
        self.folder = Folder(spark, str(data_dir))
        self._recipe_folder = Folder(spark, str(recipe_dir or data_dir))

    def table(self, name: str) -> DataFrame:
        """Read an input table from Parquet, falling back to CSV cast to the recipe's types."""
        if table_exists(self.folder, name) or not self.folder.has(f"{name}.csv"):
            return read_table(self.folder, name)
        raw_df = read_csv(self.spark, self.folder.child(f"{name}.csv"), types={})
        types = {
            column: dtype
            for column, dtype in self.rules.types.items()
            if column in raw_df.columns
        }
        return cast_columns(raw_df, types)

    def output(
        self,
        job: str,
        out_dir: str | None,
        depends_on: Sequence[str] = (),
        settings: object = None,
    ) -> Folder:
        """Return a job's output folder. The default is stable across runs on this input folder.

        A job that must not reuse its saved output after the data or settings change passes its
        input tables as `depends_on`, along with its `settings`, to fingerprint the default path.
        """
        if out_dir:
            return Folder(self.spark, str(out_dir))
        base_folder = get_shared_folder(self.spark) / f"lintel-{__version__}"
        return (
            base_folder / compute_fingerprint(self.folder, depends_on, settings) / job
        )

    @cached_property
    def sold(self) -> DataFrame:
        """All sold homes, including outliers."""
        return self.table("homes_train").drop(*PROVENANCE_COLUMNS)

    @cached_property
    def unsold(self) -> DataFrame:
        """The unsold homes, used as the scoring set."""
        return self.table("homes_score").drop(*PROVENANCE_COLUMNS)

    @cached_property
    def kept(self) -> DataFrame:
        """The sold homes with outliers removed, including those with a missing price."""
        require_columns(self.sold, ["gr_liv_area", PRICE], "homes_train")
        return remove_outliers(self.sold)

    @cached_property
    def priced(self) -> DataFrame:
        """The `kept` homes that have a price."""
        return self.kept.filter(f"{to_nullable_double(PRICE)} IS NOT NULL")

    @cached_property
    def labelled(self) -> DataFrame:
        """The `kept` homes with a non-null `label`, used as the training set."""
        return with_label(self.kept).filter("label IS NOT NULL")

    @cached_property
    def stacked(self) -> DataFrame:
        """The union of the `kept` and unsold homes, tagged with an `origin` column."""
        return union_with_origin({TRAIN: self.kept, SCORE: self.unsold.drop(PRICE)})

    @cached_property
    def numbers(self) -> list[str]:
        """The numeric column names of the sold homes, including the price but not the key."""
        return get_numeric_columns(self.sold, without=[KEY])

    @cached_property
    def numeric_features(self) -> list[str]:
        """The numeric column names of the sold homes, excluding the key and the price."""
        return get_numeric_columns(self.sold, without=[KEY, PRICE])

    @cached_property
    def rules(self) -> Recipe:
        """The recipe from `column_rules`: types, fill rules and treatments, without level codes."""
        rows = self._settings(
            "column_rules", "col_name", "col_type", "fill_rule", "treatment"
        )
        rules = [ColumnRule(*row) for row in rows]
        return Recipe(
            rules, sums=FLOOR_AREA_SUMS, median_group=NEIGHBORHOOD, power=self.power
        )

    @cached_property
    def recipe(self) -> Recipe:
        """The full recipe: `rules` plus the category encodings from `level_codes`."""
        codes: dict[str, dict[str, float]] = {}
        rows = self._settings("level_codes", "col_name", "raw_level", "code_value")
        for column, level, code in rows:
            codes.setdefault(column, {})[level] = code
        return replace(self.rules, codes=codes)

    def learn(self, recipe: Recipe | None = None) -> Preparation:
        """Fit a full or partial recipe on sold and unsold homes so they share category levels."""
        recipe = recipe or self.recipe
        require_columns(self.sold, [KEY, *recipe.inputs], "homes_train")
        require_columns(self.unsold, [KEY, *recipe.inputs], "homes_score")
        return Preparation.learn(self.stacked, recipe)

    def in_table_order(self, columns: Collection[str]) -> list[str]:
        """Return the given columns in the schema order of the sold homes table."""
        return [name for name in self.sold.columns if name in columns]

    def _settings(self, table: str, *columns: str) -> list[Row]:
        df = read_table(self._recipe_folder, table).select(*columns)
        return sorted(collect_at_most(df, MAX_REPORT_ROWS, f"rows in {table}"))
