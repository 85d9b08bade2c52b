"""The whole study from one entry point, resumable at every step and every trial."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lintel.boosting.model import Model
from lintel.boosting.settings import Settings
from lintel.boosting.training import training_data
from lintel.boosting.tuning import Grid, refit_on_top_features, tune_in_stages
from lintel.boosting.validation import Trial, Validator
from lintel.operators.preparation import Preparation
from lintel.operators.profile import get_table_shapes
from lintel.plans import (
    distributions,
    encoding,
    features,
    folding,
    models,
    pricing,
    profiling,
    tables,
    tuning,
)
from lintel.plans.homes import KEY, MODEL_TABLES, PRICE, Homes
from lintel.runtime import run_concurrently
from lintel.sources.csv import read_export
from lintel.sources.parquet import compute_fingerprint
from lintel.storage import Folder, stored

log = logging.getLogger(__name__)

PROGRESS_FILE = "progress.json"

EXPLORATION_REPORTS = (
    profiling.missing_ratio,
    profiling.price_correlated_features,
    distributions.normal_columns,
    distributions.price_normal_fit,
    distributions.price_histogram,
    distributions.price_density_curve,
    distributions.price_qq_points,
    distributions.scatter_bins,
    encoding.class_price_ranking,
    encoding.text_cardinality,
    features.skewness_profile,
)


@dataclass(frozen=True)
class Design:
    """What a study tries: the tuning `stages` from a `start`, against `preset` and `milestones`."""

    start: Settings = tuning.FIRST_STAGE
    stages: Grid = field(default_factory=tuning.STAGES.copy)
    preset: Settings = models.FINAL
    milestones: Mapping[str, Settings] = field(default_factory=tuning.MILESTONES.copy)
    cutoffs: Sequence[int] = tuning.CUTOFFS
    kept_features: int = models.Setup.kept_features
    n_folds: int = models.Setup.n_folds
    power: float = models.Setup.power


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: Design = Design(),
) -> DataFrame:
    """Run the whole study: check, profile, prepare, tune, select, compare, predict and write.

    A rerun on the same inputs skips the finished steps, and within a step the finished trials.
    Returns the size of every report and of the price file.
    """
    homes = Homes(spark, data_dir)
    out = homes.output("full_study_run", out_dir)
    record = tuning.trial_record(homes, out_dir)
    return Study(homes, out, record, design).run()


class Study:
    """The study's steps. Each takes what it needs from the outputs of those before it."""

    def __init__(
        self, homes: Homes, out: Folder, record: Folder, design: Design
    ) -> None:
        self._homes = homes
        self._out = out
        self._record = record
        self._design = design
        self._spark = homes.spark
        self._data_dir = homes.folder.path
        self._reports = out / "reports"
        self._prepared = out / "prepared"
        self._inputs = compute_fingerprint(
            homes.folder, [*MODEL_TABLES, "price_template"], design
        )
        progress = out.read_json(PROGRESS_FILE) if out.has(PROGRESS_FILE) else {}
        self._finished: list[str] = progress.get(self._inputs, [])

    def run(self) -> DataFrame:
        """Run the steps that are not finished yet, and list the outputs."""
        self._step("explore", self._explore)
        self._step("prepare", self._prepare)
        self._step("model", self._model)
        self._step("predict", self._predict)
        outputs = {
            name: self._reports.read_table(name) for name in self._reports.names()
        }
        outputs[pricing.PRICE_FILE] = read_export(self._out, pricing.PRICE_FILE, {})
        return get_table_shapes(outputs).withColumnRenamed("step_name", "output_name")

    def _step(self, name: str, action: Callable[[], None]) -> None:
        if name in self._finished:
            log.info("step %s is already finished", name)
            return
        log.info("running step %s", name)
        action()
        self._finished.append(name)
        self._out.write_json(PROGRESS_FILE, {self._inputs: self._finished})

    def _explore(self) -> None:
        def write(job: Callable[[SparkSession, str], DataFrame]) -> None:
            self._reports.write_table(job.__name__, job(self._spark, self._data_dir))

        run_concurrently(
            self._spark, write, (tables.template_key_audit, *EXPLORATION_REPORTS)
        )
        profiling.profile_training_homes(
            self._spark, self._data_dir, self._reports.path
        )

    def _prepare(self) -> None:
        places = self._spark, self._data_dir, self._prepared.path
        features.prepare_features(*places, self._design.power)
        folding.kfold_assign(*places, self._design.n_folds)

    def _model(self) -> None:
        folds = self._prepared.read_table("folds")
        matrix = stored(self._prepared.read_table("train_matrix").join(folds, KEY))
        with training_data(
            matrix, Preparation.load(self._prepared).feature_names
        ) as data:
            validator = Validator(data, self._record)
            self._step("tune", partial(self._tune, validator))
            self._step("compare", partial(self._compare, validator))
            self._step("select", partial(self._select, validator))

    def _tune(self, validator: Validator) -> None:
        trials, winner = tune_in_stages(
            validator, self._design.start, self._design.stages
        )
        self._reports.write_table("tuning_trials", trials)
        self._out.write_json("winning_settings.json", asdict(winner))

    def _compare(self, validator: Validator) -> None:
        preset_model = validator.data.fit(self._design.preset)
        preset_model.save(self._out / "preset_model")
        board = tuning.milestone_leaderboard(
            validator, self._design.milestones, preset_model, self._design.kept_features
        )
        self._reports.write_table("leaderboard", board)

    def _select(self, validator: Validator) -> None:
        """Take the tuned settings if they beat the preset ones, and refit on the best features."""
        model = Model.load(self._out / "preset_model")
        tuned = Settings(**self._out.read_json("winning_settings.json"))
        preset_score, tuned_score = validator.score(
            [Trial(model.settings), Trial(tuned)]
        )
        if tuned_score.rmse < preset_score.rmse:
            model = validator.data.fit(tuned)
        self._reports.write_table(
            "feature_importance", models.build_importance_table(self._spark, model)
        )
        n_kept = self._design.kept_features
        cutoffs = tuning.choose_features(
            validator, model, self._design.cutoffs, n_kept, self._out
        )
        self._reports.write_table("feature_cutoffs", cutoffs)
        refit_on_top_features(validator.data, model, n_kept).save(self._out)

    def _predict(self) -> None:
        preparation = Preparation.load(self._prepared)
        model = Model.load(self._out)
        prices = models.predict_home_prices(
            self._homes.unsold, preparation, model, keep=[KEY]
        )
        pricing.hand_in(
            pricing.price_template(self._homes), prices.select(KEY, PRICE), self._out
        )
