"""`pyspark.ml` stages for feature preparation and boosted trees.

The stages compose in a `Pipeline`, so `CrossValidator` refits all of them within each fold, and the
fitted models are persisted as part of a `PipelineModel`. Features are an `array<double>` column
instead of a vector so that missing values remain null.
"""

from __future__ import annotations

from dataclasses import asdict, fields

from pyspark.ml import Estimator
from pyspark.ml import Model as FittedStage
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from lintel.boosting.model import Model
from lintel.boosting.settings import Settings
from lintel.boosting.training import training_data
from lintel.operators.preparation import Preparation
from lintel.operators.recipe import Recipe
from lintel.storage import Folder

FEATURE_NAMES_METADATA_KEY = "feature_names"


class FeaturePreparer(Estimator):
    """Estimator that fits a recipe's modes, medians and categorical levels."""

    def __init__(self, recipe: Recipe) -> None:
        super().__init__()
        self.recipe = recipe

    def _fit(self, dataset: DataFrame) -> FeaturePreparerModel:
        return FeaturePreparerModel(Preparation.learn(dataset, self.recipe))


class BoostedTreeRegressor(Estimator):
    """Fits boosted trees to predict `label` from `features`. Each `Settings` field is a param."""

    def __init__(self, key: str = "id", **settings: float) -> None:
        super().__init__()
        self.key = key
        for field in fields(Settings):
            setattr(
                self, field.name, Param(self, field.name, f"see Settings.{field.name}")
            )
        self._set(**asdict(Settings(**settings)))

    def _fit(self, dataset: DataFrame) -> BoostedTreeModel:
        params = Settings(
            **{field.name: self.getOrDefault(field.name) for field in fields(Settings)}
        )
        with training_data(
            dataset, _get_feature_names(dataset), self.key
        ) as train_data:
            return BoostedTreeModel(train_data.fit(params))


class _PersistableModel(FittedStage, MLReadable, MLWritable):
    """Base class for fitted models that delegate saving and loading to their `state`."""

    state_type: type[Preparation] | type[Model]

    def __init__(self, state: Preparation | Model) -> None:
        super().__init__()
        self.state = state

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)

    def write(self) -> MLWriter:
        return _StateWriter(self)


class FeaturePreparerModel(_PersistableModel):
    """Replaces the recipe's input columns with `features` and passes other columns through."""

    state_type = Preparation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in dataset.columns if name not in self.state.recipe.inputs
        ]
        features_df = self.state.matrix(dataset, keep=passthrough_cols)
        return features_df.withMetadata(
            "features", {FEATURE_NAMES_METADATA_KEY: self.state.feature_names}
        )


class BoostedTreeModel(_PersistableModel):
    """Adds a `prediction` column using the fitted tree ensemble."""

    state_type = Model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.predict(dataset, _get_feature_names(dataset))


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.state.save(Folder(self.sparkSession, path))


class _StateReader(MLReader):
    def __init__(self, stage_type: type[_PersistableModel]) -> None:
        super().__init__()
        self._stage_type = stage_type

    def load(self, path: str) -> _PersistableModel:
        return self._stage_type(
            self._stage_type.state_type.load(Folder(self.sparkSession, path))
        )


def _get_feature_names(features_df: DataFrame) -> list[str]:
    feature_names = features_df.schema["features"].metadata.get(
        FEATURE_NAMES_METADATA_KEY
    )
    if feature_names is None:
        raise ValueError(
            f"the column features needs its {FEATURE_NAMES_METADATA_KEY} as metadata"
        )
    return feature_names
