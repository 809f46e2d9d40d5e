"""Adapter for using MLlib estimators as classifiers in a sweep."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.models.classifier import SCORES, Classifier
from panelkit.models.training import FEATURES, TrainingSet


@dataclass(frozen=True, repr=False)
class MLlibClassifier(Classifier):
    """Wraps an MLlib estimator that reads ``features`` and ``label`` and outputs ``probability``."""

    estimator: Estimator

    def __repr__(self) -> str:
        estimator = self.estimator
        params = {
            p.name: estimator.getOrDefault(p)
            for p in estimator.params
            if estimator.isSet(p)
        }
        return f"{type(estimator).__name__}({params})"

    def with_settings(self, **settings) -> Self:
        param_map = {
            self.estimator.getParam(name): value for name, value in settings.items()
        }
        return type(self)(self.estimator.copy(param_map))

    @classmethod
    def fit_and_score(
        cls, models: Sequence[Self], train: TrainingSet, test: DataFrame
    ) -> DataFrame:
        fitted_model = models[0].estimator.fit(_to_labelled_vectors(train))
        scored_df = fitted_model.transform(
            test.withColumn(FEATURES, array_to_vector(FEATURES))
        )
        scores = F.array_repeat(vector_to_array("probability")[1], len(models))
        return scored_df.select(*test.drop(FEATURES).columns, scores.alias(SCORES))


def _to_labelled_vectors(train: TrainingSet) -> DataFrame:
    label = F.col(train.label).cast("double").alias("label")
    return train.steady_rows.select(label, array_to_vector(FEATURES).alias(FEATURES))
