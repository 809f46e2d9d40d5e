"""Base classes and scoring entry point for binary classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.models.training import FEATURES, TrainingSet

SCORES = "scores"


class Classifier(ABC):
    """Base class holding a binary classifier's settings. Subclasses are frozen dataclasses."""

    def with_settings(self, **settings) -> Self:
        """Return a copy with the given settings overridden."""
        return replace(self, **settings)

    def shared_fit(self) -> Hashable:
        """Return a key that is equal for classifiers of the same type that can share a fit.

        For example, a fitted forest contains all its smaller and shallower forests. Sharing a fit
        never changes results: each classifier scores the same as if it were fitted separately.
        """
        return self

    def passes(self) -> int:
        """Estimate the number of sequential data passes, so a sweep can start long fits first."""
        return 10

    @classmethod
    @abstractmethod
    def fit_and_score(
        cls, models: Sequence[Self], train: TrainingSet, test: DataFrame
    ) -> DataFrame:
        """Implement ``score`` for a training set that contains both classes."""


class MultiFoldClassifier(Classifier):
    """A classifier that needs many data passes, which a sweep shares across all folds."""

    @classmethod
    @abstractmethod
    def fit_and_score_folds(
        cls, models: Sequence[Self], folds: Sequence[tuple[TrainingSet, DataFrame]]
    ) -> list[DataFrame]:
        """Return the ``fit_and_score`` result for each (train, test) fold."""

    @classmethod
    def fit_and_score(
        cls, models: Sequence[Self], train: TrainingSet, test: DataFrame
    ) -> DataFrame:
        return cls.fit_and_score_folds(models, [(train, test)])[0]


def score(
    models: Sequence[Classifier], train: TrainingSet, test: DataFrame
) -> DataFrame:
    """Fit classifiers that share a fit, and replace ``features`` with ``scores`` in ``test``.

    ``scores`` holds the probability of label 1 for each classifier. If the training set contains
    only one class, the score is that label; if it is empty, the score is null.
    """
    if len({(type(model), model.shared_fit()) for model in models}) != 1:
        raise ValueError("The classifiers cannot share a fit")
    if train.has_both_classes:
        return models[0].fit_and_score(models, train, test)
    constant_score = F.lit(train.positive_rate).cast("double")
    return test.withColumn(SCORES, F.array_repeat(constant_score, len(models))).drop(
        FEATURES
    )
