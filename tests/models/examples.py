"""Small synthetic labelled datasets with a known signal, as NumPy arrays and Spark DataFrames."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.models.classifier import score
from panelkit.models.training import TrainingSet, to_arrays


@dataclass
class Examples:
    features: np.ndarray
    labels: np.ndarray

    def rows(self, spark: SparkSession) -> DataFrame:
        columns = {
            "key": np.arange(len(self.labels)),
            "label": np.asarray(self.labels, np.int32),
            "features": to_arrays(np.asarray(self.features, float)),
        }
        return spark.createDataFrame(pa.table(columns))

    def training_set(self, spark: SparkSession) -> TrainingSet:
        return TrainingSet(self.rows(spark), "key", "label")


def planted(n_samples: int, seed: int) -> Examples:
    """Generate examples with an unscaled price, a count, three one-hot columns, a zero and a constant."""
    rng = np.random.default_rng(seed)
    price = rng.lognormal(6, 0.8, n_samples)
    count = rng.integers(1, 9, n_samples)
    one_hot = np.eye(3)[rng.integers(3, size=n_samples)]
    odds = np.exp(1.5 * (np.log(price) - 6) + one_hot @ [-2.5, -1.5, 0])
    labels = rng.random(n_samples) < odds / (1 + odds)
    return Examples(
        np.c_[price, count, one_hot, np.zeros(n_samples), np.ones(n_samples)],
        labels.astype(int),
    )


def score_matrix(models, train: TrainingSet, test: DataFrame) -> np.ndarray:
    """Return a score matrix with one column per model and the test rows sorted by key."""
    return np.array(
        [row.scores for row in sorted(score(models, train, test).collect())]
    )
