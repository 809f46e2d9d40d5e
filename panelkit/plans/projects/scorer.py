"""A fitted model bundled with its preprocessing state, for persistence and later scoring."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.ensemble import TreeEnsemble
from panelkit.models.forest import RandomForest
from panelkit.models.gradient import GradientBoosting
from panelkit.models.linear import LinearModel, LogisticRegression
from panelkit.models.training import FEATURES, TrainingSet
from panelkit.operators.encode import collect_vocabulary
from panelkit.operators.filters import keep_time_range
from panelkit.operators.impute import compute_fill_values, fill_nulls
from panelkit.operators.splits import Fold
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.features import (
    GAPPED_FOLDS,
    assemble_features,
    feature_columns,
)
from panelkit.plans.projects.labels import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    label_projects,
    encode_flags,
)
from panelkit.storage import current_revision, publish, publish_parquet


@dataclass(frozen=True)
class ProjectScorer:
    """Scores each project independently, imputing nulls with values learnt during training.

    ``model`` is ``None`` if training had fewer than two classes; every score is then ``base_rate``.
    """

    fills: dict[str, float | str | None]
    levels: dict[str, list[str]]
    model: LinearModel | TreeEnsemble | None
    base_rate: float | None

    @classmethod
    def fit(
        cls,
        projects: DataFrame,
        fold: Fold = GAPPED_FOLDS[-1],
        c: float = 1.0,
        trees: RandomForest | GradientBoosting | None = None,
    ) -> "ProjectScorer":
        """Fit ``trees``, or a logistic regression by default, on a fold's raw training projects."""
        vocabulary = collect_vocabulary(projects, CATEGORICAL_COLUMNS)
        train_df = keep_time_range(
            label_projects(projects), "date_posted", fold.train_start, fold.train_end
        )
        fill_values = (
            compute_fill_values(train_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
            .first()
            .asDict()
        )
        train = TrainingSet(
            _with_features(train_df, fill_values, vocabulary), KEY, TARGET
        )
        if not train.has_both_classes:
            return cls(fill_values, vocabulary, None, train.positive_rate)
        if trees:
            return cls(
                fill_values,
                vocabulary,
                TreeEnsemble.fit(trees, train),
                train.positive_rate,
            )
        [model] = LogisticRegression.fit([LogisticRegression(c)], train)
        return cls(fill_values, vocabulary, model, train.positive_rate)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer as a single-line JSON record.

        A tree ensemble is written to the ``nodes`` table first, and the record references that
        revision, so a failure between the two writes leaves the previous scorer intact.
        """
        serializable = self
        if isinstance(self.model, TreeEnsemble):
            revision = publish_parquet(self.model.to_table(spark), f"{path}/nodes")
            serializable = replace(self, model=revision.removeprefix(f"{path}/"))
        json_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(serializable)))
        )
        publish(spark, json_df.write.format("text"), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProjectScorer":
        """Load the latest scorer saved at ``path``."""
        revision = current_revision(spark, path)
        if revision is None:
            raise FileNotFoundError(f"No scorer has been saved at {path}")
        payload = json.loads(spark.read.text(revision).first()["value"])
        if isinstance(model := payload["model"], str):
            payload["model"] = TreeEnsemble.from_table(
                spark.read.parquet(f"{path}/{model}")
            )
        elif model:
            payload["model"] = LinearModel(
                **model | {"weights": tuple(model["weights"])}
            )
        return cls(**payload)

    def score(self, projects: DataFrame) -> DataFrame:
        """Predict slow-funding probability for raw projects in a batch or streaming DataFrame."""
        features_df = _with_features(encode_flags(projects), self.fills, self.levels)
        if isinstance(self.model, TreeEnsemble):
            return self.model.score(features_df.select(KEY, "date_posted", FEATURES))
        probability = (
            self.model.probability()
            if self.model
            else F.lit(self.base_rate).cast("double")
        )
        return features_df.select(KEY, "date_posted", probability.alias("score"))


def _with_features(
    projects: DataFrame, fill_values: dict, vocabulary: dict
) -> DataFrame:
    return fill_nulls(projects, fill_values).withColumn(
        FEATURES, assemble_features(feature_columns(vocabulary))
    )
