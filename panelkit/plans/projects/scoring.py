"""Fit each classifier family on the last fold and score that fold's test projects."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.bagging import Bagging
from panelkit.models.boosting import AdaBoost
from panelkit.models.classifier import SCORES, Classifier, score
from panelkit.models.forest import RandomForest
from panelkit.models.gradient import GradientBoosting
from panelkit.models.kdtree import Neighborhood
from panelkit.models.linear import LinearSvm, LogisticRegression
from panelkit.models.neighbors import NearestNeighbors, nearest_neighbors
from panelkit.models.sweep import fold_sets
from panelkit.models.training import TrainingSet, map_features
from panelkit.models.tree import DecisionTree
from panelkit.operators.joins import join_many
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.features import GAPPED_FOLDS, build_one_hot_matrix
from panelkit.plans.projects.labels import project_labels
from panelkit.session import run_concurrently
from panelkit.sources.outputs import Outputs

LAST_FOLD = GAPPED_FOLDS[-1]


def load_last_fold(spark: SparkSession, data_dir: str) -> tuple[TrainingSet, DataFrame]:
    """Load the training and test sets of the last gapped fold."""
    matrix = build_one_hot_matrix(project_labels(spark, data_dir), [LAST_FOLD])
    return fold_sets(matrix, LAST_FOLD.number, KEY, TARGET)


def score_last_fold(
    spark: SparkSession, data_dir: str, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Return the last fold's test projects with their target and a score column per classifier."""
    train, test = load_last_fold(spark, data_dir)

    def fit_and_score(name: str, classifier: Classifier) -> DataFrame:
        return score([classifier], train, test).select(
            KEY, TARGET, F.col(SCORES)[0].alias(name)
        )

    scored_dfs = run_concurrently(
        spark, (partial(fit_and_score, *item) for item in classifiers.items())
    )
    return join_many(scored_dfs, [KEY])


def logistic_scores(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Predict slow-funding probability with an L2-regularised logistic regression."""
    return score_last_fold(spark, data_dir, {"score": LogisticRegression(c)})


def logistic_penalty_path(
    spark: SparkSession, data_dir: str, strengths: Sequence[float] = (0.01, 0.1, 1.0)
) -> DataFrame:
    """Compute a logistic regression's L1 regularisation path to show which weights stay nonzero."""
    train, _ = load_last_fold(spark, data_dir)
    models = [None] * len(strengths)
    if train.has_both_classes:
        models = LogisticRegression.fit(
            [LogisticRegression(c, "l1") for c in strengths], train
        )
    path_records = [
        {
            "c": float(c),
            "train_rows": train.size,
            "objective": model and model.objective,
            "intercept": model and model.intercept,
            "weights": model and model.weights,
            "nonzero_weights": model and np.count_nonzero(model.weights),
        }
        for c, model in zip(strengths, models)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(path_records),
        "c double, train_rows long, objective double, intercept double, weights array<double>, "
        "nonzero_weights int",
    )


def decision_tree_scores(
    spark: SparkSession, data_dir: str, depth: int = 5, min_split: int = 50
) -> DataFrame:
    """Predict slow-funding probability with a decision tree, including the leaf ID and size."""
    train, test = load_last_fold(spark, data_dir)
    if not train.size:
        return test.selectExpr(
            KEY, TARGET, "0L leaf_id", "0L leaf_rows", "double(NULL) score"
        )
    tree = DecisionTree("gini", depth, min_split).fit(train)

    def describe_leaves(matrix: np.ndarray) -> dict:
        leaf_ids = tree.descend(matrix, 0)
        return {
            "leaf_id": leaf_ids,
            "leaf_rows": tree.weight[leaf_ids].astype(int),
            "score": tree.value[leaf_ids],
        }

    return map_features(
        test, describe_leaves, "leaf_id long, leaf_rows long, score double"
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 10
) -> DataFrame:
    """Predict slow-funding probability with a random forest."""
    return score_last_fold(spark, data_dir, {"score": RandomForest(trees, depth)})


def gradient_boosting_scores(
    spark: SparkSession, data_dir: str, rounds: int = 100, depth: int = 3
) -> DataFrame:
    """Predict slow-funding probability with stochastic gradient-boosted trees."""
    return score_last_fold(spark, data_dir, {"score": GradientBoosting(rounds, depth)})


def stopped_boosting_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rounds: int = 1000,
    depth: int = 3,
    rate: float = 0.1,
    patience: int = 10,
) -> DataFrame:
    """Predict slow-funding probability with gradient boosting and early stopping.

    A 20% holdout of the training set determines ``rounds``; the test set is not used for this.
    Writes the holdout loss after each attempted round to ``boosting_losses``.
    """
    (train, test), losses = load_last_fold(spark, data_dir), []
    scored = test.withColumn("score", F.lit(train.positive_rate).cast("double"))
    rounds = 0
    if train.has_both_classes:
        model = GradientBoosting(max_rounds, depth, rate, patience=patience).fit(train)
        scored = map_features(
            test, lambda matrix: {"score": model.probability(matrix)}, "score double"
        )
        losses, rounds = model.losses, len(model.trees)
    loss_curve = spark.createDataFrame(
        list(enumerate(losses)), "rounds int, holdout_log_loss double"
    )
    Outputs(spark, output_dir).write("boosting_losses", loss_curve.coalesce(1))
    return scored.select(KEY, TARGET, F.lit(rounds).alias("rounds"), "score")


def adaboost_scores(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Score slow funding with discrete (SAMME) and real (SAMME.R) AdaBoost on decision stumps."""
    classifiers = {
        "samme_score": AdaBoost("SAMME", rounds),
        "samme_r_score": AdaBoost("SAMME.R", rounds),
    }
    return score_last_fold(spark, data_dir, classifiers)


def bagging_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score slow funding with bagged unpruned trees: 10 on full-size samples, 100 on small ones."""
    ensembles = {
        "full_score": Bagging(trees=10),
        "small_score": Bagging(trees=100, rows=32),
    }
    return score_last_fold(spark, data_dir, ensembles)


def linear_svm_scores(spark: SparkSession, data_dir: str, c: float = 0.01) -> DataFrame:
    """Return the linear SVM margin and the calibrated slow-funding probability."""
    train, test = load_last_fold(spark, data_dir)
    probability = F.lit(train.positive_rate).cast("double")
    margin = 2 * probability - 1
    if train.has_both_classes:
        svm, calibrator = LinearSvm(c).fit(train)
        margin = svm.margin()
        probability = calibrator.probability(F.array("margin"))
    return test.select(KEY, TARGET, margin.alias("margin")).withColumn(
        "score", probability
    )


def knn_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Score each test project from the labels of its exact ``k`` nearest training neighbors."""
    train, test = load_last_fold(spark, data_dir)
    votes = (
        nearest_neighbors(train, test, Neighborhood(k))
        .groupBy(KEY)
        .agg(
            NearestNeighbors(k, "uniform").vote().alias("uniform_score"),
            NearestNeighbors(k, "distance").vote().alias("distance_score"),
            F.max("distance").alias("kth_distance"),
        )
    )
    return test.select(KEY, TARGET).join(votes, KEY, "left")


def approx_nearest_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, reach: float = 0.75
) -> DataFrame:
    """Find approximate nearest training neighbors per test project, trading recall for speed."""
    train, test = load_last_fold(spark, data_dir)
    neighbors = nearest_neighbors(train, test, Neighborhood(k, reach, decimals=None))
    return neighbors.withColumnRenamed("neighbor_label", "neighbor_target")
