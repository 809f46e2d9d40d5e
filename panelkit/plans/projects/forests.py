"""Random forest size tuning and feature importance, using only the last fold's training set.

The test set is held out so that it remains valid for evaluating the selected model.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.forest import RandomForest
from panelkit.models.out_of_bag import feature_importance, out_of_bag_scores
from panelkit.models.sweep import fold_sets
from panelkit.operators.encode import collect_vocabulary
from panelkit.operators.metrics import roc_auc
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.features import build_one_hot_matrix
from panelkit.plans.projects.labels import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    project_labels,
)
from panelkit.plans.projects.scoring import LAST_FOLD, load_last_fold
from panelkit.storage import materialize


def forest_size_curve(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1, 10, 30, 100),
    depth: int = 10,
) -> DataFrame:
    """Compute out-of-bag metrics for each forest size.

    For each number of ``trees``, returns ``train_rows``, ``scored_rows`` (rows that are out-of-bag
    for at least one tree), and the ``mean_votes``, ``brier`` score and ``auc`` of the scored rows.
    """
    train, _ = load_last_fold(spark, data_dir)
    oob_scores = materialize(
        out_of_bag_scores(RandomForest(max(sizes), depth), train, sizes)
    )
    metrics = oob_scores.groupBy("trees").agg(
        F.count("*").alias("train_rows"),
        F.count("score").alias("scored_rows"),
        F.avg(F.nullifzero("votes")).alias("mean_votes"),
        F.avg((F.col("score") - F.col(TARGET)) ** 2).alias("brier"),
    )
    auc_by_size = roc_auc(oob_scores.dropna(subset="score"), "score", TARGET, ["trees"])
    return metrics.join(auc_by_size.select("trees", "auc"), "trees", "left")


def forest_feature_importance(
    spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 10
) -> DataFrame:
    """Compute the forest's feature importance, grouping one-hot features by source column."""
    labelled = project_labels(spark, data_dir)
    vocabulary = collect_vocabulary(labelled, CATEGORICAL_COLUMNS)
    matrix = build_one_hot_matrix(labelled, [LAST_FOLD], vocabulary)
    train, _ = fold_sets(matrix, LAST_FOLD.number, KEY, TARGET)
    source_cols = [
        *NUMERIC_COLUMNS,
        *FLAG_COLUMNS,
        *(name for name, values in vocabulary.items() for _ in values),
    ]
    return feature_importance(RandomForest(trees, depth), train, source_cols)
