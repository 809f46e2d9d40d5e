"""Feature attributions for tree ensemble predictions of slow funding, per project and overall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.ensemble import TreeEnsemble
from panelkit.models.forest import RandomForest
from panelkit.models.gradient import GradientBoosting
from panelkit.models.sweep import fold_sets
from panelkit.models.training import FEATURES
from panelkit.operators.encode import collect_vocabulary
from panelkit.operators.ranking import flag_top_percent
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.features import build_one_hot_matrix
from panelkit.plans.projects.labels import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    project_labels,
)
from panelkit.plans.projects.scoring import LAST_FOLD
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

_REASONS_SCHEMA = (
    f"{KEY} string, {TARGET} int, score_rank long, score double, base double, reason_no int, "
    "feature string, effect double"
)
_EFFECTS_SCHEMA = (
    "feature string, projects long, mean_abs_effect double, least_effect double, "
    "greatest_effect double, mean_if_slow double, mean_if_quick double"
)


def forest_flag_reasons(
    spark: SparkSession,
    data_dir: str,
    percent: float = 5.0,
    reasons: int = 3,
    trees: int = 100,
    depth: int = 10,
) -> DataFrame:
    """Return the top contributing features for each test project flagged by a random forest.

    Flags the top ``percent`` of the last fold's test projects by slow-funding score. Each gets one
    row for each of the ``reasons`` features that raise its ``score`` most above the baseline
    ``base``, with the contribution in ``effect``. The result is empty unless the training set
    contains both classes.
    """
    ensemble, test, feature_names = _fit_last_fold(
        spark, data_dir, RandomForest(trees, depth)
    )
    if ensemble is None:
        return spark.createDataFrame([], _REASONS_SCHEMA)
    scored = materialize(ensemble.score(test.withColumn("inputs", F.col(FEATURES))))
    flagged = flag_top_percent(scored, "score", KEY, percent).filter(
        F.col("flagged") == 1
    )
    flagged = flagged.select(KEY, TARGET, "score_rank", F.col("inputs").alias(FEATURES))
    # Repartition because ranking concentrates the flagged rows in the first few partitions.
    explained = ensemble.explain(
        flagged.repartition(get_shuffle_partitions(spark), KEY), feature_names
    )
    sortable_effects = F.transform(
        F.map_entries("effects"),
        lambda entry: F.struct(
            -entry.value, entry.key.alias("feature"), entry.value.alias("effect")
        ),
    )
    top_effects = F.posexplode(
        F.slice(F.array_sort(sortable_effects), 1, reasons)
    ).alias("place", "reason")
    reason_cols = (
        (F.col("place") + 1).alias("reason_no"),
        "reason.feature",
        "reason.effect",
    )
    project_cols = KEY, TARGET, "score_rank", "score", "base"
    return explained.select(*project_cols, top_effects).select(
        *project_cols, *reason_cols
    )


def boosting_feature_effects(
    spark: SparkSession, data_dir: str, rounds: int = 100, depth: int = 3
) -> DataFrame:
    """Summarise per-feature log-odds contributions of boosted trees on the last fold's test set.

    A feature is useful if its mean effect is higher for slowly funded projects than for the
    others. The result is empty unless the training set contains both classes.
    """
    ensemble, test, feature_names = _fit_last_fold(
        spark, data_dir, GradientBoosting(rounds, depth)
    )
    if ensemble is None:
        return spark.createDataFrame([], _EFFECTS_SCHEMA)
    exploded_effects = F.explode("effects").alias("feature", "effect")
    effects = ensemble.explain(test, feature_names).select(TARGET, exploded_effects)
    effect = F.col("effect")
    return effects.groupBy("feature").agg(
        F.count("*").alias("projects"),
        F.avg(F.abs(effect)).alias("mean_abs_effect"),
        F.min(effect).alias("least_effect"),
        F.max(effect).alias("greatest_effect"),
        F.avg(F.when(F.col(TARGET) == 1, effect)).alias("mean_if_slow"),
        F.avg(F.when(F.col(TARGET) == 0, effect)).alias("mean_if_quick"),
    )


def _fit_last_fold(
    spark: SparkSession, data_dir: str, model: RandomForest | GradientBoosting
) -> tuple[TreeEnsemble | None, DataFrame, list[str]]:
    """Return the fitted ensemble, the test set and the source column of each feature index."""
    labelled = project_labels(spark, data_dir)
    vocabulary = collect_vocabulary(labelled, CATEGORICAL_COLUMNS)
    matrix = build_one_hot_matrix(labelled, [LAST_FOLD], vocabulary)
    train, test = fold_sets(matrix, LAST_FOLD.number, KEY, TARGET)
    feature_names = [
        *NUMERIC_COLUMNS,
        *FLAG_COLUMNS,
        *(name for name, values in vocabulary.items() for _ in values),
    ]
    return (
        TreeEnsemble.fit(model, train) if train.has_both_classes else None,
        test,
        feature_names,
    )
