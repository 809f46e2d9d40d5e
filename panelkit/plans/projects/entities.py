"""Project scoring with high-cardinality features: one weight per school, teacher and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.linear import LinearSvm, LogisticRegression
from panelkit.models.sparse import (
    INDICATORS,
    SparseModel,
    SparseTrainingSet,
    fit_sparse,
)
from panelkit.operators.encode import SparseIndicators, collect_vocabulary
from panelkit.operators.splits import TRAIN
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.features import feature_columns, build_one_hot_matrix
from panelkit.plans.projects.labels import CATEGORICAL_COLUMNS, build_modelling_table
from panelkit.plans.projects.scoring import LAST_FOLD
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs
from panelkit.storage import materialize

ENTITY_COLUMNS = (
    "schoolid",
    "teacher_acctid",
    "school_city",
    "school_district",
    "school_county",
)
MODEL_FAMILIES = {"logistic": LogisticRegression, "svm": LinearSvm}


def high_cardinality_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = ENTITY_COLUMNS,
    family: str = "logistic",
    c: float = 1.0,
) -> DataFrame:
    """Score the risk of slow funding with one-hot features for every school, teacher and location.

    The one-hot features for ``categories`` follow the dense features; rare values are never dropped
    or merged. The model, ``logistic`` or ``svm``, is fitted on the last fold's training set and
    scores its training and test rows. A single-class training set yields that class as the score;
    an empty one yields null. Writes the intercept and all weights to ``feature_weights``.
    """
    matrix, dense_names, encoder = _build_entity_matrix(spark, data_dir, categories)
    train = SparseTrainingSet(matrix.filter(F.col("split_role") == TRAIN), KEY, TARGET)
    model = None
    scored = matrix.withColumn("score", F.lit(train.positive_rate).cast("double"))
    if train.has_both_classes:
        model = fit_sparse(MODEL_FAMILIES[family](c), train)
        scored = model.score(matrix, KEY)
    Outputs(spark, output_dir).write(
        "feature_weights", _get_feature_weights(model, dense_names, encoder)
    )
    feature_count = (
        F.lit(len(dense_names) + encoder.size).cast("long").alias("feature_count")
    )
    return scored.select(KEY, "split_role", TARGET, feature_count, INDICATORS, "score")


def entity_selection(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ENTITY_COLUMNS,
    c: float = 0.3,
) -> DataFrame:
    """Select the schools, teachers, locations and other features that predict slow funding.

    Fits an L1 logistic regression on the same training rows as ``high_cardinality_scores``. Returns
    the ``position``, ``feature`` and ``weight`` of each nonzero coefficient; the intercept has a
    null position. The result is empty unless the training set contains both classes.
    """
    matrix, dense_names, encoder = _build_entity_matrix(spark, data_dir, categories)
    train = SparseTrainingSet(matrix.filter(F.col("split_role") == TRAIN), KEY, TARGET)
    model = (
        fit_sparse(LogisticRegression(c, "l1"), train)
        if train.has_both_classes
        else None
    )
    return _get_feature_weights(model, dense_names, encoder).filter(
        F.col("weight") != 0
    )


def _build_entity_matrix(
    spark: SparkSession, data_dir: str, categories: Sequence[str]
) -> tuple[DataFrame, list[str], SparseIndicators]:
    """Return the last fold's feature matrix, the dense feature names and the sparse encoder."""
    projects = load(spark, data_dir, "funding_projects")
    labelled = build_modelling_table(projects)
    vocabulary = collect_vocabulary(labelled, CATEGORICAL_COLUMNS)
    dense_names = list(feature_columns(vocabulary))
    encoder = SparseIndicators(projects, categories, first=len(dense_names))
    sparse_features = encoder.encode(projects.select(KEY, *categories), INDICATORS)
    matrix = materialize(
        build_one_hot_matrix(labelled, [LAST_FOLD], vocabulary).join(
            sparse_features, KEY
        )
    )
    return matrix, dense_names, encoder


def _get_feature_weights(
    model: SparseModel | None, dense_names: Sequence[str], encoder: SparseIndicators
) -> DataFrame:
    """Return ``position``, ``feature`` and ``weight`` rows; the intercept has a null position."""
    spark = encoder.levels.sparkSession
    names = ["intercept", *dense_names]
    weights = (
        [model.dense.intercept, *model.dense.weights] if model else [None] * len(names)
    )
    rows = zip([None, *range(len(dense_names))], names, weights)
    dense = spark.createDataFrame(
        list(rows), "position long, feature string, weight double"
    )

    sparse = encoder.levels.select("position", F.concat_ws("=", "column_name", "value"))
    if model:
        return dense.union(
            sparse.join(model.weights, "position", "left").fillna(0.0, "weight")
        )
    return dense.union(sparse.withColumn("weight", F.lit(None)))
