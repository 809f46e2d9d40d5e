"""Time-based cross-validation folds and feature matrices for their training and test splits."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.operators import encode
from panelkit.operators.impute import impute
from panelkit.operators.splits import Fold, tag_folds, time_folds
from panelkit.plans.projects import KEY, TARGET
from panelkit.plans.projects.labels import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    SLOW_AFTER_DAYS,
    label_projects,
    project_labels,
)
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs

FIRST_DAY = date(2012, 1, 1)
LAST_DAY = date(2013, 12, 31)
WINDOW_MONTHS = 6

EXPANDING_FOLDS = time_folds(FIRST_DAY, LAST_DAY, WINDOW_MONTHS)
GAPPED_FOLDS = time_folds(
    FIRST_DAY, LAST_DAY, WINDOW_MONTHS, SLOW_AFTER_DAYS, first_number=1
)

LABEL_ENCODED_CATEGORIES = (
    "school_metro",
    "primary_focus_subject",
    "primary_focus_area",
    "secondary_focus_subject",
    "secondary_focus_area",
    "teacher_prefix",
    "school_state",
)
ONE_HOT_CATEGORIES = ("resource_type", "poverty_level", "grade_level")

SPLIT_KEYS = ("fold", "split_role")
_ASSIGNMENT_COLUMNS = ("fold", KEY, "split_role")


def feature_columns(
    vocabulary: Mapping[str, Sequence[str]],
    numeric_cols: Sequence[str] = (*NUMERIC_COLUMNS, *FLAG_COLUMNS),
) -> dict[str, Column]:
    """Return feature expressions by name: numeric columns (nulls as 0), then one-hot indicators."""
    return {name: zero_if_null(name) for name in numeric_cols} | encode.indicators(
        vocabulary
    )


def assemble_features(features: Mapping[str, Column]) -> Column:
    """Assemble the feature expressions into a single ``features`` array of doubles."""
    return F.array(*features.values()).cast("array<double>").alias("features")


def assign_splits(projects: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Assign each project to the training or test split of every fold that includes it."""
    return tag_folds(projects, "date_posted", folds).select(
        *_ASSIGNMENT_COLUMNS, "date_posted"
    )


def impute_splits(
    projects: DataFrame, folds: Sequence[Fold] = GAPPED_FOLDS
) -> DataFrame:
    """Assign projects to splits and impute missing values from each split's own statistics."""
    return impute(
        tag_folds(projects, "date_posted", folds),
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
        by=SPLIT_KEYS,
    )


def build_imputed_features(
    projects: DataFrame, folds: Sequence[Fold] = GAPPED_FOLDS
) -> DataFrame:
    """Return only the split assignment, numeric and categorical columns of ``impute_splits``."""
    imputed = impute_splits(
        projects.select(KEY, "date_posted", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS),
        folds,
    )
    return imputed.select(*_ASSIGNMENT_COLUMNS, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)


def build_one_hot_matrix(
    labelled: DataFrame,
    folds: Sequence[Fold] = GAPPED_FOLDS,
    vocabulary: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Build the per-fold feature matrix with every categorical column one-hot encoded.

    ``vocabulary`` defaults to the values in the full table, so all splits share one feature layout.
    """
    features = feature_columns(
        vocabulary or encode.collect_vocabulary(labelled, CATEGORICAL_COLUMNS)
    )
    return impute_splits(labelled, folds).select(
        *_ASSIGNMENT_COLUMNS, TARGET, assemble_features(features)
    )


def build_matrix_and_write_names(
    labelled: DataFrame, outputs: Outputs, folds: Sequence[Fold] = GAPPED_FOLDS
) -> DataFrame:
    """Write the ``feature_names`` output and return the result of ``build_one_hot_matrix``."""
    vocabulary = encode.collect_vocabulary(labelled, CATEGORICAL_COLUMNS)
    feature_names = F.posexplode(F.lit(list(feature_columns(vocabulary)))).alias(
        "position", "feature"
    )
    outputs.write(
        "feature_names", outputs.spark.range(1, numPartitions=1).select(feature_names)
    )
    return build_one_hot_matrix(labelled, folds, vocabulary)


def build_label_encoded_matrix(
    projects: DataFrame, folds: Sequence[Fold] = EXPANDING_FOLDS
) -> DataFrame:
    """Build a narrower per-fold matrix from raw projects by label-encoding most categorical columns."""
    vocabulary = encode.collect_vocabulary(projects, ONE_HOT_CATEGORIES)
    encoded = encode.category_codes(
        impute(label_projects(projects), NUMERIC_COLUMNS), LABEL_ENCODED_CATEGORIES
    )
    features = feature_columns(
        vocabulary, (*NUMERIC_COLUMNS, *FLAG_COLUMNS, *LABEL_ENCODED_CATEGORIES)
    )
    with_folds = tag_folds(encoded, "date_posted", folds)
    return with_folds.select(*_ASSIGNMENT_COLUMNS, TARGET, assemble_features(features))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each project's categorical values as indices into a sorted vocabulary."""
    categories = load(spark, data_dir, "funding_projects").select(
        KEY, *LABEL_ENCODED_CATEGORIES
    )
    return encode.category_codes(categories, LABEL_ENCODED_CATEGORIES)


def expanding_folds(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    window_months: int = WINDOW_MONTHS,
) -> DataFrame:
    """Assign projects to time-based validation folds with an expanding training window."""
    folds = time_folds(start, end, window_months)
    return assign_splits(load(spark, data_dir, "funding_projects"), folds)


def gapped_folds(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    window_months: int = WINDOW_MONTHS,
    gap_days: int = SLOW_AFTER_DAYS,
) -> DataFrame:
    """Assign projects to time-based validation folds, with a gap for training labels to mature."""
    folds = time_folds(start, end, window_months, gap_days, first_number=1)
    return assign_splits(load(spark, data_dir, "funding_projects"), folds)


def impute_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the gapped folds with each split's own medians and modes."""
    return build_imputed_features(load(spark, data_dir, "funding_projects"))


def fold_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled feature matrix for the gapped folds and write the feature names."""
    return build_matrix_and_write_names(
        project_labels(spark, data_dir), Outputs(spark, output_dir)
    )
