"""Single-feature delinquency baselines for benchmarking fitted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.operators import metrics, ranking
from panelkit.operators.columns import numeric_columns
from panelkit.operators.reshape import melt, union_all, append_null_row
from panelkit.plans.credit import KEY, LABEL
from panelkit.sources.catalog import load

SCORE_COLUMN = "revolving_utilization"


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion metrics for predicting delinquency from any payment 90 days late."""
    was_late = zero_if_null("times_90_days_late") > 0
    metrics_df = metrics.confusion_metrics(
        load(spark, data_dir, "credit_records"), was_late, LABEL
    )
    return metrics_df.drop("f1_score", "balanced_accuracy")


def threshold_metrics(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = metrics.THRESHOLDS
) -> DataFrame:
    """Evaluate credit utilization as a score at each decision threshold."""
    records_df = load(spark, data_dir, "credit_records")
    return metrics.threshold_metrics(records_df, SCORE_COLUMN, LABEL, thresholds)


def flag_top_percent(
    spark: SparkSession, data_dir: str, percent: float = 5
) -> DataFrame:
    """Rank borrowers by credit utilization and flag the top ``percent`` percent."""
    scores_df = load(spark, data_dir, "credit_records").select(
        KEY, F.col(SCORE_COLUMN).alias("score")
    )
    return ranking.flag_top_percent(scores_df, "score", KEY, percent)


def metrics_at_k(
    spark: SparkSession, data_dir: str, percents: Sequence[float] = metrics.TOP_PERCENTS
) -> DataFrame:
    """Compute precision, recall and F1 for the top k% by utilization, per tie-breaking rule."""
    records_df = load(spark, data_dir, "credit_records")
    metrics_df = union_all(
        metrics.metrics_at_k(
            records_df, SCORE_COLUMN, LABEL, KEY, percents, tie_rule=rule
        ).withColumn("tie_rule", F.lit(rule))
        for rule in metrics.TIE_RULES
    )
    return metrics_df.select(
        "k_percent", "tie_rule", "flagged", "tp", "precision", "recall", "f1_score"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve using credit utilization as the score."""
    return metrics.roc_curve(
        load(spark, data_dir, "credit_records"), SCORE_COLUMN, LABEL
    )


def precision_recall_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and the share of borrowers flagged per utilization threshold."""
    records_df = load(spark, data_dir, "credit_records")
    return metrics.precision_recall_by_population(records_df, SCORE_COLUMN, LABEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature used as a score."""
    records_df = load(spark, data_dir, "credit_records")
    feature_cols = numeric_columns(records_df, without=[KEY, LABEL])
    scores_df = melt(
        append_null_row(records_df), [LABEL], feature_cols, "score_name", "score"
    )
    return metrics.roc_auc(scores_df, "score", LABEL, by=["score_name"])


def approx_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate the ROC AUC of each numeric feature without sorting."""
    records_df = load(spark, data_dir, "credit_records")
    feature_cols = numeric_columns(records_df, without=[KEY, LABEL])
    estimates_df = metrics.estimate_roc_auc(records_df, feature_cols, LABEL, tolerance)
    return estimates_df.withColumnRenamed("auc", "auc_estimate")
