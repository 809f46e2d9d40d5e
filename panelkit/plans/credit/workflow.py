"""End-to-end pipeline to train and evaluate a delinquency classifier from raw credit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import zero_if_null
from panelkit.models.classifier import SCORES, score
from panelkit.models.linear import LogisticRegression
from panelkit.models.training import FEATURES, TrainingSet
from panelkit.operators import encode, metrics, profile
from panelkit.operators.columns import numeric_columns
from panelkit.operators.filters import keep_values
from panelkit.operators.impute import impute
from panelkit.operators.splits import TEST, TRAIN, holdout_split
from panelkit.plans.credit import KEY, LABEL
from panelkit.session import run_concurrently
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs

# The three late-payment counts are highly correlated, so only one is used.
PREDICTORS = ("times_90_days_late", "number_of_dependents", "age", "debt_ratio")


def prepare_features(imputed_df: DataFrame) -> DataFrame:
    """Add ``income_quintile`` and one-hot zipcode columns to the imputed records."""
    binned_df = encode.add_quantile_bins(imputed_df, "monthly_income", 5).drop(
        "bin_low", "bin_high"
    )
    indicators = encode.indicators(encode.collect_vocabulary(imputed_df, ["zipcode"]))
    return binned_df.withColumnRenamed("bin", "income_quintile").withColumns(indicators)


def predict_delinquency(
    imputed_df: DataFrame, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Fit a logistic regression on the training split only, then score all borrowers."""
    features = F.array(*map(zero_if_null, PREDICTORS)).cast("array<double>")
    borrowers_df = imputed_df.select(
        KEY, F.col(LABEL).alias("label"), features.alias(FEATURES)
    )
    borrowers_df = holdout_split(borrowers_df, KEY, test_fraction, seed)
    training_set = TrainingSet(
        keep_values(borrowers_df, "split_role", [TRAIN]), KEY, "label"
    )
    probability = F.col(SCORES)[0]
    return score([LogisticRegression()], training_set, borrowers_df).select(
        KEY,
        "split_role",
        "label",
        probability.alias("score"),
        (probability > 0.5).cast("int").alias("predicted"),
    )


def credit_default_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict delinquency for each borrower, holding out a random 25% for testing.

    Writes the raw data profile, the prepared feature table and the test set metrics.
    """
    records_df = load(spark, data_dir, "credit_records")
    outputs = Outputs(spark, output_dir)
    imputed_df = impute(records_df, numeric_columns(records_df, without=[KEY, LABEL]))

    def write_profile() -> None:
        numeric_cols = numeric_columns(records_df, without=[KEY])
        outputs.write_all(
            {
                "summaries": profile.describe(records_df, numeric_cols),
                "null_counts": profile.null_counts(records_df),
                "correlations": profile.correlation_matrix(records_df, numeric_cols),
            }
        )

    def fit_and_evaluate() -> DataFrame:
        predictions_df = predict_delinquency(imputed_df)
        test_df = keep_values(predictions_df, "split_role", [TEST])
        outputs.write(
            "test_metrics", metrics.confusion_metrics(test_df, "predicted", "label")
        )
        return predictions_df

    tasks = (
        fit_and_evaluate,
        write_profile,
        lambda: outputs.write("prepared", prepare_features(imputed_df)),
    )
    return run_concurrently(spark, tasks)[0]
