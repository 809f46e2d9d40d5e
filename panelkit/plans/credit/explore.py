"""Profiling and preprocessing of the credit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import encode, profile, splits
from panelkit.operators.columns import numeric_columns
from panelkit.operators.impute import impute
from panelkit.operators.quantiles import estimate_quantiles
from panelkit.plans.credit import KEY, LABEL
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs

QUARTILES_AND_QUINTILES = (0, 20, 25, 40, 50, 60, 75, 80, 100)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profile.describe(*_load_numeric_measures(spark, data_dir)).drop("null_rows")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns to identify redundant features."""
    return profile.correlation_matrix(*_load_numeric_measures(spark, data_dir))


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return profile.histograms(*_load_numeric_measures(spark, data_dir), bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each numeric column."""
    return profile.box_stats(*_load_numeric_measures(spark, data_dir))


def approx_quantile_profile(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and quintile edges of each numeric column in a single pass."""
    probabilities = [pct / 100 for pct in QUARTILES_AND_QUINTILES]
    estimates_df = estimate_quantiles(
        *_load_numeric_measures(spark, data_dir), probabilities, rank_error
    )
    pct = F.lit(list(QUARTILES_AND_QUINTILES))[F.col("position")].alias("pct")
    long_df = estimates_df.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    )
    return long_df.select("column_name", pct, "n", "estimate")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature with the column median."""
    records_df = load(spark, data_dir, "credit_records")
    return impute(records_df, numeric_columns(records_df, without=[KEY, LABEL]))


def income_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Assign borrowers to equal-frequency income bins to limit the effect of the long tail."""
    income_df = load(spark, data_dir, "credit_records").select(KEY, "monthly_income")
    return encode.add_quantile_bins(income_df, "monthly_income", bins)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return zipcodes as one-hot arrays and write a table with one indicator column per zipcode."""
    records_df = load(spark, data_dir, "credit_records")
    indicators = encode.indicators(encode.collect_vocabulary(records_df, ["zipcode"]))
    Outputs(spark, output_dir).write(
        "zipcode_indicators", records_df.withColumns(indicators)
    )
    indicator_array = F.array(*indicators.values()).cast("array<int>")
    return records_df.select(KEY, "zipcode", indicator_array.alias("indicators"))


def holdout_split(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random train/test split of the borrowers."""
    borrowers_df = load(spark, data_dir, "credit_records").select(KEY)
    return splits.holdout_split(borrowers_df, KEY, test_fraction, seed)


def _load_numeric_measures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the credit records and their numeric column names, excluding the key."""
    records_df = load(spark, data_dir, "credit_records")
    return records_df, numeric_columns(records_df, without=[KEY])
