"""Regression diagnostics for residual normality, serial correlation and multicollinearity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.cleaning import as_measure, zero_if_null
from panelkit.functions.names import ColumnOrName, as_column
from panelkit.functions.ratios import ratio
from panelkit.models.regression import MIN_P_VALUE, fit_ols
from panelkit.operators.columns import alias_columns
from panelkit.operators.joins import equi_join, lookup_join
from panelkit.storage import materialize


def diagnose_ols(
    df: DataFrame,
    response: str,
    predictors: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    factors: Sequence[str] = (),
) -> DataFrame:
    """Run ``fit_ols`` and return one row of residual diagnostics per group.

    Reports skewness, kurtosis, the Jarque-Bera and omnibus normality tests with their p-values,
    the Durbin-Watson statistic and the condition number. Durbin-Watson sorts rows by ``order_by``,
    which must have no ties. The omnibus test requires at least eight rows. If a fit has no
    coefficients, every statistic except ``n`` is null.
    """
    terms = F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))).alias(
        "_terms"
    )
    fits = fit_ols(df, response, predictors, factors, by).groupBy(
        *by, "n", "condition_number"
    )
    fits = materialize(fits.agg(terms))

    coefficients = F.col("_terms")
    fitted = sum(
        (coefficients[x] * as_measure(x) for x in predictors), coefficients["intercept"]
    )
    for factor in factors:
        level = as_column(factor).cast("string")
        effect = F.try_element_at(coefficients, F.concat(F.lit(f"{factor}="), level))
        fitted += F.when(level.isNotNull(), zero_if_null(effect))
    residuals_df = lookup_join(
        df, fits.select(*by, "_terms"), by, match_nulls=True
    ).select(
        *by,
        F.struct(*order_by).alias("place"),
        (as_measure(response) - fitted).alias("e"),
    )
    sums_df = _residual_sums(residuals_df.dropna(subset="e"), by)

    n = F.col("n").cast("double")
    m2, m3, m4 = (ratio(f"power_{power}", n) for power in (2, 3, 4))
    skewness = ratio(m3, m2**1.5)
    kurtosis = ratio(m4, m2**2)
    jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = F.when(
        n >= 8, _skewness_z(skewness, n) ** 2 + _kurtosis_z(kurtosis, n) ** 2
    )
    statistics = {
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jarque_bera_p": _chi_square_p_value(jarque_bera),
        "omnibus": omnibus,
        "omnibus_p": _chi_square_p_value(F.col("omnibus")),
        "durbin_watson": ratio("steps", "power_2"),
    }
    joined_df = equi_join(fits, sums_df, by, "left", match_nulls=True)
    return joined_df.select(*by, "n", *alias_columns(statistics), "condition_number")


def _residual_sums(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum residual powers, and squared lag differences within and then across range partitions."""
    partitioned_df = df.repartitionByRange(*by, "place").withColumn(
        "block", F.spark_partition_id()
    )
    residual = F.col("e")
    powers = {f"power_{power}": power for power in (2, 3, 4)}
    lag_diff = residual - F.lag(residual).over(
        Window.partitionBy(*by, "block").orderBy("place")
    )
    blocks_df = (
        materialize(partitioned_df)
        .withColumn("step", lag_diff)
        .groupBy(*by, "block")
        .agg(
            *alias_columns(
                {name: F.sum(residual**power) for name, power in powers.items()}
            ),
            F.sum(F.col("step") ** 2).alias("inside"),
            F.min_by(residual, "place").alias("first"),
            F.max_by(residual, "place").alias("last"),
        )
    )
    boundary_diff = F.col("first") - F.lag("last").over(
        Window.partitionBy(*by).orderBy("block")
    )
    blocks_df = blocks_df.withColumn(
        "steps", zero_if_null("inside") + zero_if_null(boundary_diff**2)
    )
    return blocks_df.groupBy(*by).agg(
        *alias_columns({name: F.sum(name) for name in (*powers, "steps")})
    )


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Convert sample skewness to a standard normal z-score (D'Agostino, 1970)."""
    y = skewness * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = F.sqrt(2 * (beta - 1)) - 1
    return F.asinh(y * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)


def _kurtosis_z(kurtosis: Column, n: Column) -> Column:
    """Convert sample kurtosis to a standard normal z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / F.sqrt(variance)
    skew = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / skew * (2 / skew + F.sqrt(1 + 4 / skew**2))
    cube_root = F.cbrt(ratio(1 - 2 / a, 1 + x * F.sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - cube_root) / F.sqrt(2 / (9 * a))


def _chi_square_p_value(statistic: Column) -> Column:
    """Return the chi-square p-value for two degrees of freedom."""
    p_value = F.exp(-statistic / 2)
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
