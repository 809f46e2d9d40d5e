import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.models.absorbed import fit_absorbed
from panelkit.models.regression import fit_ols
from panelkit.models.student import two_sided_p
from tests.support import assert_rows_equal

RESULT_COLUMNS = (
    "term",
    "coefficient",
    "std_error",
    "p_value",
    "n",
    "residual_se",
    "r_squared",
)


@pytest.fixture
def panel():
    """Return an unbalanced panel where one unit has a third of the rows and some are singletons."""
    rng = np.random.default_rng(0)
    unit = np.where(np.arange(150) % 3, rng.integers(40, size=150), 0)
    year = rng.choice([2008, 2012, 2016], 150)
    unit_effect = rng.normal(0, 3, 40)[unit]
    income = 50_000 + 900 * (unit_effect + rng.normal(size=150))
    share = rng.random(150)
    y = unit_effect + income / 2000 - share + (year == 2012) + rng.normal(size=150)
    # Even and odd units share no firms, so the unit-firm graph has two connected components.
    firm = 2 * rng.integers(3, size=150) + unit % 2
    return pd.DataFrame(
        dict(unit=unit, year=year, firm=firm, income=income, share=share, y=y)
    )


def test_one_absorbed_factor_matches_explicit_dummies(spark, panel, any_size):
    df = spark.createDataFrame(panel)
    df = df.union(df.limit(3).withColumn("share", F.lit(None)))
    df = df.union(df.limit(3).withColumn("unit", F.lit(None)))
    fit = fit_absorbed(df, "y", ["income", "share"], ["unit"], ["year"])
    ols_rows = (
        fit_ols(df, "y", ["income", "share"], ["unit", "year"])
        .select(*RESULT_COLUMNS)
        .collect()
    )
    slopes = [row for row in ols_rows if not row.term.startswith(("unit", "intercept"))]
    assert_rows_equal(fit.terms.select(*RESULT_COLUMNS), slopes, tolerance=1e-7)

    coefs = {row.term: row.coefficient for row in ols_rows}
    sizes = panel["unit"].value_counts()
    intercepts = {
        unit: coefs["intercept"] + coefs.get(f"unit={unit}", 0) for unit in sizes.index
    }
    expected = [
        ("unit", str(unit), size, intercepts[unit]) for unit, size in sizes.items()
    ]
    assert_rows_equal(fit.effects, expected, tolerance=1e-7)

    row = fit.terms.first()
    demeaned_y = panel["y"] - panel.groupby("unit")["y"].transform("mean")
    assert (row.entities, row.df_resid) == (len(sizes), 150 - len(sizes) - 4)
    unexplained_ratio = row.residual_se**2 * row.df_resid / (demeaned_y @ demeaned_y)
    assert row.within_r_squared == pytest.approx(1 - unexplained_ratio)


def test_two_absorbed_factors_match_least_squares_on_all_dummies(spark, panel):
    fit = fit_absorbed(
        spark.createDataFrame(panel), "y", ["income", "share"], ["unit", "firm"]
    )
    dummies = pd.get_dummies(panel[["unit", "firm"]].astype(str))
    design = np.c_[panel["income"] - 50_000, panel["share"], dummies].astype(float)
    fitted = design @ (coefs := np.linalg.lstsq(design, panel["y"])[0])
    dof = len(panel) - np.linalg.matrix_rank(design)
    residual_variance = np.sum((panel["y"] - fitted) ** 2) / dof
    std_errors = np.sqrt(
        residual_variance * np.square(np.linalg.pinv(design, 1e-12)).sum(axis=1)
    )
    expected = [
        (*estimate, dof) for estimate in zip(["income", "share"], coefs, std_errors)
    ]
    assert dof == 150 - design.shape[1] + 2
    assert_rows_equal(
        fit.terms.select(*RESULT_COLUMNS[:3], "df_resid"), expected, tolerance=1e-7
    )

    effects = {f"{row.factor}_{row.level}": row.effect for row in fit.effects.collect()}
    actual = panel[["income", "share"]] @ coefs[:2] + dummies.astype(float) @ pd.Series(
        effects
    )
    np.testing.assert_allclose(actual, fitted)
    assert panel["firm"].map(
        lambda firm: effects[f"firm_{firm}"]
    ).mean() == pytest.approx(0)


def sandwich_errors(design, y, cluster_ids, num_params):
    """Return the OLS coefficients and their standard errors clustered by ``cluster_ids``."""
    design = np.asarray(design, float)
    design_pinv = np.linalg.pinv(design)
    membership = pd.get_dummies(cluster_ids).to_numpy(float)
    cluster_influence = (
        design_pinv * np.asarray(y - design @ design_pinv @ y) @ membership
    )
    num_rows, num_clusters = membership.shape
    correction = (
        num_clusters / (num_clusters - 1) * (num_rows - 1) / (num_rows - num_params)
    )
    return design_pinv @ y, np.sqrt(
        correction * np.square(cluster_influence).sum(axis=1)
    )


def test_clustered_std_errors_match_sandwich_estimator_on_all_dummies(spark, panel):
    df = spark.createDataFrame(panel.assign(country="one"))
    regressors = ["income", "share"]
    df = df.union(df.limit(3).withColumn("firm", F.lit(None)))
    fit = fit_absorbed(
        df, "y", regressors, ["unit"], clusters=["unit", "firm", "country"]
    )
    design = np.c_[
        panel["income"] - 50_000, panel["share"], pd.get_dummies(panel["unit"])
    ]
    expected = []
    # Unit effects are nested in unit clusters, so they count as parameters only for firm clusters.
    for cluster_col, num_params in {"unit": 3, "firm": design.shape[1]}.items():
        coefs, std_errors = sandwich_errors(
            design, panel["y"], panel[cluster_col], num_params
        )
        num_clusters = panel[cluster_col].nunique()
        for term, slope, std_error in zip(regressors, coefs, std_errors):
            p_value = two_sided_p(slope / std_error, num_clusters - 1)
            expected.append(
                (cluster_col, term, slope, std_error, p_value, num_clusters)
            )
    expected += [
        ("country", *estimate, None, None, 1) for estimate in zip(regressors, coefs)
    ]
    assert_rows_equal(fit.clustered, expected, tolerance=1e-7)


def test_duplicating_rows_shrinks_only_classical_std_errors(spark, panel):
    def compute_std_errors(num_copies):
        df = spark.createDataFrame(pd.concat([panel] * num_copies))
        fit = fit_absorbed(df, "y", ["share"], ["unit"], clusters=["unit"])
        return np.array([fit.terms.first().std_error, fit.clustered.first().std_error])

    classical_ratio, clustered_ratio = compute_std_errors(25) / compute_std_errors(1)
    assert classical_ratio < 0.2 and clustered_ratio == pytest.approx(1, abs=0.01)


def test_recovers_true_slope_with_high_cardinality_factor(spark):
    df = spark.range(300_000).selectExpr(
        "id div 3 AS unit", "unit % 97 + randn(1) AS x"
    )
    df = df.withColumn("y", F.expr("2 * x - 5 * (unit % 97) + randn(2)"))
    fit = fit_absorbed(df, "y", ["x"], ["unit"])
    [row] = fit.terms.collect()
    assert row.entities == fit.effects.count() == 100_000
    assert (
        row.coefficient == pytest.approx(2, abs=4 * row.std_error)
        and row.std_error < 0.003
    )


@pytest.mark.parametrize(
    "x, y, size",
    [
        ("unit / 7", "id % 5", 30),
        ("id % 5", "x / 3 + unit", 30),
        ("id", "id", 2),
        ("1", "1", 0),
    ],
    ids=["absorbed", "perfect", "too few", "empty"],
)
def test_unidentified_fit_returns_only_counts(spark, x, y, size):
    df = spark.range(size).selectExpr("id div 3 AS unit", f"{x} AS x", f"{y} AS y")
    fit = fit_absorbed(df, "y", ["x"], ["unit"])
    num_units = -(-size // 3)
    assert_rows_equal(
        fit.terms,
        [("x", *[None] * 3, size, num_units, size - num_units - 1, *[None] * 3)],
    )
    assert fit.effects.where("effect IS NULL").count() == num_units
