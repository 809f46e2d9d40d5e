"""Compare jobs that fit one term per entity with NumPy references on SQL-prepared data."""

import numpy as np
import pandas as pd

from panelkit.plans.counties import analysis
from panelkit.plans.counties.sql import COUNTY_PANEL
from panelkit.plans.projects.entities import (
    ENTITY_COLUMNS,
    entity_selection,
    high_cardinality_scores,
)
from panelkit.plans.projects.sql import FEATURE_MATRIX
from tests.models.test_absorbed import sandwich_errors
from tests.support import assert_rows_equal, read_report, fetch_sql_records


def test_county_fixed_effects_match_dummy_variable_regression(
    spark, tiny_data_dir, tmp_path
):
    predictors = list(analysis.PANEL_MODELS["with_population"])
    panel = pd.DataFrame(fetch_sql_records(COUNTY_PANEL, tiny_data_dir))
    panel = panel.dropna(subset=["party", "clean_region", *predictors])
    year_dummies = pd.get_dummies(
        panel["election_year"], "election_year", "=", drop_first=True
    )
    design = pd.concat(
        [panel[predictors], year_dummies, pd.get_dummies(panel["fips"])], axis=1
    )
    pseudoinverse = np.linalg.pinv(design.astype(float))
    y = panel["polling_locations"]
    coefs = dict(zip(design, pseudoinverse @ y))
    rss = np.sum((y - design.astype(float) @ pd.Series(coefs)) ** 2)
    num_counties = panel["fips"].nunique()
    dof = len(panel) - design.shape[1]
    std_errors = np.sqrt(rss / dof * np.square(pseudoinverse).sum(axis=1))
    means = y.mean(), y.groupby(panel["fips"]).transform("mean")
    fit_stats = np.sqrt(rss / dof), *(
        1 - rss / np.sum((y - mean) ** 2) for mean in means
    )

    terms_df = analysis.county_within_effects(spark, tiny_data_dir, str(tmp_path)).drop(
        "p_value"
    )
    expected = [
        (term, coefs[term], std_error, len(panel), num_counties, dof, *fit_stats)
        for term, std_error in zip([*predictors, *year_dummies], std_errors)
    ]
    assert_rows_equal(terms_df, expected, tolerance=1e-6)
    intercepts_df = read_report(spark, tmp_path, "county_intercepts").select(
        "level", "effect"
    )
    assert_rows_equal(
        intercepts_df, [(int(fips), coefs[fips]) for fips in set(panel["fips"])], 1e-6
    )

    term_names = [*predictors, *year_dummies]
    expected = []
    for level, clusters in {
        "county": panel["fips"],
        "state": panel["fips"].str[:2],
    }.items():
        _, robust_errors = sandwich_errors(design, y, clusters, len(term_names) + 1)
        for term, robust_se, classical_se in zip(term_names, robust_errors, std_errors):
            counts = clusters.nunique(), len(panel)
            expected.append(
                (level, term, coefs[term], robust_se, *counts, robust_se / classical_se)
            )
    clustered_df = analysis.county_clustered_effects(spark, tiny_data_dir).drop(
        "p_value"
    )
    assert_rows_equal(clustered_df, expected, tolerance=1e-6)


def test_entity_scores_match_dense_newton_fit(spark, tiny_data_dir, tmp_path):
    projects = pd.DataFrame(fetch_sql_records("FROM funding_projects", tiny_data_dir))
    one_hot = pd.get_dummies(
        projects.set_index("projectid")[list(ENTITY_COLUMNS)], prefix_sep="="
    )
    fold = pd.DataFrame(fetch_sql_records(FEATURE_MATRIX, tiny_data_dir)).query(
        "fold == 3"
    )
    dense_features = np.array(fold["features"].tolist())
    design = np.c_[
        np.ones(len(fold)), dense_features, one_hot.loc[fold["projectid"]]
    ].astype(float)
    is_train = (fold["split_role"] == "train").to_numpy()
    penalized = np.arange(design.shape[1]) > 0
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        scores = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (
            is_train * (scores - fold["target"].to_numpy())
        ) @ design + penalized * weights
        hessian = design.T * (is_train * scores * (1 - scores)) @ design + np.diag(
            penalized
        )
        weights -= np.linalg.solve(hessian, gradient)

    num_dense = dense_features.shape[1]
    positions = [
        (num_dense + np.flatnonzero(row[num_dense + 1 :])).tolist() for row in design
    ]
    base_pdf = fold[["projectid", "split_role", "target"]].assign(
        count=design.shape[1] - 1
    )
    expected = [
        (*row, *rest) for row, *rest in zip(base_pdf.values.tolist(), positions, scores)
    ]
    assert_rows_equal(
        high_cardinality_scores(spark, tiny_data_dir, str(tmp_path)), expected, 1e-6
    )
    weights_pdf = (
        read_report(spark, tmp_path, "feature_weights").sort("position").toPandas()
    )
    np.testing.assert_allclose(weights_pdf["weight"], weights, atol=1e-6)
    assert weights_pdf["feature"][num_dense + 1 :].tolist() == list(one_hot)

    selected = entity_selection(spark, tiny_data_dir).fillna(-1, "position").toPandas()
    lasso = np.bincount(selected["position"] + 1, selected["weight"], design.shape[1])
    scores = (1 + np.tanh(design @ lasso / 2)) / 2
    neg_grad = 0.3 * (is_train * (fold["target"].to_numpy() - scores)) @ design
    # KKT conditions: the loss gradient offsets the penalty on nonzero weights and is no larger elsewhere.
    violation = np.where(
        lasso != 0, np.abs(neg_grad - penalized * np.sign(lasso)), np.abs(neg_grad) - 1
    )
    assert (violation < 0.01 * design.std(axis=0).clip(1)).all() and 2 < len(
        selected
    ) < 20
    assert (
        selected["feature"].tolist()
        == weights_pdf["feature"][selected["position"] + 1].tolist()
    )
