import numpy as np
import pandas as pd
import pytest
from panelkit.plans.projects import features, scoring, sql
from tests.support import pairwise_auc, read_report, fetch_sql_records

SMALL_GRID = {
    "RF": {"trees": (3, 20), "depth": (2, 5)},
    "LR": {"c": (0.0001,)},
    "AB": {"rounds": (1,)},
}


@pytest.fixture(scope="module")
def last_fold(data_dir):
    matrix = pd.DataFrame(fetch_sql_records(sql.FEATURE_MATRIX, data_dir)).query(
        "fold == 3"
    )
    return {
        role: group.set_index("projectid")
        for role, group in matrix.groupby("split_role")
    }


@pytest.fixture(scope="module")
def model_results(request, run_selected_jobs, data_dir):
    return run_selected_jobs(request, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "logistic_scores",
        "decision_tree_scores",
        "random_forest_scores",
        "gradient_boosting_scores",
        "adaboost_scores",
        "bagging_scores",
        "linear_svm_scores",
    ],
)
def test_model_holdout_auc_exceeds_price_baseline(model_results, last_fold, job):
    holdout = last_fold["test"]
    result_df, rows = model_results[job].result()
    scored = pd.DataFrame(rows, columns=result_df.columns).set_index("projectid")
    assert scored["target"].to_dict() == holdout["target"].to_dict() and len(
        scored
    ) == len(holdout)
    baseline_auc = pairwise_auc(holdout["features"].str[0], holdout["target"])
    for _, scores in scored.filter(like="score").items():
        assert (
            scores.between(0, 1).all()
            and pairwise_auc(scores, scored["target"]) > baseline_auc
        )


def test_penalty_path_objective_matches_reported_weights(spark, data_dir, last_fold):
    design = np.stack(last_fold["train"]["features"])
    target = last_fold["train"]["target"].values
    path = sorted(scoring.logistic_penalty_path(spark, data_dir).collect())
    for c, train_rows, objective, intercept, weights, nonzero_count in path:
        margins = intercept + design @ weights
        loss = (np.logaddexp(0, margins) - target * margins).sum()
        assert objective == pytest.approx(c * loss + np.abs(weights).sum(), rel=1e-9)
        assert (train_rows, nonzero_count) == (len(target), np.count_nonzero(weights))
    assert path[0].nonzero_weights < path[1].nonzero_weights < path[2].nonzero_weights


def test_approx_nearest_neighbors_has_high_recall(spark, data_dir):
    exact = pd.DataFrame(fetch_sql_records(sql.NEAREST_NEIGHBORS, data_dir))
    approx = scoring.approx_nearest_neighbors(spark, data_dir).toPandas()
    matched = approx.merge(
        exact, on=["projectid", "neighbor_id", "neighbor_target"], validate="1:1"
    )
    assert len(approx) == len(exact) and len(matched) >= 0.9 * len(exact)
    np.testing.assert_allclose(matched["distance_x"], matched["distance_y"], rtol=1e-6)


def test_feature_names_are_written_in_order(spark, tiny_data_dir, tmp_path):
    num_features = len(
        features.fold_feature_matrix(spark, tiny_data_dir, str(tmp_path))
        .first()
        .features
    )
    names = dict(read_report(spark, tmp_path, "feature_names").collect())
    assert sorted(names) == list(range(num_features))
    assert [names[0], names[2], names[5]] == [
        "total_price",
        "school_charter",
        "school_metro_city",
    ]


@pytest.fixture(scope="module")
def sweep_results(request, run_selected_jobs, tiny_data_dir):
    return run_selected_jobs(request, tiny_data_dir)
