"""Check that jobs return well-formed results for empty sources instead of raising."""

import pytest

from panelkit.plans.jobs import JOBS

EXPECTED_ROWS = {
    "county_quantile_breaks": 0,
    "incident_enrichment": 0,
    "offense_demographic_medians": 0,
    "area_yearly_change": 0,
    "same_window_change": 2,
    "weekly_incident_counts": 0,
    "approx_quantile_profile": 81,
    "approx_roc_auc": 8,
    "roc_auc": 8,
    "metrics_at_k": 14,
    "one_hot_encode": 0,
    "credit_default_workflow": 0,
    "project_profile_report": 6,
    "category_codes": 0,
    "logistic_penalty_path": 3,
    "decision_tree_scores": 0,
    "forest_size_curve": 0,
    "forest_feature_importance": 5,
    "forest_flag_reasons": 0,
    "stopped_boosting_scores": 0,
    "boosting_feature_effects": 0,
    "linear_svm_scores": 0,
    "knn_scores": 0,
    "high_cardinality_scores": 0,
    "entity_selection": 0,
    "county_within_effects": 6,
    "county_clustered_effects": 12,
}


@pytest.fixture(scope="module")
def empty_results(request, run_selected_jobs, empty_data_dir):
    return run_selected_jobs(request, empty_data_dir)


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_handles_empty_sources(empty_results, job):
    _, rows = empty_results[job].result()
    assert len(rows) == EXPECTED_ROWS[job]


def test_study_on_empty_sources_reports_only_unfitted_terms(spark, empty_data_dir):
    counts = dict(JOBS["county_study_run"](spark, empty_data_dir).collect())
    assert len(counts) == 13
    assert {stage: n for stage, n in counts.items() if n} == {
        "national_ols": 10,
        "panel_fixed_effects": 13,
    }
