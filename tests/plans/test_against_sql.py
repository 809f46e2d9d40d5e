"""Check that every job expressible in SQL returns the same schema and rows as DuckDB."""

import pytest

from panelkit.plans.counties import sql as county_sql
from panelkit.plans.credit import sql as credit_sql
from panelkit.plans.incidents import sql as incident_sql
from panelkit.plans.jobs import JOBS
from panelkit.plans.projects import sql as project_sql
from panelkit.session import TASK_ROWS_KEY
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    run_duckdb_query,
    settings,
)

STATEMENTS = {
    "county_demographics": county_sql.DEMOGRAPHICS,
    "county_quantile_breaks": county_sql.DEMOGRAPHIC_BREAKS,
    "age_band_shares": county_sql.AGE_BAND_SHARES,
    "income_band_shares": county_sql.INCOME_BAND_SHARES,
    "census_vintage_changes": county_sql.VINTAGE_CHANGES,
    "census_natural_join": county_sql.BLOCK_GROUPS_WITH_COUNTIES,
    "returns_vote_shares": county_sql.VOTE_SHARES,
    "county_winners": county_sql.WINNERS,
    "party_share_breakdown": county_sql.SHARE_BREAKDOWN,
    "state_regions": county_sql.STATE_REGIONS,
    "survey_county_totals": county_sql.SURVEY_TOTALS,
    "survey_changes": county_sql.SURVEY_CHANGES,
    "survey_ratios": county_sql.SURVEY_RATIOS,
    "survey_cell_audit": county_sql.SURVEY_CELL_AUDIT,
    "survey_state_forward_fill": county_sql.FILLED_STATES,
    "state_density_alignment": county_sql.STATE_DENSITIES,
    "county_coverage_audit": county_sql.COUNTY_COVERAGE,
    "county_polygon_scan": county_sql.COUNTY_POLYGONS,
    "county_master": county_sql.COUNTY_MASTER,
    "county_regression_sample": county_sql.REPORTING_COUNTIES,
    "county_panel": county_sql.COUNTY_PANEL,
    "regional_density_trend": county_sql.DENSITY_TREND,
    "regional_location_change": county_sql.LOCATION_CHANGE,
    "county_correlations": county_sql.COUNTY_CORRELATIONS,
    "county_map_layers": county_sql.MAP_LAYERS,
    "block_group_profile": incident_sql.BLOCK_GROUP_DEMOGRAPHICS,
    "point_in_polygon": incident_sql.LOCATED_INCIDENTS,
    "incident_enrichment": incident_sql.ENRICHED_INCIDENTS,
    "enrichment_loss_audit": incident_sql.ENRICHMENT_LOSSES,
    "offense_demographic_medians": incident_sql.OFFENSE_MEDIANS,
    "offense_mix_by_block_group": incident_sql.OFFENSE_MIX,
    "top_descriptions_by_year": incident_sql.TOP_DESCRIPTIONS_BY_YEAR,
    "top_descriptions_by_area": incident_sql.TOP_DESCRIPTIONS_BY_AREA,
    "busiest_areas": incident_sql.TOP_AREAS,
    "area_yearly_change": incident_sql.AREA_YEARLY_CHANGE,
    "same_window_change": incident_sql.SAME_WINDOW_CHANGE,
    "weekly_incident_counts": incident_sql.WEEKLY_COUNTS,
    "area_share_gap": incident_sql.AREA_SHARE_GAP,
    "area_posterior": incident_sql.AREA_POSTERIOR,
    "describe_columns": credit_sql.COLUMN_SUMMARIES,
    "correlation_matrix": credit_sql.CORRELATIONS,
    "column_histograms": credit_sql.HISTOGRAMS,
    "box_stats": credit_sql.BOX_STATS,
    "impute_median": credit_sql.MEDIAN_FILLED,
    "income_quantile_bins": credit_sql.INCOME_BINS,
    "one_hot_encode": credit_sql.ZIPCODE_INDICATORS,
    "confusion_metrics": credit_sql.LATE_RULE_CONFUSION,
    "threshold_metrics": credit_sql.THRESHOLD_METRICS,
    "flag_top_percent": credit_sql.TOP_PERCENT_FLAGS,
    "metrics_at_k": credit_sql.METRICS_AT_K,
    "roc_curve": credit_sql.ROC_CURVE,
    "precision_recall_by_population": credit_sql.PRECISION_RECALL_BY_POPULATION,
    "roc_auc": credit_sql.FEATURE_AUCS,
    "project_labels": project_sql.LABELLED_PROJECTS,
    "null_counts": project_sql.NULL_COUNTS,
    "missing_patterns": project_sql.MISSING_PATTERNS,
    "project_profile_report": project_sql.PROJECT_PROFILE,
    "category_codes": project_sql.CATEGORY_CODES,
    "expanding_folds": project_sql.EXPANDING_FOLDS,
    "gapped_folds": project_sql.GAPPED_FOLDS,
    "impute_per_split": project_sql.IMPUTED_SPLITS,
    "fold_feature_matrix": project_sql.FEATURE_MATRIX,
    "knn_scores": project_sql.NEIGHBOR_SCORES,
}

# Together, these jobs cover every operator that has a separate code path for large tables.
SIZE_SENSITIVE = (
    "census_natural_join",
    "regional_density_trend",
    "point_in_polygon",
    "enrichment_loss_audit",
    "offense_demographic_medians",
    "metrics_at_k",
    "fold_feature_matrix",
)


@pytest.fixture(scope="module")
def rough_results(request, run_selected_jobs, rough_data_dir):
    return run_selected_jobs(request, rough_data_dir)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(rough_results, rough_data_dir, job):
    result_df, rows = rough_results[job].result()
    expected_dtypes, expected_rows = run_duckdb_query(STATEMENTS[job], rough_data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(rows, expected_rows)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize("job", SIZE_SENSITIVE)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, rough_data_dir, job):
    with settings(spark, LARGE_DATA_CONF | {TASK_ROWS_KEY: "200"}):
        assert_matches_sql(
            JOBS[job](spark, rough_data_dir), STATEMENTS[job], rough_data_dir
        )
