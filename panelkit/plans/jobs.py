"""Registry of batch jobs by name, used by the CLI and schedulers."""

from panelkit.plans.counties import (
    analysis,
    census,
    coverage,
    maps,
    master,
    panel,
    regions,
    returns,
    shapes,
    study,
    survey,
)
from panelkit.plans.credit import baselines, explore, workflow
from panelkit.plans.incidents import enrichment, reports
from panelkit.plans.incidents.study import incident_study_run
from panelkit.plans.projects import (
    entities,
    features,
    forests,
    labels,
    reasons,
    scoring,
    selection,
)
from panelkit.plans.projects.study import funding_study_run

JOBS = {
    job.__name__: job
    for job in (
        # County study
        census.county_demographics,
        census.county_quantile_breaks,
        census.age_band_shares,
        census.income_band_shares,
        census.census_vintage_changes,
        census.spot_check_sample,
        census.census_natural_join,
        returns.returns_vote_shares,
        returns.county_winners,
        returns.party_share_breakdown,
        regions.state_regions,
        survey.survey_county_totals,
        survey.survey_changes,
        survey.survey_ratios,
        survey.survey_cell_audit,
        survey.survey_state_forward_fill,
        survey.state_density_alignment,
        shapes.county_polygon_scan,
        master.county_master,
        master.county_regression_sample,
        panel.county_panel,
        analysis.regional_density_trend,
        analysis.regional_location_change,
        analysis.national_ols,
        analysis.regional_ols,
        analysis.regression_diagnostics,
        analysis.panel_fixed_effects,
        analysis.county_within_effects,
        analysis.county_clustered_effects,
        analysis.county_correlations,
        maps.county_map_layers,
        coverage.county_coverage_audit,
        study.county_study_run,
        # Incident study
        enrichment.block_group_profile,
        enrichment.point_in_polygon,
        enrichment.incident_enrichment,
        enrichment.enrichment_loss_audit,
        enrichment.offense_demographic_medians,
        enrichment.offense_mix_by_block_group,
        enrichment.approx_offense_medians,
        reports.top_descriptions_by_year,
        reports.top_descriptions_by_area,
        reports.busiest_areas,
        reports.area_yearly_change,
        reports.same_window_change,
        reports.weekly_incident_counts,
        reports.area_share_gap,
        reports.area_posterior,
        incident_study_run,
        # Credit study
        explore.describe_columns,
        explore.correlation_matrix,
        explore.column_histograms,
        explore.box_stats,
        explore.approx_quantile_profile,
        explore.impute_median,
        explore.income_quantile_bins,
        explore.one_hot_encode,
        explore.holdout_split,
        baselines.confusion_metrics,
        baselines.threshold_metrics,
        baselines.flag_top_percent,
        baselines.metrics_at_k,
        baselines.roc_curve,
        baselines.precision_recall_by_population,
        baselines.roc_auc,
        baselines.approx_roc_auc,
        workflow.credit_default_workflow,
        # Funding study
        labels.project_labels,
        labels.null_counts,
        labels.missing_patterns,
        labels.project_profile_report,
        features.category_codes,
        features.expanding_folds,
        features.gapped_folds,
        features.impute_per_split,
        features.fold_feature_matrix,
        scoring.logistic_scores,
        entities.high_cardinality_scores,
        entities.entity_selection,
        scoring.logistic_penalty_path,
        scoring.decision_tree_scores,
        scoring.random_forest_scores,
        forests.forest_size_curve,
        forests.forest_feature_importance,
        reasons.forest_flag_reasons,
        scoring.gradient_boosting_scores,
        scoring.stopped_boosting_scores,
        reasons.boosting_feature_effects,
        scoring.adaboost_scores,
        scoring.bagging_scores,
        scoring.linear_svm_scores,
        scoring.knn_scores,
        scoring.approx_nearest_neighbors,
        selection.threshold_sweep,
        selection.top_k_sweep,
        selection.best_model_refit,
        selection.sweep_summary,
        funding_study_run,
    )
}
