"""Check that the feature attribution jobs are consistent with the scoring jobs."""

import numpy as np
import pytest

from panelkit.plans.projects.labels import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
)
from panelkit.plans.projects.reasons import (
    boosting_feature_effects,
    forest_flag_reasons,
)
from panelkit.plans.projects.scoring import (
    gradient_boosting_scores,
    random_forest_scores,
)
from tests.support import assert_rows_equal

COLUMNS = (*NUMERIC_COLUMNS, *FLAG_COLUMNS, *CATEGORICAL_COLUMNS)


def test_flag_reasons_sum_to_score_and_are_sorted_by_effect(
    spark, data_dir, empty_data_dir
):
    scores = (
        random_forest_scores(spark, data_dir, trees=8, depth=5).toPandas().round(12)
    )
    ranked = scores.sort_values(["score", "projectid"], ascending=[False, True])
    reasons_df = forest_flag_reasons(spark, data_dir, reasons=99, trees=8, depth=5)
    assert reasons_df.dtypes == forest_flag_reasons(spark, empty_data_dir).dtypes

    by_project = reasons_df.sort("reason_no").toPandas().groupby("projectid")
    totals = by_project["base"].first() + by_project["effect"].sum()
    flagged = ranked[["projectid", "score"]][: len(ranked) // 20]
    assert_rows_equal(list(totals.items()), flagged.values.tolist())
    assert len(totals) > 5 and by_project["effect"].is_monotonic_decreasing.all()
    assert all(
        sorted(features) == sorted(COLUMNS) for _, features in by_project["feature"]
    )


def test_feature_effects_sum_to_log_odds_gap_between_classes(
    spark, data_dir, empty_data_dir
):
    scores = gradient_boosting_scores(spark, data_dir, rounds=4).toPandas()
    log_odds = (
        np.log(scores["score"] / (1 - scores["score"])).groupby(scores["target"]).mean()
    )
    effects_df = boosting_feature_effects(spark, data_dir, rounds=4)
    assert effects_df.dtypes == boosting_feature_effects(spark, empty_data_dir).dtypes

    effects = effects_df.toPandas().set_index("feature")
    gap = (effects["mean_if_slow"] - effects["mean_if_quick"]).sum()
    assert gap == pytest.approx(log_odds[1] - log_odds[0])
    assert set(effects["projects"]) == {len(scores)}
    assert effects["mean_abs_effect"].idxmax() == "total_price"
