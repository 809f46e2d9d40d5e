import numpy as np
import pandas as pd

from panelkit.plans.credit import explore, workflow
from tests.support import read_report


def test_approx_quantiles_are_within_rank_tolerance(spark, rough_data_dir):
    records = pd.read_parquet(f"{rough_data_dir}/credit_records.parquet")
    estimates = explore.approx_quantile_profile(spark, rough_data_dir).collect()
    assert len(estimates) == 81
    for column, pct, n, estimate in estimates:
        values = np.sort(records[column].dropna())
        within_tolerance = np.abs(np.arange(1, n + 1) - n * pct / 100) <= 0.001 * n + 1
        assert estimate in values[within_tolerance]


def test_workflow_fits_on_train_set_and_evaluates_on_test_set(
    spark, rough_data_dir, tmp_path
):
    predictions = workflow.credit_default_workflow(
        spark, rough_data_dir, str(tmp_path)
    ).toPandas()
    records = pd.read_parquet(f"{rough_data_dir}/credit_records.parquet").drop(
        columns="zipcode"
    )
    scored = predictions.merge(
        records.fillna(records.median()), on="person_id", validate="1:1"
    )
    train, test = (scored[scored["split_role"] == role] for role in ("train", "test"))
    assert (len(train), len(test)) == (3000, 1000)
    assert (scored["predicted"] == (scored["score"] > 0.5)).all()

    # Scores are a logistic function of the features, with zero training loss gradient at its weights.
    design = train[
        ["times_90_days_late", "number_of_dependents", "age", "debt_ratio"]
    ].assign(one=1)
    unsaturated = train["score"][train["score"].between(1e-6, 1 - 1e-6)]
    weights = np.linalg.lstsq(
        design.loc[unsaturated.index], np.log(unsaturated / (1 - unsaturated))
    )[0]
    np.testing.assert_allclose(train["score"], 1 / (1 + np.exp(-design @ weights)))
    gradient = (train["score"] - train["label"]) @ design + weights * [1, 1, 1, 1, 0]
    np.testing.assert_allclose(gradient, 0, atol=1e-5)

    def load_report(name):
        return read_report(spark, tmp_path, name).toPandas()

    assert (
        load_report("test_metrics")["accuracy"][0]
        == (test["predicted"] == test["label"]).mean()
    )
    assert load_report("null_counts")["null_rows"].sum() > 0
    assert (len(load_report("summaries")), len(load_report("correlations"))) == (9, 81)
    prepared = load_report("prepared")
    assert prepared["income_quintile"].notna().all() and prepared.filter(
        like="zipcode_"
    ).shape == (4000, 24)
