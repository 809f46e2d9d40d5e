import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from panelkit.models.regression import fit_ols
from panelkit.models.student import critical_value, two_sided_p
from tests.support import assert_rows_equal


@pytest.fixture
def frame():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "income": rng.normal(50_000, 9_000, 90),
            "share": rng.random(90),
            "region": rng.choice(["West", "east", "South"], 90),
            "year": rng.choice([2008, 2012], 90),
        }
    )
    signal = pdf["income"] / 20_000 + pdf["share"] + (pdf["region"] == "West")
    return pdf.assign(y=signal + rng.normal(size=90))


def test_student_t_matches_closed_forms_and_tables():
    for t in (0, 0.3, 1.7, 40):
        assert two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi)
        assert two_sided_p(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t))
    for dof, expected in {
        1: 12.706205,
        10: 2.228139,
        1e7: 1.959964,
        1e12: 1.959964,
    }.items():
        assert critical_value(0.05, dof) == pytest.approx(expected)


def test_ols_matches_hand_computed_values(spark):
    df = spark.createDataFrame(
        [*zip(range(1, 6), [2, 4, 5, 4, 5]), (None, 9)], "x int, y int"
    )
    fit = fit_ols(df, "y", ["x"]).select(
        "term", "n", "coefficient", "std_error", "r_squared"
    )
    assert_rows_equal(
        fit, [("intercept", 5, 2.2, 0.88**0.5, 0.6), ("x", 5, 0.6, 0.08**0.5, 0.6)]
    )


def test_fixed_effects_match_mllib_on_explicit_dummies(spark, frame):
    dummies = {f"region={name}": frame["region"] == name for name in ("West", "east")}
    design = frame.assign(**dummies, **{"year=2012": frame["year"] == 2012})
    terms = ["income", "share", *dummies, "year=2012"]
    features_df = VectorAssembler(inputCols=terms, outputCol="features").transform(
        spark.createDataFrame(design)
    )
    model = LinearRegression(labelCol="y", solver="normal").fit(features_df)
    summary = model.summary
    t_critical = critical_value(0.05, 84)

    fit = fit_ols(
        spark.createDataFrame(frame), "y", ["income", "share"], ["region", "year"]
    )
    fit = fit.toPandas().set_index("term").loc[[*terms, "intercept"]]
    coefficients = np.r_[model.coefficients, model.intercept]
    std_errors = summary.coefficientStandardErrors
    deviance = 90 * (math.log(2 * math.pi * summary.meanSquaredError) + 1)
    expected = {
        "coefficient": coefficients,
        "std_error": std_errors,
        "t_value": summary.tValues,
        "p_value": summary.pValues,
        "ci_high": coefficients + t_critical * np.array(std_errors),
        "stars": [
            sum(p < level for level in (0.1, 0.05, 0.01)) for p in summary.pValues
        ],
        "r_squared": summary.r2,
        "adj_r_squared": summary.r2adj,
        "f_statistic": summary.r2 / 5 / ((1 - summary.r2) / 84),
        "residual_se": summary.rootMeanSquaredError * math.sqrt(90 / 84),
        "aic": deviance + 12,
        "bic": deviance + 6 * math.log(90),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(fit[name], values, rtol=1e-7, err_msg=name)


def test_unidentified_group_does_not_affect_other_groups(spark, frame):
    groups = {
        "sound": frame,
        "too few": frame[:3],
        "no complete row": frame.assign(share=np.nan),
        "collinear": frame.assign(share=frame["income"] / 7 + 1),
        "constant": frame.assign(share=0.1),
        "perfect": frame.assign(y=frame["income"] / 3 - frame["share"]),
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(g=name) for name, pdf in groups.items())
    )
    fits = fit_ols(df, "y", ["income", "share"], by=["g"]).select(
        "g", "term", "n", "coefficient"
    )
    design = np.c_[np.ones(90), frame[["income", "share"]]]
    coefficients = np.linalg.lstsq(design, frame["y"])[0].tolist()
    expected = [
        (name, term, len(pdf.dropna()), value if name == "sound" else None)
        for name, pdf in groups.items()
        for term, value in zip(["intercept", "income", "share"], coefficients)
    ]
    assert_rows_equal(fits, expected)
