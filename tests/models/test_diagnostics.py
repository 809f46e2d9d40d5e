import numpy as np
import pandas as pd
import pytest

from panelkit.models.diagnostics import diagnose_ols


def test_omnibus_statistic_is_chi_square_for_normal_residuals(spark):
    rng = np.random.default_rng(0)
    df = pd.DataFrame(rng.normal(size=(100_000, 2)), columns=["x", "y"]).reset_index()
    df = spark.createDataFrame(df.assign(fit=df["index"] % 2000))
    fits = diagnose_ols(df, "y", ["x"], ["index"], ["fit"]).toPandas()
    assert fits["omnibus"].mean() == pytest.approx(2, abs=0.15)
    assert (fits["omnibus_p"] < 0.1).mean() == pytest.approx(0.1, abs=0.02)
    assert fits["durbin_watson"].mean() == pytest.approx(2, abs=0.03)


def test_durbin_watson_spans_blocks_and_small_samples_return_nulls(spark, any_size):
    y = np.array([3.0, 1, 4, 1, 5, 9, 2])
    rows = [(None, float(x), float(value)) for x, value in enumerate(y)]
    rows += [(None, 9.0, None), ("two rows", 0.0, 1.0), ("two rows", 1.0, 5.0)]
    df = spark.createDataFrame(rows, "fit string, x double, y double")
    fits = {
        fit.fit: fit for fit in diagnose_ols(df, "y", ["x"], ["x"], ["fit"]).collect()
    }
    resid = y - np.polyval(np.polyfit(range(7), y, 1), range(7))
    assert fits[None].durbin_watson == pytest.approx(
        np.square(np.diff(resid)).sum() / (resid @ resid)
    )
    assert fits[None].omnibus is None and fits[None].omnibus_p is None
    assert fits["two rows"][1:] == (2, *[None] * 8)
