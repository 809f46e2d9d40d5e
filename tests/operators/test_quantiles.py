import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.operators.quantiles import (
    estimate_quantiles,
    exact_quantiles,
    quantile_breaks,
)
from tests.support import assert_rows_equal

FRACTIONS = {
    "least": 0,
    "fifth": 0.2,
    "third": 1 / 3,
    "median": 0.5,
    "high": 0.99,
    "most": 1,
}


def expected_row(group, values):
    valid = [value for value in values if value is not None and not math.isnan(value)]
    quantiles = (
        np.quantile(valid, list(FRACTIONS.values())).tolist() if valid else [None] * 6
    )
    return group, len(valid), *quantiles


def test_exact_quantiles_match_numpy_on_edge_cases(any_size, spark):
    rng = np.random.default_rng(0)
    groups = {
        "long tail": rng.lognormal(0, 5, 300).tolist(),
        "both signs": [*rng.normal(0, 1, 200).tolist(), 0.0, -0.0, 5e-324, -5e-324],
        "one band": (1e9 + rng.random(200)).tolist(),
        "heavy ties": [7.0] * 150 + rng.integers(0, 15, 100).astype(float).tolist(),
        "single": [3.5, None, math.nan],
        "no values": [None, None],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    df = spark.createDataFrame(
        [(g, v) for g in groups for v in groups[g]], "g string, v double"
    )
    expected = [expected_row(*group) for group in groups.items()]
    assert_rows_equal(
        exact_quantiles(df, "v", FRACTIONS, ["g"]), expected, tolerance=1e-12
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-1000, 1000), st.integers(1, 50)), min_size=1, max_size=40
    )
)
def test_weights_are_equivalent_to_repeated_rows(spark, weighted_values):
    df = spark.createDataFrame(weighted_values, "v int, copies int").withColumn(
        "g", F.lit("all")
    )
    repeated_values = [
        value for value, weight in weighted_values for _ in range(weight)
    ]
    actual_df = exact_quantiles(df, "v", FRACTIONS, ["g"], weight="copies")
    assert_rows_equal(actual_df, [expected_row("all", repeated_values)], tolerance=1e-7)


def test_quantile_breaks_on_data_points_have_no_rounding_error(spark):
    values = [0.1 * i**3 for i in range(36)]
    df = spark.createDataFrame([(value,) for value in values], "v double")
    assert quantile_breaks(df, ["v"], 5).first()["breaks"] == values[::7]


def test_rejects_probability_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(3), "id", {"median": 50})


def test_approximate_quantiles_stay_within_rank_error(spark):
    num_rows = 200_000
    probabilities = [0, 0.2, 0.5, 0.75, 1]
    ranks_df = spark.range(0, num_rows, numPartitions=50).selectExpr(
        f"id * 7919 % {num_rows} AS rank"
    )
    result = estimate_quantiles(
        ranks_df, ["rank"], probabilities, rank_error=0.001
    ).first()
    assert (
        result.n == num_rows
        and result.estimates[0] == 0
        and result.estimates[-1] == num_rows - 1
    )
    assert (
        np.abs(np.array(result.estimates) - num_rows * np.array(probabilities)).max()
        <= 0.001 * num_rows
    )
