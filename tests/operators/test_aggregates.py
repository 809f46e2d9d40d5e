from datetime import date, datetime

import pytest

from panelkit.operators import aggregates
from tests.support import assert_rows_equal


@pytest.fixture
def calls(spark):
    """Return 600 calls from area A (100 battery), 400 from B (160 battery) and two with nulls."""
    counts = {
        ("A", "battery"): 100,
        ("A", "other"): 500,
        ("B", "battery"): 160,
        ("B", "other"): 240,
    }
    rows = [pair for pair, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(
        [*rows, (None, "battery"), ("A", None)], "area string, kind string"
    )


def test_aggregates_exclude_null_group_keys(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 4), ("b", None), (None, 9)], "g string, x int"
    )
    assert_rows_equal(aggregates.group_sum(df, ["g"], ["x"]), [("a", 5), ("b", 0)])
    assert_rows_equal(
        aggregates.group_mean(df, ["g"], ["x"]), [("a", 2, 2.5), ("b", 1, None)]
    )
    assert_rows_equal(aggregates.group_count(df, ["g"], "x"), [("a", 2), ("b", 0)])


def test_group_argmax_ignores_floating_point_error_in_ties(spark):
    rows = [(1, "b", 0.1 + 0.2), (1, "a", 0.3), (1, "c", None), (2, "z", 0.0)]
    shares_df = spark.createDataFrame(rows, "g int, party string, share double")
    assert_rows_equal(
        aggregates.group_argmax(shares_df, ["g"], "share", ["party"]),
        [(1, "a", 0.3), (2, "z", 0)],
    )


def test_period_counts_distinguish_missing_periods_from_null_values(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("b", 2, "x")], "g string, year int, text string"
    )
    counts_df = aggregates.period_counts(df, ["g"], "year", [1, 2], "text")
    assert_rows_equal(counts_df, [("a", 0, None), ("b", None, 1)])


def test_weekly_counts_fill_gaps_with_zero(spark):
    timestamps = [
        (datetime(2018, 7, 2, 15),),
        (datetime(2018, 7, 3),),
        (datetime(2018, 7, 17),),
        (None,),
    ]
    weekly_df = aggregates.weekly_counts(
        spark.createDataFrame(timestamps, "at timestamp_ntz"), "at"
    )
    assert_rows_equal(
        weekly_df,
        [(date(2018, 7, day), n) for day, n in {2: 1, 9: 1, 16: 0, 23: 1}.items()],
    )


def test_conditional_distribution_is_ranked(calls):
    distribution_df = aggregates.conditional_distribution(
        calls, ["area"], "kind"
    ).filter("area = 'A'")
    assert_rows_equal(
        distribution_df,
        [("A", "other", 500, 83.33, 1), ("A", "battery", 100, 16.67, 2)],
    )


def test_bayes_posterior_is_consistent_with_share_gap(calls):
    posterior_df = aggregates.bayes_posterior(calls, "kind", "area").filter(
        "kind = 'battery'"
    )
    expected = [
        ("battery", "A", 100, 0.6, 100 / 600, 0.26, 100 / 260),
        ("battery", "B", 160, 0.4, 160 / 400, 0.26, 160 / 260),
    ]
    assert_rows_equal(posterior_df, expected)
    gap_df = aggregates.share_gap(calls, ["kind"], "area", ["A"], ["B"]).filter(
        "kind = 'battery'"
    )
    assert gap_df.first().gap_points == -23.08
