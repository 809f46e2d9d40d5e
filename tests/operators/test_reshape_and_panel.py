import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from panelkit.operators import panel, reshape
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def long(spark):
    rows = [
        ("a", 2008, 10.0, "x"),
        ("a", 2012, None, "y"),
        ("a", 2016, 15.0, None),
        ("b", 2012, 0.0, "z"),
    ]
    return spark.createDataFrame(
        rows, "id string, year int, amount double, party string"
    )


def test_wide_and_long_formats_round_trip(long):
    reshape_args = ["id"], "year", [2008, 2012, 2016], ["amount", "party"]
    wide_df = reshape.panel_to_wide(long, *reshape_args)
    assert wide_df.columns[:3] == ["id", "amount_2008", "party_2008"]
    null_rows = [("b", 2008, None, None), ("b", 2016, None, None)]
    assert_rows_equal(
        reshape.wide_to_panel(wide_df, *reshape_args), long.collect() + null_rows
    )


def test_panel_to_wide_rejects_duplicate_entity_periods(long):
    wide_df = reshape.panel_to_wide(long.union(long), ["id"], "year", [2008], ["party"])
    with pytest.raises(
        SparkRuntimeException, match="More than one row for a year of a"
    ):
        wide_df.select("id").collect()


def test_wide_to_panel_uses_fallback_period_without_shuffle(spark):
    wide_df = spark.createDataFrame([("a", 1, 2)], ["id", "votes_2008", "age_2010"])
    panel_df = reshape.wide_to_panel(
        wide_df, ["id"], "year", [2008], ["votes", "age"], {2008: 2010}
    )
    assert "Exchange" not in get_physical_plan(panel_df)
    assert_rows_equal(panel_df, [("a", 2008, 1, 2)])


def test_pivot_mean_averages_duplicates_and_leaves_missing_cells_null(spark):
    df = spark.createDataFrame(
        [(1, "x", 1.0), (1, "x", 2.0), (2, "z", 9.0)], ["id", "party", "v"]
    )
    pivoted_df = reshape.pivot_mean(df, ["id"], "party", ["x", "y"], "v")
    assert_rows_equal(pivoted_df, [(1, 1.5, None), (2, None, None)])


def test_shares_skip_nulls_and_include_total(spark):
    df = spark.createDataFrame(
        [(1, 1, 3, None), (2, None, None, None)], "id int, a int, b int, c int"
    )
    shares_df = reshape.row_shares(df, ["a", "b", "c"], "total")
    assert_rows_equal(shares_df, [(1, 25, 75, None, 4), (2, None, None, None, 0)])
    bands = {"a": "a", "b+c": F.col("b") + F.col("c")}
    expected = [(1, "a", 1, 1, 100), (1, "b+c", None, 1, None)]
    assert_rows_equal(reshape.band_shares(df.filter("id = 1"), ["id"], bands), expected)


def test_balance_panel_keeps_only_complete_entities(long):
    assert_rows_equal(
        panel.balance_panel(long, ["id"], "year", [2008, 2012]).select("id", "year"),
        [("a", 2008), ("a", 2012)],
    )


def test_relative_changes_forward_fill_nulls_but_differences_do_not(long):
    changes_df = panel.add_relative_changes(long, ["id"], "year", ["amount"])
    changes_df = panel.add_differences(changes_df, ["id"], "year", ["amount"])
    expected = [
        ("a", 2008, None, None),
        ("a", 2012, 0, None),
        ("a", 2016, 0.5, None),
        ("b", 2012, None, None),
    ]
    assert_rows_equal(changes_df.drop("amount", "party"), expected)
