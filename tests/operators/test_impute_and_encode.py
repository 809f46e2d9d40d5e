import pytest
from pyspark.sql import functions as F

from panelkit.operators import encode
from panelkit.operators.impute import impute
from tests.support import assert_rows_equal


def test_imputed_median_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame(
        [(x, None) for x in (1, 2, 3, 10, None)], "x int, empty int"
    )
    imputed_df = impute(df, ["x", "empty"])
    assert imputed_df.dtypes == [("x", "double"), ("empty", "double")]
    assert_rows_equal(imputed_df, [(x, None) for x in (1, 2, 3, 10, 2.5)])


def test_imputes_within_each_group(any_size, spark):
    unchanged_rows = [
        ("a", 1.0, "y"),
        ("a", 3.0, "X"),
        (None, 7.0, ""),
        ("c", None, None),
    ]
    rows_to_impute = [("a", None, None), (None, None, None)]
    df = spark.createDataFrame(
        unchanged_rows + rows_to_impute, "g string, x double, text string"
    )
    assert_rows_equal(
        impute(df, ["x"], ["text"], ["g"]),
        unchanged_rows + [("a", 2, "X"), (None, 7, "")],
    )


def test_category_codes_follow_code_point_order(any_size, spark):
    values = ["b", "a", None, "", "B", "\U0001f600", "～", "a"]
    df = spark.createDataFrame(
        [(i, v, "same") for i, v in enumerate(values)], "id int, x string, y string"
    )
    categories = sorted(set(values) - {None})
    expected = [
        (i, -1 if v is None else categories.index(v), 0) for i, v in enumerate(values)
    ]
    assert_rows_equal(encode.category_codes(df, ["x", "y"]), expected)


def test_indicator_columns_have_unique_names(spark):
    df = spark.createDataFrame([("St. A",), ("st. a",), (None,)], "town string")
    encoded_df = df.withColumns(
        encode.indicators(encode.collect_vocabulary(df, ["town"]))
    )
    assert encoded_df.columns == ["town", "town_St. A", "town_st. a_2"]
    assert_rows_equal(encoded_df, [("St. A", 1, 0), ("st. a", 0, 1), (None, 0, 0)])


def test_collect_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 10 indicators"):
        encode.collect_vocabulary(spark.range(11), ["id"], limit=10)


def test_quantile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(x,) for x in (1, 2, 3, 4, 5, None)], "x int")
    expected = [
        (1, 0, 1, 3),
        (2, 0, 1, 3),
        (3, 0, 1, 3),
        (4, 1, 3, 5),
        (5, 1, 3, 5),
        (None,) * 4,
    ]
    assert_rows_equal(encode.add_quantile_bins(df, "x", 2), expected)


def test_duplicate_bin_edges_are_logged(spark, caplog):
    df = spark.createDataFrame([(0,)] * 8 + [(5,)], "x int")
    assert_rows_equal(
        encode.add_quantile_bins(df, "x", 4).select("x", "bin").distinct(),
        [(0, 0), (5, 3)],
    )
    assert "repeat the edges [0.0]" in caplog.text


def test_bucket_index_counts_breaks_at_or_below_value(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.3,), (9.0,), (None,)], "x double")
    buckets_df = df.select(encode.bucketize("x", F.lit([0.0, 0.0, 0.1 + 0.2, 5.0])))
    assert [row[0] for row in buckets_df.collect()] == [0, 2, 3, 4, None]
