import pytest
from pyspark.sql import functions as F

from panelkit.operators import joins
from panelkit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)


@pytest.fixture
def facts(spark):
    """Return a fact table where a third of rows are duplicates and some keys are null or unmatched."""
    rows = (
        [("hot", 0)] * 100 + [(f"k{i % 40}", i) for i in range(180)] + [(None, 1)] * 20
    )
    return spark.createDataFrame(rows, "key string, amount int")


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "none"),
        *((f"k{i}", f"n{i}") for i in range(30)),
    ]
    return spark.createDataFrame(rows, "key string, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_size, facts, lookup, how):
    assert_rows_equal(
        joins.lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_match_nulls_enables_null_safe_join(any_size, facts, lookup):
    joined_df = joins.lookup_join(facts, lookup, ["key"], "inner", match_nulls=True)
    assert_rows_equal(joined_df.filter("key IS NULL"), [(None, 1, "none")] * 20)


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, lookup):
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(facts, lookup, ["key"])
    )
    with settings(spark, LARGE_DATA_CONF):
        assert "SortMergeJoin" in get_physical_plan(
            joins.lookup_join(facts, lookup, ["key"])
        )


def test_broadcast_size_is_measured_in_bytes_not_rows(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
        assert joins.fits_broadcast(spark.range(1000))
        assert not joins.fits_broadcast(
            spark.range(2).select(F.repeat(F.lit("x"), 6000))
        )
        assert not joins.fits_broadcast(
            spark.range(2).select(F.array_repeat("id", 6000))
        )


def test_salting_distributes_duplicate_rows_of_hot_key(spark, lookup):
    skewed_df = spark.range(0, 4000, numPartitions=40).select(F.lit("hot").alias("key"))
    with settings(spark, {TASK_ROWS_KEY: "500"}):
        salted_df, salted_lookup_df = joins.salt_hot_keys(skewed_df, lookup, ["key"])
    salt_counts = dict(salted_df.groupBy(joins.SALT).count().collect())
    assert sum(salt_counts.values()) == 4000 and max(salt_counts.values()) <= 600
    assert set(salt_counts) <= {
        row[joins.SALT] for row in salted_lookup_df.filter("name = 'a'").collect()
    }
    assert salted_lookup_df.filter("key = 'k1'").count() == 1


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(2, "first", 20, 200)]),
        ("left", [(1, "first", 10, None), (2, "first", 20, 200)]),
        ("full", [(1, "first", 10, None), (2, "first", 20, 200), (3, None, None, 300)]),
    ],
)
def test_join_many_joins_on_entity_keys(spark, how, expected):
    left_df = spark.createDataFrame(
        [(1, "first", 10), (2, "first", 20)], ["id", "name", "x"]
    )
    right_df = spark.createDataFrame(
        [(2, "second", 200), (3, "second", 300)], ["id", "name", "y"]
    )
    assert_rows_equal(joins.join_many([left_df, right_df], ["id"], how), expected)


def test_complete_entities_zero_fills_only_numeric_columns(spark):
    entities_df = spark.createDataFrame([(1,), (2,)], ["id"])
    values_df = spark.createDataFrame(
        [(1, 2.5, "a"), (3, 1.0, "c")], ["id", "x", "name"]
    )
    assert_rows_equal(
        joins.complete_entities(entities_df, values_df, ["id"]),
        [(1, 2.5, "a"), (2, 0, None)],
    )


def test_recode_passes_through_unmapped_codes(any_size, spark):
    df = spark.createDataFrame([("0",), ("76",), ("97",), (None,)], "code string")
    mapping_df = spark.createDataFrame(
        [("0", "WRONG"), ("76", "AIRPORT")], ["number", "title"]
    )
    expected = [("0", "AIRPORT"), ("76", "AIRPORT"), ("97", "97"), (None, None)]
    assert_rows_equal(
        joins.recode(df, "code", mapping_df, "name", {"0": "76"}), expected
    )


def test_natural_join_infers_and_validates_join_keys(spark, facts, lookup):
    assert_rows_equal(joins.natural_join(facts, lookup), facts.join(lookup, "key"))
    with pytest.raises(ValueError, match="repeats"):
        joins.natural_join(facts, lookup, unique_right=True)
    with pytest.raises(ValueError, match="no column"):
        joins.natural_join(facts, spark.range(1))
