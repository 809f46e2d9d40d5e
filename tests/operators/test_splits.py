import math
from dataclasses import astuple
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelkit.operators.splits import holdout_split, tag_folds, time_folds
from tests.support import assert_rows_equal, get_physical_plan

START, END = date(2012, 1, 1), date(2013, 12, 31)


def format_folds(folds):
    return [" ".join(map(str, astuple(fold))) for fold in folds]


def test_train_and_test_ranges_are_contiguous_without_gap():
    assert format_folds(time_folds(START, END, 6)) == [
        "0 2012-01-01 2012-06-30 2012-07-01 2012-12-31",
        "1 2012-01-01 2012-12-31 2013-01-01 2013-06-30",
        "2 2012-01-01 2013-06-30 2013-07-01 2013-12-31",
    ]


def test_gap_shortens_train_and_test_ranges():
    assert format_folds(time_folds(START, END, 6, gap_days=60, first_number=1)) == [
        "1 2012-01-01 2012-04-30 2012-07-01 2012-10-31",
        "2 2012-01-01 2012-10-31 2013-01-01 2013-04-30",
        "3 2012-01-01 2013-04-30 2013-07-01 2013-10-31",
    ]


def test_folds_restart_for_each_window_length():
    assert format_folds(time_folds(START, END, [6, 12]))[3:] == [
        "3 2012-01-01 2012-12-31 2013-01-01 2013-12-31"
    ]


def test_tag_folds_includes_end_date_only_at_midnight(spark):
    timestamps = [
        "2011-12-31",
        "2012-06-30",
        "2012-06-30 00:01",
        "2012-07-01",
        "2013-01-01",
    ]
    records = [(i, datetime.fromisoformat(ts)) for i, ts in enumerate(timestamps)] + [
        (9, None)
    ]
    df = spark.createDataFrame(records, "id int, at timestamp_ntz")
    folds = time_folds(START, END, 6)
    tagged_df = tag_folds(df, "at", folds[:1])
    assert "Exchange" not in get_physical_plan(tagged_df)
    assert_rows_equal(tagged_df.select("id", "split_role"), [(1, "train"), (3, "test")])
    unbounded_df = tag_folds(df, "at", folds[:1], open_ended=True).select(
        "id", "split_role"
    )
    assert_rows_equal(
        unbounded_df, [(0, "train"), (1, "train"), (3, "test"), (4, "test")]
    )


@pytest.mark.parametrize("size", [0, 1, 5, 200_001])
def test_holdout_split_has_exact_test_size(any_size, spark, size):
    test_df = holdout_split(spark.range(size), "id").filter("split_role = 'test'")
    assert test_df.count() == math.ceil(size / 4)


def test_holdout_split_is_random_but_reproducible(spark):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in holdout_split(df, "id", seed=seed).collect()
            if row.split_role == "test"
        }

    baseline_ids = get_test_ids(spark.range(4000), 0)
    assert baseline_ids == get_test_ids(
        spark.range(4000).orderBy(F.desc("id")).repartition(3), 0
    )
    assert 200 < len(baseline_ids & get_test_ids(spark.range(4000), 1)) < 300
    assert 450 < sum(row_id < 2000 for row_id in baseline_ids) < 550
