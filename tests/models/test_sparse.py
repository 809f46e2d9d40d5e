import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from panelkit.models.sparse import INDICATORS, SparseTrainingSet, fit_sparse
from panelkit.models.training import to_arrays
from panelkit.operators.encode import SparseIndicators
from tests.models.examples import Examples, planted
from tests.support import assert_rows_equal

DATA = planted(400, seed=0)
NUM_FEATURES = DATA.features.shape[1]
# Forty schools in eight towns, skewed so that one school has a third of the rows.
SCHOOL_IDS = np.where(np.arange(400) % 3, np.arange(400) // 10, 0)
ONE_HOT_INDICES = np.c_[SCHOOL_IDS, 40 + SCHOOL_IDS // 5]
DENSE_DATA = Examples(
    np.c_[DATA.features, np.eye(48)[ONE_HOT_INDICES].sum(axis=1)], DATA.labels
)


def make_sparse_training_set(spark, data=DATA, one_hot_indices=ONE_HOT_INDICES):
    positions = to_arrays(one_hot_indices + data.features.shape[1])
    indicators_df = spark.createDataFrame(
        pa.table({"key": np.arange(len(one_hot_indices)), INDICATORS: positions})
    )
    return SparseTrainingSet(
        data.rows(spark).join(indicators_df, "key"), "key", "label"
    )


def collect_scores(model, train):
    return [row.score for row in sorted(model.score(train.rows, "key").collect())]


def test_indicator_positions_are_ordered_by_column_then_code_point(spark, any_size):
    train_rows = [
        ("b", 10),
        ("B", 9),
        ("\U0001f600", None),
        ("\uff5e", 9),
        (None, None),
        ("", 9),
    ]
    df = spark.createDataFrame([*train_rows, ("new", 10)], "z string, `a.b` int")
    encoder = SparseIndicators(df.limit(len(train_rows)), ["z", "a.b"], first=3)
    values = ["", "B", "b", "\uff5e", "\U0001f600", "10", "9"]
    assert_rows_equal(
        encoder.levels.select("position", "value"), list(enumerate(values, 3))
    )
    encoded_df = encoder.encode(df, "ones").select(F.to_json("ones"))
    assert encoder.size == 7
    assert_rows_equal(
        encoded_df,
        [(indices,) for indices in "[5,8] [4,9] [7] [6,9] [] [3,9] [8]".split()],
    )
