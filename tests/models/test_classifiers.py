"""Contract tests shared by all classifier families."""

import numpy as np
import pytest

from panelkit.models import training
from panelkit.models.classifier import score
from panelkit.models.training import TrainingSet
from panelkit.models.tree import DecisionTree
from tests.models.examples import planted

DATA = planted(800, seed=0)
UNSEEN = planted(400, seed=1)


def test_incompatible_classifiers_cannot_share_a_fit(spark):
    with pytest.raises(ValueError, match="share"):
        score(
            [DecisionTree("gini"), DecisionTree("entropy")],
            DATA.training_set(spark),
            UNSEEN.rows(spark),
        )


@pytest.mark.parametrize(
    "row, complaint",
    [
        ((2, 1, [1.0, 2.0]), "same number of features"),
        ((2, None, [1.0]), "must be 0 or 1"),
    ],
)
def test_rejects_malformed_training_rows(spark, row, complaint):
    df = spark.createDataFrame([(1, 0, [1.0]), row], ["key", "label", "features"])
    with pytest.raises(ValueError, match=complaint):
        TrainingSet(df, "key", "label")


def test_executor_side_aggregation_matches_local_sum(spark, monkeypatch):
    monkeypatch.setattr(training, "_GATHERED_SUMS", 1)
    with DATA.training_set(spark).cached(lambda block: (block.features,)) as blocks:
        np.testing.assert_allclose(
            blocks.sum(lambda x: x.sum(axis=0)), DATA.features.sum(axis=0)
        )
