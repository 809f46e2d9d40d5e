"""The result size collected to the driver during fitting must not grow with the task count."""

import numpy as np
from panelkit.models.splitting import quantile_candidates
from panelkit.models.training import TrainingSet
from tests.models.examples import planted
from tests.support import measure_result_bytes

DATA = planted(3000, seed=0)


def test_collects_one_sketch_regardless_of_partition_count(spark):
    data, results = planted(40_000, seed=0), []
    partitioned = TrainingSet(data.rows(spark), "key", "label", 16)
    assert (
        measure_result_bytes(
            spark, lambda: results.append(quantile_candidates(partitioned, 32))
        )
        < 300_000
    )
    np.testing.assert_array_equal(
        results[0], quantile_candidates(data.training_set(spark), 32)
    )
