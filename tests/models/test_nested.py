import numpy as np
import pytest

from panelkit.models import nested, shards, sparse
from tests.support import measure_result_bytes

# Nested factors (teachers within schools within towns), crossed with three subjects.
TEACHER_IDS = np.arange(400) // 2
ONE_HOT_INDICES = np.c_[
    TEACHER_IDS,
    200 + TEACHER_IDS // 5,
    240 + TEACHER_IDS // 20,
    250 + np.arange(400) % 3,
]


def fit_nested(model, train, monkeypatch):
    """Return the fitted model and the maximum number of indicator weights used in any pass."""
    weight_counts = [0]
    original_run = shards.HeldVectors.run

    def spy_run(vectors, pass_spec):
        weight_counts.append(len(vectors._vectors["weight"]))
        if len(weight_counts) == 12:
            vectors._parts.unpersist(blocking=True)
            vectors._parts.persist(shards.StorageLevel.MEMORY_AND_DISK)
        return original_run(vectors, pass_spec)

    monkeypatch.setattr(sparse, "_FEW_INDICATORS", 0)
    monkeypatch.setattr(shards, "_PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(shards.HeldVectors, "run", spy_run)
    return sparse.fit_sparse(model, train), max(weight_counts)


def test_pass_collects_one_sum_per_entry_regardless_of_partition_count(spark):
    size, results = 20_000, []
    rdd = spark.sparkContext.range(8, numSlices=8).map(
        lambda i: (np.arange(i, size), i)
    )
    pass_spec = shards.PassSpec(
        ["weight"],
        lambda partition_id, weights: (
            np.array([partition_id]),
            {"slope": weights + 1},
        ),
        ["slope"],
        lambda vectors: vectors["slope"],
    )
    with shards.vectors_beside(spark, rdd, size, ["weight", "slope"]) as vectors:
        assert (
            measure_result_bytes(spark, lambda: results.extend(vectors.run(pass_spec)))
            < 2 * 8 * size
        )
    assert results[0].tolist() == [28]
    np.testing.assert_array_equal(results[1], np.arange(1, size + 1).clip(max=8))
