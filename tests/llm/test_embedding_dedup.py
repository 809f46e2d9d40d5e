import math

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import components, jobs
from panelkit.llm.embedding_dedup import find_near_duplicate_vectors
from panelkit.llm.projection_forest import Forest, normalize_rows
from panelkit.llm.tables import load
from tests.llm.support import smallest_reachable, with_clashing_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(matrix, threshold=0.9):
    unit_vecs = normalize_rows(matrix)
    adjacency = (unit_vecs @ unit_vecs.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = smallest_reachable(len(matrix), np.argwhere(adjacency).tolist())
    return [
        (key, int(adjacency[key].sum()), root, key == root)
        for key, root in enumerate(roots)
    ]


def vectors_at_cosine(unit_vecs, cosine, rng):
    noise = rng.normal(size=unit_vecs.shape)
    noise = normalize_rows(
        noise - (noise * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
    )
    return cosine * unit_vecs + math.sqrt(1 - cosine**2) * noise


def leaves_by_row(forest, vectors):
    leaves = [set() for _ in vectors]
    for row, leaf in zip(*forest.route(vectors)):
        leaves[row].add(leaf)
    return leaves


@pytest.mark.parametrize("rows", [10**4, 10**8])
@pytest.mark.parametrize("common_direction", [0, 0.5])
def test_pairs_at_threshold_share_a_leaf_at_any_depth(rows, common_direction):
    rng = np.random.default_rng(0)
    unit_vecs = normalize_rows(rng.normal(size=(5000, 64)) + common_direction)
    forest = Forest.fit(
        unit_vecs[1000:], rows, cosine=0.9, recall=0.99, leaf_rows=256, spill=0.3
    )
    leaves = leaves_by_row(forest, unit_vecs[:1000])
    neighbor_leaves = leaves_by_row(
        forest, vectors_at_cosine(unit_vecs[:1000], 0.9, rng)
    )
    assert np.mean([bool(a & b) for a, b in zip(leaves, neighbor_leaves)]) > 0.97
    false_positive_rate = np.mean(
        [bool(a & b) for a, b in zip(leaves, neighbor_leaves[::-1])]
    )
    assert false_positive_rate < (0.01 if rows > 10**6 else 0.4)


def test_tight_cluster_is_not_spilled_at_every_level():
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + rng.normal(size=(2000, 64)) / 1000
    sample = np.vstack([cluster, rng.normal(size=(4000, 64))])
    forest = Forest.fit(
        sample, 10**7, cosine=0.9, recall=0.99, leaf_rows=256, spill=0.3
    )
    assert len(forest.route(cluster)[0]) < 2 * len(forest.cuts) * len(cluster)
    neighbor_leaves = leaves_by_row(
        forest, vectors_at_cosine(normalize_rows(cluster), 0.9, rng)
    )
    assert (
        np.mean(
            [
                bool(a & b)
                for a, b in zip(leaves_by_row(forest, cluster), neighbor_leaves)
            ]
        )
        > 0.97
    )


def test_edges_are_counted_once_across_trees_spills_and_blocks(spark):
    rng = np.random.default_rng(2)
    unit_vecs = normalize_rows(rng.normal(size=(700, 32)))
    cluster = vectors_at_cosine(np.repeat(unit_vecs[:1], 400, axis=0), 0.995, rng)
    chain = [unit_vecs[1:2]]
    for _ in range(12):
        chain.append(vectors_at_cosine(chain[-1], 0.93, rng))
    pairs = vectors_at_cosine(unit_vecs[2:100], 0.92, rng), vectors_at_cosine(
        unit_vecs[100:200], 0.8999, rng
    )
    matrix = rng.permutation(
        np.vstack(
            [unit_vecs, cluster, *chain, *pairs, unit_vecs[:5], 3 * unit_vecs[:5]]
        )
    )
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(df, leaf_rows=32, block_rows=100),
        brute_force(matrix),
    )


def test_loose_cluster_around_clique_meets_target_recall(spark):
    rng = np.random.default_rng(3)
    unit_vecs = normalize_rows(rng.normal(size=(700, 32)))
    clusters = (
        vectors_at_cosine(unit_vecs[[0] * 200], cosine, rng)
        for cosine in (0.995, 0.955)
    )
    matrix = np.vstack([unit_vecs, *clusters])
    df = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    actual = np.array(
        sorted(find_near_duplicate_vectors(df, leaf_rows=32, block_rows=100).collect())
    )
    expected = np.array(brute_force(matrix))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 2] == expected[:, 2]
    ).all()
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_map_tiles = components.map_tiles
    tile_rows = []

    def map_tiles_spy(tiles, *args):
        tile_rows.append(tiles.count())
        return original_map_tiles(tiles, *args)

    monkeypatch.setattr(components, "map_tiles", map_tiles_spy)
    df = spark.range(20_000).selectExpr(
        "id vec_id", "array(99, id / 1e4, sin(id)) embedding"
    )
    result = find_near_duplicate_vectors(df).groupBy("n_links", "component_id").count()
    assert result.collect() == [(19_999, 0, 20_000)] and sum(tile_rows) == 0


def test_routing_uses_all_dimensions_of_mixed_length_vectors(spark):
    rng = np.random.default_rng(4)
    low_dim, high_dim = (
        normalize_rows(rng.normal(size=shape)) for shape in [(6000, 32), (700, 768)]
    )
    # The high-dimensional pairs have opposite signs in their leading dimensions.
    vectors = [*low_dim, *vectors_at_cosine(low_dim[:100], 0.92, rng)]
    vectors += [*high_dim, *(high_dim[:100] * np.where(np.arange(768) < 8, -1, 1))]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )
    degrees = np.array(sorted(find_near_duplicate_vectors(df, leaf_rows=64).collect()))[
        :, 1
    ]
    assert (
        degrees[6000:6100].sum() >= 99
        and degrees[-100:].sum() >= 99
        and degrees.sum() <= 400
    )


def test_subtree_routing_covers_all_leaves_with_low_replication():
    unit_vecs = normalize_rows(np.random.default_rng(5).normal(size=(3000, 64)))
    forest = Forest.fit(
        unit_vecs, 5 * 10**6, cosine=0.9, recall=0.999, leaf_rows=512, spill=0.3
    )
    assert len(forest.route_to_subtrees(unit_vecs)[0]) < 30 * len(unit_vecs)
    _, subtrees = forest.route_to_subtrees(unit_vecs[:1])
    subtree_leaves = [
        forest.route_within(unit_vecs[:1], subtree)[1] for subtree in subtrees
    ]
    assert sorted(np.concatenate(subtree_leaves)) == sorted(
        forest.route(unit_vecs[:1])[1]
    )
    assert [set(forest.subtrees_of(leaves)) for leaves in subtree_leaves] == [
        {subtree} for subtree in subtrees
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    matched = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    unmatched = [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0])]
    df = spark.createDataFrame([*enumerate(invalid), *matched, *unmatched], SCHEMA)
    expected = [(key, 0, key, True) for key in [*range(len(invalid)), 30, 31]]
    expected += [(key, 3, 20, key == 20) for key, _ in matched]
    assert_rows_equal(find_near_duplicate_vectors(with_clashing_columns(df)), expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(0, [1.0, 0.0, 0.0, 0.0]), (1, [9.0, 3.0, 3.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert_rows_equal(
        find_near_duplicate_vectors(vectors), [(0, 1, 0, True), (1, 1, 0, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_job_matches_brute_force(spark, data_dir):
    keys, vectors = zip(*sorted(load(spark, data_dir, "embeddings").collect()))
    by_position = brute_force(np.array(vectors))
    expected = [
        (keys[i], n_links, keys[root], kept) for i, n_links, root, kept in by_position
    ]
    assert_rows_equal(jobs.vector_near_duplicates(spark, data_dir), expected)
