"""Find near-duplicate vectors using a forest of random-projection trees.

Exact duplicates are collapsed into one node. Nodes that share a leaf are compared by exact cosine
similarity, and the resulting links are merged into connected components. Pairs are never
materialized: for each node, a task emits a link count and one connected node. A link is counted
only in the first leaf that its endpoints share, which the task determines by routing them again.

Each vector is shuffled once per subtree it is routed to, and the task assigns leaves locally. Only
oversized subtrees are shuffled by leaf. Each pass searches a few tree families, so retained shuffle
data stays within a small multiple of the input size regardless of the number of trees.

Vectors within half the threshold angle of the same centre are all linked, forming a clique. For
dense clusters found in the sample, link counts are derived from the clique size, so a very large
group of near duplicates is processed in linear time.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm import components
from panelkit.llm.components import Tile
from panelkit.llm.projection_forest import (
    Forest,
    pad_vectors,
    rescale_rows,
    normalize_rows,
)
from panelkit.llm.sampling import sample_by_hash
from panelkit.operators.reshape import union_all
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

_RESULT_COLUMNS = ("node", "root", "links")
_EMPTY_IDS = np.empty(0, np.int64)
_ROUTING_BATCH_SIZE = 4096
_FAMILIES_PER_PASS = 12
# A single task handles a subtree of up to this multiple of the expected size.
_SUBTREE_SLACK = 3
# Number of sampled vectors to try as clique centres, and minimum sampled members per clique.
_MAX_CANDIDATE_CENTRES = 1024
_MIN_CLIQUE_SIZE = 16


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_rows: int = 512,
    spill: float = 0.3,
    sample_rows: int = 8192,
    block_rows: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group vectors linked by a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row: ``key``, ``n_links`` (the number of other rows directly linked to
    it), ``component_id`` (the smallest key in its connected component) and ``kept`` (whether its
    key equals ``component_id``).

    Vectors whose dimensions round up to the same power of two share a forest. Its splits are fitted
    on at most ``sample_rows`` vectors, and routing uses all dimensions of each vector. Trees grow
    until leaves hold about ``leaf_rows`` vectors; see ``Forest.fit`` for ``recall`` and ``spill``.
    Leaves that still exceed ``block_rows`` are compared in pairs of blocks.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows are linked to each
    other and get the same result. Null keys sort last.
    """
    vector_col = as_column(vector)
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector_col, lambda x: x != 0)
    hashes = (
        F.xxhash64(F.lit(seed), vector_col).alias(f"hash_{seed}") for seed in (1, 2)
    )
    fingerprinted = embeddings.select(
        as_column(key).alias("id"),
        vector_col.alias("vector"),
        F.when(is_valid, F.struct(*hashes)).alias("fingerprint"),
    )
    nodes = components.collapse_exact_duplicates(fingerprinted, ["vector"])
    dim_bucket = F.ceil(F.log2(F.size("vector")))
    results = [nodes.select("node", "node", "copies").toDF(*_RESULT_COLUMNS).limit(0)]
    bucket_stats = nodes.groupBy(dim_bucket).agg(F.count("*"), F.max(F.size("vector")))
    for exponent, num_nodes, max_dim in bucket_stats.collect():
        bucket_nodes = nodes.filter(dim_bucket == exponent).select(
            "node", "copies", "vector", "fingerprint"
        )
        sample = _sample_vectors(bucket_nodes, sample_rows, num_nodes, max_dim)
        forest = Forest.fit(sample, num_nodes, threshold, recall, leaf_rows, spill)
        route_fn = partial(
            _route_vectors, forest, _find_clique_centres(sample, threshold), threshold
        )
        results += _search_forest(
            bucket_nodes.drop("fingerprint"), forest, route_fn, threshold, block_rows
        )
    results = union_all(results)

    link_counts = results.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = nodes.join(link_counts, "node", "left").withColumn(
        "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    )
    roots = components.connected_components(results)
    return components.assign_component_ids(
        fingerprinted.drop("vector"), nodes_with_counts, roots, "n_links"
    ).select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )


def _search_forest(
    nodes: DataFrame,
    forest: Forest,
    route_fn: Callable,
    threshold: float,
    block_rows: int,
) -> Iterator[DataFrame]:
    """Yield materialized DataFrames of ``node``, its ``links`` count and a connected ``root``."""

    def route_nodes(df: DataFrame, to_leaves: bool) -> DataFrame:
        repartitioned = df.select("node", "vector").repartition(
            get_shuffle_partitions(nodes.sparkSession)
        )
        schema = "subtree long, bucket long, node long, root long"
        return repartitioned.mapInArrow(partial(route_fn, to_leaves), schema)

    def build_bucket_tiles(members: DataFrame) -> DataFrame:
        zeros = (F.lit(0).cast("long").alias(name) for name in ("block", "low", "high"))
        return members.select("bucket", "node", "root", *zeros)

    def compare_tiles(tiles: DataFrame, compare_fn: Callable) -> DataFrame:
        return materialize(
            components.map_tiles(
                tiles.join(nodes, "node"), compare_fn, *_RESULT_COLUMNS
            )
        )

    members = materialize(route_nodes(nodes, to_leaves=False))
    yield materialize(_count_clique_links(members, nodes))
    fits_in_task = F.count("*") <= _SUBTREE_SLACK * forest.subtree_rows
    has_multiple_roots = F.min("root") < F.max("root")
    subtrees = materialize(
        members.groupBy("subtree").agg(
            F.when(has_multiple_roots, fits_in_task).alias("fits")
        )
    )

    regular_members = members.join(subtrees.filter("fits"), "subtree", "left_semi")
    pass_col = F.floor(F.col("subtree") % forest.families / _FAMILIES_PER_PASS)
    for (pass_id,) in subtrees.filter("fits").select(pass_col).distinct().collect():
        tiles = build_bucket_tiles(regular_members.filter(pass_col == pass_id))
        yield compare_tiles(
            tiles, partial(_compare_subtree, forest, threshold, block_rows)
        )

    if not (oversized := subtrees.filter("NOT fits")).isEmpty():
        nodes_to_reroute = nodes.join(
            members.join(oversized, "subtree", "left_semi"), "node", "left_semi"
        )
        leaves = route_nodes(nodes_to_reroute, to_leaves=True).join(
            oversized, "subtree", "left_semi"
        )
        leaves = components.filter_shared_buckets(materialize(leaves))
        is_small = F.col("size") <= block_rows
        block_tiles = components.build_outlier_tiles(
            leaves.filter(~is_small), block_rows
        )
        tiles = build_bucket_tiles(leaves.filter(is_small)).unionByName(block_tiles)
        yield compare_tiles(tiles, partial(_compare_tile, forest, threshold))


def _sample_vectors(
    nodes: DataFrame, sample_size: int, num_nodes: int, dim: int
) -> np.ndarray:
    """Return the vectors with the smallest hashes, padded to ``dim`` dimensions."""
    sampled = sample_by_hash(nodes, F.col("fingerprint.hash_1"), sample_size, num_nodes)
    vectors = sampled.select("vector").toArrow()["vector"].to_numpy()
    return np.vstack(
        [pad_vectors(matrix, dim) for _, matrix in _group_by_dimension(vectors)]
    )


def _group_by_dimension(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dims = np.fromiter(map(len, vectors), np.int64, len(vectors))
    for dim in set(dims.tolist()):
        rows = np.flatnonzero(dims == dim)
        yield rows, np.concatenate(vectors[rows], dtype=np.float64).reshape(-1, dim)


def _clique_radius(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_clique_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of the dense clusters in the sample, largest first."""
    unit_vectors, centres = normalize_rows(sample), []
    in_radius = unit_vectors[
        :_MAX_CANDIDATE_CENTRES
    ] @ unit_vectors.T >= _clique_radius(threshold)
    while (
        cluster := in_radius[in_radius.sum(axis=1).argmax()]
    ).sum() >= _MIN_CLIQUE_SIZE:
        centres.append(unit_vectors[cluster].mean(axis=0))
        in_radius = in_radius & ~cluster
    return normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def _count_clique_links(members: DataFrame, nodes: DataFrame) -> DataFrame:
    clique_nodes = members.filter(F.col("root") < 0).select("node", "root").distinct()
    clique_nodes = materialize(
        clique_nodes.join(nodes.select("node", "copies"), "node")
    )
    sizes = materialize(clique_nodes.groupBy("root").agg(F.sum("copies").alias("rows")))
    return (
        clique_nodes.join(sizes, "root")
        .withColumn("links", F.expr("rows - copies"))
        .select(*_RESULT_COLUMNS)
    )


def _route_vectors(
    forest: Forest,
    centres: np.ndarray,
    threshold: float,
    to_leaves: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each node to its subtrees or leaves, emitting one row per ``bucket``.

    ``root`` is the node's clique id, or its own id if it is not in a clique. Clique ids are
    negative and distinct across vector dimensions.
    """
    for batch in batches:
        for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
            chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
            for rows, matrix in _group_by_dimension(
                chunk["vector"].to_numpy(zero_copy_only=False)
            ):
                nodes = roots = chunk["node"].to_numpy()[rows]
                if len(centres):
                    dim = matrix.shape[1]
                    in_radius = normalize_rows(matrix) @ centres[
                        :, :dim
                    ].T >= _clique_radius(threshold)
                    roots = np.where(
                        in_radius.any(axis=1),
                        -(dim << 32 | in_radius.argmax(axis=1)),
                        nodes,
                    )
                indices, buckets = (
                    forest.route if to_leaves else forest.route_to_subtrees
                )(matrix)
                subtrees = forest.subtrees_of(buckets) if to_leaves else buckets
                columns = [subtrees, buckets, nodes[indices], roots[indices]]
                yield pa.record_batch(columns, ["subtree", "bucket", "node", "root"])


def _compare_subtree(
    forest: Forest, threshold: float, block_rows: int, subtree: Tile
) -> tuple:
    """Run ``_compare_tile`` on each leaf of a subtree, as a single tile or as pairs of blocks."""
    results = [(_EMPTY_IDS,) * 3]
    for rows, matrix in _group_by_dimension(subtree["vector"]):
        indices, leaves = forest.route_within(matrix, subtree["bucket"][0])
        for leaf in np.unique(leaves):
            # Sort by root so that cliques fill whole blocks, which need no mutual comparison.
            members = rows[indices[leaves == leaf]]
            members = members[np.argsort(subtree["root"][members])]
            blocks = np.arange(len(members)) // block_rows
            for low, high in combinations_with_replacement(range(blocks[-1] + 1), 2):
                in_tile = (blocks == low) | (blocks == high)
                tile = {
                    name: column[members[in_tile]] for name, column in subtree.items()
                }
                if tile["root"][0] != tile["root"][-1]:
                    metadata = {
                        "bucket": [leaf],
                        "low": [low],
                        "high": [high],
                        "block": blocks[in_tile],
                    }
                    results.append(_compare_tile(forest, threshold, tile | metadata))
    return tuple(map(np.concatenate, zip(*results)))


def _compare_tile(forest: Forest, threshold: float, tile: Tile) -> tuple:
    results = [(_EMPTY_IDS,) * 3]
    for rows, matrix in _group_by_dimension(tile["vector"]):
        low_mask = tile["block"][rows] == tile["low"][0]
        high_mask = tile["block"][rows] == tile["high"][0]
        linked = _build_adjacency_matrix(
            matrix, tile["root"][rows], low_mask, high_mask, threshold
        )
        matched = np.flatnonzero(linked.any(axis=1))
        if not len(matched):
            continue
        linked = linked[np.ix_(matched, matched)]
        linked &= ~_shares_earlier_leaf(forest, matrix[matched], tile["bucket"][0])
        newly_matched = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(newly_matched, newly_matched)]
        rows = rows[matched[newly_matched]]
        roots = components.search_components(
            tile["node"][rows], partial(_get_neighbours, linked)
        )
        results.append((tile["node"][rows], roots, linked @ tile["copies"][rows]))
    return tuple(map(np.concatenate, zip(*results)))


def _build_adjacency_matrix(
    matrix: np.ndarray,
    cliques: np.ndarray,
    low_mask: np.ndarray,
    high_mask: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a symmetric matrix of links between two blocks, excluding links within a clique."""
    matrix = rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[low_mask] @ matrix[high_mask].T
    cosines /= np.outer(norms[low_mask], norms[high_mask])
    is_match = (cosines >= threshold) & (cliques[low_mask, None] != cliques[high_mask])
    left, right = np.divmod(np.flatnonzero(is_match), max(high_mask.sum(), 1))
    left = np.flatnonzero(low_mask)[left]
    right = np.flatnonzero(high_mask)[right]
    linked = np.zeros((len(matrix),) * 2, bool)
    linked[left, right] = linked[right, left] = True
    return linked


def _shares_earlier_leaf(forest: Forest, matrix: np.ndarray, leaf: int) -> np.ndarray:
    """Return a mask of the vector pairs that also share a leaf with an id below ``leaf``."""
    rows, leaves = forest.route(matrix)
    rows = rows[leaves < leaf]
    leaves = leaves[leaves < leaf]
    _, leaf_indices, sizes = np.unique(leaves, return_inverse=True, return_counts=True)
    is_shared = sizes[leaf_indices] > 1
    rows = rows[is_shared]
    leaf_indices = np.cumsum(sizes > 1)[leaf_indices[is_shared]] - 1
    shares_leaf = np.zeros((len(matrix),) * 2, bool)
    for start in range(0, int((sizes > 1).sum()), _ROUTING_BATCH_SIZE):
        in_batch = (leaf_indices >= start) & (
            leaf_indices < start + _ROUTING_BATCH_SIZE
        )
        membership = np.zeros(
            (len(matrix), leaf_indices[in_batch].max() - start + 1), np.float32
        )
        membership[rows[in_batch], leaf_indices[in_batch] - start] = 1
        shares_leaf |= membership @ membership.T > 0
    return shares_leaf


def _get_neighbours(linked: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    return others[linked[row, others]]
