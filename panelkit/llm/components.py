"""Compute connected components from candidate buckets without enumerating all pairs.

Exact duplicates are first collapsed into one node. Tasks compare nodes in bounded-size tiles and
emit at most one edge per node per tile. Both sides of every join are materialized so that adaptive
query execution can split a skewed bucket or a giant component across many tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import groups
from panelkit.session import get_shuffle_partitions
from panelkit.storage import reset_size_estimate, materialize

Tile = dict[str, np.ndarray]
# Takes a tile and returns a function that selects a row's neighbours from candidate row indices.
Linker = Callable[[Tile], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("bucket", "low", "high")


def collapse_exact_duplicates(
    rows: DataFrame, feature_cols: Iterable[str]
) -> DataFrame:
    """Deduplicate rows into one ``node`` per non-null ``fingerprint``.

    Each node has its row count (``copies``), smallest id (``first_id``) and ``feature_cols``.
    """
    nodes = (
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in feature_cols),
        )
    )
    # Sort so that node ids are deterministic across task retries.
    sorted_nodes = nodes.sortWithinPartitions("fingerprint")
    return materialize(sorted_nodes.withColumn("node", F.monotonically_increasing_id()))


def assign_component_ids(
    rows: DataFrame, nodes: DataFrame, roots: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each row's component, and a ``kept`` flag.

    ``extra_cols`` lists additional columns to join from ``nodes``. A row with a null fingerprint
    forms its own component.
    """
    nodes = nodes.select("node", "fingerprint", "first_id", *extra_cols)
    nodes_with_roots = materialize(_with_roots(nodes, roots))
    component_ids = materialize(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labels = nodes_with_roots.join(component_ids, "root").select(
        "fingerprint", "component_id", *extra_cols
    )
    return (
        rows.join(labels, "fingerprint", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep the (``bucket``, ``node``) rows of multi-node buckets and add the bucket ``size``."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(members.join(materialize(bucket_sizes), "bucket"))


def with_outlier_counts(members: DataFrame, group: str = "root") -> DataFrame:
    """Return the buckets that have outliers, meaning nodes outside their largest ``group``.

    ``main`` holds the size and name of the largest group, and ``strays`` is the outlier count.
    """
    group_sizes = members.groupBy("bucket", F.col(group).alias("name")).agg(
        F.count("*").alias("nodes")
    )
    n_outliers = (F.sum("nodes") - F.max("nodes")).alias("strays")
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("nodes", "name")).alias("main"), n_outliers
    )
    return bucket_stats.filter(F.col("strays") > 0)


def build_outlier_tiles(
    members: DataFrame, block_rows: int, group: str = "root"
) -> DataFrame:
    """Build tiles pairing each node outside its bucket's largest ``group`` with the whole bucket.

    A tile contains the blocks ``low`` and ``high``; ``block`` identifies which one a node is in.
    """
    n_outliers = F.col("strays")
    is_outlier = F.col(group) != F.col("main.name")
    n_outlier_blocks, n_main_blocks = (
        F.ceil(n / block_rows) for n in (n_outliers, F.col("main.nodes"))
    )
    block_id = F.when(is_outlier, _assign_block(n_outlier_blocks)).otherwise(
        n_outlier_blocks + _assign_block(n_main_blocks)
    )
    n_paired_blocks = F.when(is_outlier, n_outlier_blocks + n_main_blocks).otherwise(
        n_outlier_blocks
    )
    paired_block_id = F.explode(F.sequence(F.lit(0).cast("long"), n_paired_blocks - 1))
    return (
        members.join(materialize(with_outlier_counts(members, group)), "bucket")
        .select(
            "bucket",
            "node",
            "root",
            block_id.alias("block"),
            paired_block_id.alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )


def map_tiles(
    tiles: DataFrame, function: Callable[[Tile], tuple], *names: str
) -> DataFrame:
    """Apply ``function`` to each tile. It must return one integer array per column in ``names``."""

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(chunks).astype(np.int64) for chunks in zip(*results)]
        return pa.record_batch(columns, names=list(names))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in groups(batches, _TILE_KEYS):
            results.append(function(tile))
            if len(results) == 1000:
                yield to_batch(results)
                results = []
        if results:
            yield to_batch(results)

    # Tile cost is superlinear in data size, so fix the partition count to prevent AQE coalescing.
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    schema = ", ".join(f"{name} long" for name in names)
    return partitioned_tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(apply, schema)


def link_within_buckets(
    members: DataFrame,
    node_features: DataFrame,
    linker: Linker,
    block_rows: int,
    subdivide: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Compute ``connected_components`` over all links between nodes that share a bucket.

    ``members`` comes from ``filter_shared_buckets``, and ``node_features`` has the per-node columns
    that ``linker`` needs. Buckets with more than ``block_rows`` nodes are hash-partitioned into
    blocks twice, with different salts, which connects a group of similar nodes in linear time.
    Nodes still outside the bucket's largest component are then compared with every block, so no
    link is missed and ``block_rows`` never affects the result.

    Before that final pass, ``subdivide`` receives the members with their current ``root`` and may
    split them into finer buckets. It may also expand a ``group``, a set of bucket members that do
    not need to be compared with each other.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles_with_features = tiles.select(*_TILE_KEYS, "node", "root").join(
            node_features, "node"
        )
        return map_tiles(
            tiles_with_features,
            lambda tile: _spanning_edges(tile, linker),
            "node",
            "root",
        )

    n_blocks = F.ceil(F.col("size") / block_rows)
    salted_block_ids = F.array(_assign_block(n_blocks, 0), _assign_block(n_blocks, 1))
    block_ids = F.slice(salted_block_ids, 1, F.least(n_blocks, F.lit(2)))
    initial_tiles = members.select("*", F.posexplode(block_ids).alias("low", "high"))
    roots = connected_components(
        find_edges(initial_tiles.withColumn("root", F.col("node")))
    )
    large_bucket_members = members.filter(n_blocks > 1)
    if large_bucket_members.isEmpty():
        return roots
    members_with_roots = materialize(
        _with_roots(large_bucket_members.drop("size"), roots)
    )
    unresolved_members = subdivide(
        members_with_roots.withColumn("group", F.col("root"))
    )
    outlier_edges = materialize(
        find_edges(build_outlier_tiles(unresolved_members, block_rows, "group"))
    )
    return (
        roots
        if outlier_edges.isEmpty()
        else connected_components(roots.unionByName(outlier_edges))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The smallest node of a component has no output row. Each iteration hooks every node to its
    smallest neighbour, shortcuts one level, and moves its other edges to its parent. This takes
    O(log^2 n) iterations and never increases the edge count; see Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components" (2019).
    """

    def materialize_edges(
        src: Column, dst: Column, changed: Column, rows: DataFrame
    ) -> DataFrame:
        endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        distinct_edges = (
            rows.filter(src != dst)
            .groupBy(*endpoints)
            .agg(F.max(changed).alias("moved"))
        )
        return reset_size_estimate(materialize(distinct_edges))

    node, root, parent, root_parent = map(F.col, ("node", "root", "parent", "above"))
    edges = materialize_edges(node, root, F.lit(True), edges)
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        new_src = F.when(root == parent, node).otherwise(parent)
        edges = materialize_edges(
            new_src,
            F.coalesce(root_parent, root),
            (root != parent) | root_parent.isNotNull(),
            edges_with_parents,
        )
    return edges.drop("moved")


def search_components(
    initial_labels: np.ndarray, find_neighbours: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest of the ``initial_labels`` reachable from each row of a tile.

    Rows with the same label are already connected. Each row is compared only with unvisited rows,
    so a group of similar rows takes linear time.
    """
    labels = initial_labels.copy()
    unvisited = np.argsort(initial_labels, kind="stable")
    group_ids = np.searchsorted(initial_labels[unvisited], initial_labels)
    visited_groups = np.zeros(len(initial_labels), bool)
    while len(unvisited) > 1:
        label = initial_labels[unvisited[0]]
        discovered = unvisited[:1]
        frontier = []
        while True:
            if len(discovered):
                visited_groups[group_ids[discovered]] = True
                in_component = visited_groups[group_ids[unvisited]]
                labels[unvisited[in_component]] = label
                frontier += unvisited[in_component].tolist()
                unvisited = unvisited[~in_component]
            if not frontier or not len(unvisited):
                break
            discovered = find_neighbours(frontier.pop(), unvisited)
    return labels


def _spanning_edges(tile: Tile, linker: Linker) -> tuple[np.ndarray, np.ndarray]:
    labels = search_components(tile["root"], linker(tile))
    changed = labels != tile["root"]
    return tile["root"][changed], labels[changed]


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_block(n_blocks: Column, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("bucket", "node", F.lit(salt)), n_blocks)
