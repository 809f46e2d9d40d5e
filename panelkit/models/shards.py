"""Solver vectors with one entry per indicator, and passes that combine them with the training rows.

A solver names its vectors and defines a ``PassSpec`` using plain functions of NumPy arrays. Results
do not depend on where the vectors are stored. Small vectors live on the driver, and a pass takes
one or two stages. Larger ones are sharded across the executors: a shard sends each row partition
only the entries it uses, and receives only their partial sums. This avoids skew: an indicator
present in a third of all rows costs one value per partition, like any other.

RDDs are used because only they guarantee stable partitioning over hundreds of passes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import get_broadcast_threshold
from panelkit.storage import materialize

_SHARD_ENTRIES = 1_000_000
_PASSES_PER_CHECKPOINT = 10
# Up to this many partial sums beyond one per entry do not justify an extra aggregation stage.
_SURPLUS_SUMS = 25_000

Vectors = dict[str, np.ndarray]


class PassSpec(NamedTuple):
    """The steps of one pass over the training rows, in execution order.

    ``measure`` takes a partition's rows and their entries of the vectors named in ``sent``. It
    returns an array of totals and a dict of partial sums for the vectors named in ``summed``.
    ``summarise`` returns an array of sums over a slice of the updated vectors.
    """

    sent: Sequence[str]
    measure: Callable[..., tuple[np.ndarray, Vectors]]
    summed: Sequence[str]
    summarise: Callable[[Vectors], np.ndarray]


@contextmanager
def vectors_beside(
    spark: SparkSession,
    parts: RDD,
    size: int,
    names: Sequence[str],
    few_used: bool = False,
) -> Iterator["HeldVectors | ShardedVectors"]:
    """Yield zero vectors of length ``size``, stored on the driver if small and sharded otherwise.

    Each partition of ``parts`` has at most one element: the sorted indices that its rows use, and
    the rows in any format. With ``few_used``, only those indices count towards the size estimate
    and are stored on the driver.
    """
    parts.persist(StorageLevel.MEMORY_AND_DISK)
    num_sent = (
        parts.keys().map(len).sum() if few_used else size * parts.getNumPartitions()
    )
    # A pass transfers about two doubles per entry and partition.
    if 16 * num_sent <= get_broadcast_threshold(spark):
        vectors = HeldVectors(spark, parts, 0 if few_used else size, names)
    else:
        vectors = ShardedVectors(spark, parts.unpersist(), size, names)
    try:
        yield vectors
    finally:
        vectors.release()


class _CachedRowPartitions:
    """Cached row partitions that a solver may replace between passes."""

    _parts: RDD
    _renewals = 0
    _replaced: tuple[RDD, ...] = ()

    def _replace_parts(self, parts: RDD) -> None:
        self._replaced += (self._parts,)
        self._parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
        self._renewals += 1
        if self._renewals % _PASSES_PER_CHECKPOINT == 0:
            parts.checkpoint()

    def _drop_replaced(self) -> None:
        for parts in self._replaced:
            parts.unpersist()
        self._replaced = ()


class HeldVectors(_CachedRowPartitions):
    """Driver-side vectors that are small enough to send in full on every pass.

    They contain the first ``size`` entries, plus any others that the rows use.
    """

    def __init__(
        self, spark: SparkSession, parts: RDD, size: int, names: Sequence[str]
    ):
        self._spark = spark
        self._parts = parts
        used_indices = parts.keys().collect()
        self._entries = entries = np.unique(
            np.concatenate([np.arange(size), *used_indices])
        )
        self._places = [np.searchsorted(entries, indices) for indices in used_indices]
        self._overlapping = sum(map(len, used_indices)) - len(entries) > _SURPLUS_SUMS
        self._vectors = dict.fromkeys(names, np.zeros(len(entries)))
        self._replace_parts(
            parts.map(lambda part: (np.searchsorted(entries, part[0]), part[1]))
        )

    def change(self, update: Callable[[Vectors], Vectors]) -> None:
        """Apply an element-wise ``update`` to the vectors without triggering a Spark job."""
        self._vectors |= update(self._vectors)

    def renew(self, update: Callable, name: str) -> None:
        """Replace each partition's rows with ``update(rows, values)``, using vector ``name``."""
        vector = self._vectors[name]
        self._replace_parts(
            self._parts.map(lambda part: (part[0], update(part[1], vector[part[0]])))
        )

    def run(self, step: PassSpec) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass and return the totals over all partitions and the summary of all entries.

        If many partitions use the same entries, their sums are first aggregated on an executor.
        """
        measure = step.measure
        input_vectors = [self._vectors[name] for name in step.sent]
        output_names = step.summed
        size = len(self._entries)

        def evaluate_partition(part: tuple) -> tuple:
            indices, rows = part
            return measure(rows, *(vector[indices] for vector in input_vectors))

        def evaluate_with_id(
            partition_id: int, parts: Iterable[tuple]
        ) -> Iterator[tuple]:
            return (
                (partition_id, (part[0], evaluate_partition(part))) for part in parts
            )

        def merge_partials(partials: Iterable[tuple]) -> Iterator[tuple]:
            indices, results = zip(*partials)
            (totals, sums), zeros = zip(*results), dict.fromkeys(
                output_names, np.zeros(size)
            )
            yield sum(totals), _merge_partial_sums(
                zeros, output_names, zip(indices, sums)
            )

        if self._overlapping:
            partials_rdd = self._parts.mapPartitionsWithIndex(
                evaluate_with_id
            ).repartitionAndSortWithinPartitions(1)
            [(totals, sums)] = (
                partials_rdd.values().mapPartitions(merge_partials).collect()
            )
        else:
            [(totals, sums)] = merge_partials(
                zip(self._places, self._parts.map(evaluate_partition).collect())
            )
        self._drop_replaced()
        self._vectors |= sums
        return totals, step.summarise(self._vectors)

    def rows(self) -> RDD:
        """Return the current rows of each partition."""
        return self._parts.values()

    def table(self, name: str) -> DataFrame:
        """Return one vector as a DataFrame with ``entry`` and ``value`` columns."""
        arrow_table = pa.table({"entry": self._entries, "value": self._vectors[name]})
        return materialize(self._spark.createDataFrame(arrow_table))

    def release(self) -> None:
        """Unpersist all cached RDDs."""
        self._drop_replaced()
        self._parts.unpersist()


class ShardedVectors(_CachedRowPartitions):
    """Vectors of any length, sharded by index range, with the same interface as ``HeldVectors``."""

    def __init__(
        self, spark: SparkSession, parts: RDD, size: int, names: Sequence[str]
    ):
        shard_size = _SHARD_ENTRIES
        self._spark = spark
        self._passes = 0
        self._span = shard_size
        self._count = size // shard_size + 1

        def index_partition(
            partition_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple]:
            for entries, rows in records:
                shard_ids, starts = np.unique(entries // shard_size, return_index=True)
                offsets = np.split((entries % shard_size).astype(np.int32), starts[1:])
                yield partition_id, (dict(zip(shard_ids.tolist(), offsets)), rows)

        def build_routes(indexed_part: tuple) -> Iterator[tuple]:
            partition_id, (shard_offsets, _) = indexed_part
            return (
                (shard_id, (partition_id, offsets))
                for shard_id, offsets in shard_offsets.items()
            )

        def init_shard(shard_id: int) -> tuple:
            return shard_id, dict.fromkeys(
                names, np.zeros(min(shard_size, size - shard_id * shard_size))
            )

        self._parts = _partition_and_persist(
            parts.mapPartitionsWithIndex(index_partition), parts.getNumPartitions()
        )
        self._routes = _partition_and_persist(
            self._parts.flatMap(build_routes), self._count
        )
        self._shards = _partition_and_persist(
            spark.sparkContext.range(self._count).map(init_shard), self._count
        )
        self._cached = self._shards

    def change(self, update: Callable[[Vectors], Vectors]) -> None:
        self._shards = self._shards.mapValues(lambda vectors: vectors | update(vectors))

    def renew(self, update: Callable, name: str) -> None:
        inputs_rdd = self._deliver([name])
        self._replace_parts(
            inputs_rdd.mapValues(lambda part: (part[0], update(part[1], *part[2])))
        )

    def run(self, step: PassSpec) -> tuple[np.ndarray, np.ndarray]:
        (input_names, measure, output_names, summarise), num_shards = step, self._count

        def evaluate_partition(part: tuple) -> Iterator[tuple]:
            partition_id, (shard_offsets, rows, input_vectors) = part
            totals, sums = measure(rows, *input_vectors)
            # Send the totals to an arbitrary shard to avoid aggregating them in a separate job.
            yield partition_id % num_shards, (partition_id, totals, (None, {}))
            ends = np.cumsum([len(offsets) for offsets in shard_offsets.values()])
            for (shard_id, offsets), end in zip(shard_offsets.items(), ends):
                shard_sums = {
                    name: sums[name][end - len(offsets) : end] for name in output_names
                }
                yield shard_id, (partition_id, 0, (offsets, shard_sums))

        def merge_partials(cogrouped: tuple) -> tuple:
            (vectors,), partials = cogrouped
            partials = sorted(partials, key=lambda partial: partial[0])
            vectors = _merge_partial_sums(
                vectors, output_names, (partial[2] for partial in partials)
            )
            return vectors, (
                sum(partial[1] for partial in partials),
                summarise(vectors),
            )

        partials_rdd = (
            self._deliver(input_names)
            .flatMap(evaluate_partition)
            .partitionBy(num_shards)
        )
        merged_rdd = self._shards.cogroup(partials_rdd, num_shards).mapValues(
            merge_partials
        )
        merged_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._passes += 1
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            merged_rdd.checkpoint()
        sums_rdd = merged_rdd.map(lambda shard: shard[1][1])
        result = sums_rdd.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        self._cached.unpersist()
        self._drop_replaced()
        self._cached, self._shards = merged_rdd, merged_rdd.mapValues(
            lambda shard: shard[0]
        )
        return result

    def rows(self) -> RDD:
        return self._parts.values().values()

    def table(self, name: str) -> DataFrame:
        shard_size = self._span
        runs = self._shards.map(
            lambda shard: (shard[0] * shard_size, shard[1][name].tolist())
        )
        return _to_dataframe(self._spark, runs)

    def release(self) -> None:
        self._drop_replaced()
        for rdd in (self._parts, self._routes, self._cached):
            rdd.unpersist()

    def _deliver(self, input_names: Sequence[str]) -> RDD:
        """Return each partition's shard offsets, rows and entries of the named vectors."""

        def slice_shard(route: tuple) -> tuple:
            shard_id, (vectors, (partition_id, offsets)) = route
            return partition_id, (
                shard_id,
                [vectors[name][offsets] for name in input_names],
            )

        def concat_slices(cogrouped: tuple) -> tuple:
            ((shard_offsets, rows),), shard_slices = cogrouped
            slices = [
                np.zeros((len(input_names), 0)),
                *map(dict(shard_slices).get, shard_offsets),
            ]
            return shard_offsets, rows, np.concatenate(slices, axis=1)

        # Joining co-partitioned RDDs does not shuffle either side.
        num_partitions = self._parts.getNumPartitions()
        slices_rdd = (
            self._shards.join(self._routes, self._count)
            .map(slice_shard)
            .partitionBy(num_partitions)
        )
        return self._parts.cogroup(slices_rdd, num_partitions).mapValues(concat_slices)


def _partition_and_persist(pair_rdd: RDD, partitions: int) -> RDD:
    return pair_rdd.partitionBy(partitions).persist(StorageLevel.MEMORY_AND_DISK)


def _merge_partial_sums(
    vectors: Vectors, names: Sequence[str], partials: Iterable[tuple]
) -> Vectors:
    totals = {name: np.zeros_like(vectors[name]) for name in names}
    for indices, sums in partials:
        for name, values in sums.items():
            totals[name][indices] += values
    return vectors | totals


def _to_dataframe(spark: SparkSession, runs: RDD | list) -> DataFrame:
    runs_df = spark.createDataFrame(
        runs, "first long, values array<double>", verifySchema=False
    )
    entries_df = runs_df.select("first", F.posexplode("values").alias("place", "value"))
    return materialize(
        entries_df.select((F.col("first") + F.col("place")).alias("entry"), "value")
    )
