"""Deterministically partitioned training data and distributed passes over its NumPy blocks."""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property, partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.operators.reshape import union_all
from panelkit.storage import materialize

FEATURES = "features"

# Above this partition count, partial sums are pre-aggregated on the executors.
_GATHERED_SUMS = 64
# Collect up to this many partial sums directly: whatever their size, they don't justify a stage.
_FETCHED_SUMS = 2
# Maximum partial sums that a task merges per item. More partitions require additional stages.
_MERGED_SUMS = 256
_ITEM_SUMS_SCHEMA = "item long, origin long, block binary"
# Short passes do little work per row, so startup overhead would dominate smaller tasks.
_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 400_000


class Block(NamedTuple):
    """A batch of consecutive training rows; ``start`` is the global index of the first row."""

    start: int
    features: np.ndarray
    labels: np.ndarray


class TrainingSet:
    """Training rows with a unique key, a 0/1 label and ``features``, an array of finite doubles.

    Rows are checkpointed in an order determined only by their keys. A seeded fit is therefore
    reproducible regardless of input partitioning, cluster size or executor loss. By default, the
    number of ``partitions`` scales with the row count.
    """

    inputs = (FEATURES,)

    def __init__(
        self, rows: DataFrame, key: str, label: str, partitions: int | None = None
    ):
        self.key, self.label = key, label
        self.size = rows.count()
        # Use few partitions for small datasets, since task overhead adds up over many passes.
        self._least_partitions = max(
            2, math.isqrt(self.size // 1000), -(-self.size // 250_000)
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.partitions = max(
            self._least_partitions, partitions or min(cores, self.size // 4000)
        )
        self.rows = self._lay_out(
            rows.select(key, label, *self.inputs), self.partitions
        )

        width = F.coalesce(F.array_size(FEATURES), F.lit(-1))
        partition_stats = sorted(
            self.rows.groupBy(F.spark_partition_id().alias("number"))
            .agg(
                F.count("*").alias("size"),
                F.count_if(F.col(label) == 1).alias("positives"),
                F.count_if(F.col(label) == 0).alias("negatives"),
                F.array(F.min(width), F.max(width)).alias("widths"),
            )
            .collect()
        )
        widths = {width for stats in partition_stats for width in stats.widths}
        if len(widths) > 1:
            raise ValueError("All training rows must have the same number of features")
        if any(
            stats.positives + stats.negatives != stats.size for stats in partition_stats
        ):
            raise ValueError(f"Every {label} of a training row must be 0 or 1")
        self.width = max(widths, default=0)
        self.positives = sum(stats.positives for stats in partition_stats)
        offsets = accumulate((stats.size for stats in partition_stats), initial=0)
        self._starts = {
            stats.number: offset for stats, offset in zip(partition_stats, offsets)
        }

    @property
    def has_both_classes(self) -> bool:
        """Whether the set contains both positive and negative labels."""
        return 0 < self.positives < self.size

    @property
    def positive_rate(self) -> float | None:
        """The fraction of positive rows, or ``None`` if the set is empty."""
        return self.positives / self.size if self.size else None

    @cached_property
    def steady_rows(self) -> DataFrame:
        """The rows partitioned independently of cluster size, for fits that seed by partition."""
        if self.partitions == self._least_partitions:
            return self.rows
        return self._lay_out(self.rows, self._least_partitions)

    def position(self) -> Column:
        """Return a global row index column for ``rows``, consistent with ``Block.start``."""
        offsets = F.lit(
            np.array([self._starts.get(i, 0) for i in range(self.partitions)])
        )
        # monotonically_increasing_id stores the index within the partition in its lower 33 bits.
        local_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        return offsets[F.spark_partition_id()] + local_index

    def emit(self, map_fn: Callable[..., Iterable[dict]], schema: str) -> DataFrame:
        """Build a DataFrame from the column dicts that ``map_fn(*block)`` yields for each block."""
        offsets = self._starts

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows_seen = 0
            for partition_ids, labels, features in (batch.columns for batch in batches):
                start = offsets[partition_ids[0].as_py()] + rows_seen
                block = Block(start, to_matrix(features), labels.to_numpy() == 1)
                yield from map(pa.record_batch, map_fn(*block))
                rows_seen += len(labels)

        # Capture the partition ID here, since a task's ID differs once training sets are unioned.
        tagged_df = self.rows.select(
            F.spark_partition_id().alias("_part"), self.label, FEATURES
        )
        return tagged_df.mapInArrow(map_batches, schema)

    def prepared(self, prepare: Callable[[Block], tuple]) -> "CachedBlocks":
        """Map each block to a plain tuple with ``prepare``, uncached, for a single pass."""

        def serialize_block(*fields) -> Iterator[dict]:
            yield {"block": [pickle.dumps(prepare(Block(*fields)))]}

        return CachedBlocks(self.emit(serialize_block, "block binary"), self.partitions)

    def cached(
        self, prepare: Callable[[Block], tuple]
    ) -> AbstractContextManager["CachedBlocks"]:
        """Cache the ``prepared`` blocks on the executors for repeated passes."""
        return self.prepared(prepare).kept()

    def _lay_out(self, rows: DataFrame, partitions: int) -> DataFrame:
        """Range-partition and sort by key hash, so row order is independent of partition count."""
        key_hash = F.shiftrightunsigned(F.xxhash64(self.key), 32)
        df = rows.repartitionById(
            partitions, F.shiftright(key_hash * partitions, 32).cast("int")
        )
        return materialize(df.sortWithinPartitions(key_hash, self.key))


class CachedBlocks:
    """Prepared blocks of a training set. Each operation is one distributed pass over them.

    Callbacks receive any extra ``args`` first, followed by the fields of a block.
    """

    def __init__(self, packed: DataFrame, partitions: int):
        self._packed = packed
        self._partitions = partitions
        # A fit may run a thousand aggregations. Using an RDD avoids query planning for each one.
        self._prepared = packed.rdd.map(lambda row: pickle.loads(row.block))
        self._blocks = self._prepared

    @classmethod
    def together(
        cls, parts: Sequence["CachedBlocks"], partitions: int
    ) -> "CachedBlocks":
        """Union the blocks of several training sets and coalesce to at most ``partitions``."""
        partitions = min(partitions, sum(part._partitions for part in parts))
        return cls(
            union_all([part._packed for part in parts]).coalesce(partitions), partitions
        )

    @contextmanager
    def kept(self) -> Iterator["CachedBlocks"]:
        """Lazily persist the blocks within the context, as a DataFrame or RDD as passes require."""
        self._packed.persist()
        self._prepared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            self.release()

    def release(self) -> None:
        """Unpersist the cached blocks. Later passes recompute them."""
        for cached in (self._packed, self._prepared, self._blocks):
            cached.unpersist()

    def sum(
        self,
        measure: Callable,
        *args,
        add: Callable = operator.add,
        finish: Callable | None = None,
    ):
        """Apply ``measure`` to each block and reduce the results with ``add``.

        Results may be arrays or any values whose size stays bounded under ``add``. With ``finish``,
        partial sums are merged on an executor and only ``finish(total)`` is collected. This avoids
        sending a large value from every task to the driver.
        """

        def reduce_partition(partition_id: int, terms: Iterator) -> list[tuple]:
            return [(partition_id, reduce(add, terms, first)) for first in terms]

        terms = self._blocks.map(lambda block: measure(*args, *block))
        partial_sums = terms.mapPartitionsWithIndex(reduce_partition)
        if self._partitions > _GATHERED_SUMS:
            shuffled = partial_sums.repartitionAndSortWithinPartitions(_GATHERED_SUMS)
            partial_sums = shuffled.values().mapPartitionsWithIndex(reduce_partition)
        if finish and self._partitions > _FETCHED_SUMS:
            combined = partial_sums.repartitionAndSortWithinPartitions(1).values()
            return combined.mapPartitions(
                lambda sums: [finish(reduce(add, sums))]
            ).collect()[0]
        total = reduce(add, (subtotal for _, subtotal in partial_sums.collect()))
        return finish(total) if finish else total

    def sum_each(self, items: Sequence, measure: Callable, finish: Callable) -> list:
        """Sum ``measure(item, blocks)`` over partitions; return ``finish(item, total)`` per item.

        Each task processes one item at a time. The arrays are summed and finalized on the
        executors, so their combined size can far exceed the memory of a single machine.
        """
        # Broadcast pickles classes by reference, and they may not be importable on the executors.
        serialized = [cloudpickle.dumps(item) for item in items]
        broadcast = self._packed.sparkSession.sparkContext.broadcast(serialized)

        def to_batch(item_id: int, partition_id: int, value: object) -> pa.RecordBatch:
            record = {
                "item": item_id,
                "origin": partition_id,
                "block": pickle.dumps(value),
            }
            return pa.RecordBatch.from_pylist([record])

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if blocks := list(_deserialize_blocks(batches)):
                for item_id, item in enumerate(map(pickle.loads, broadcast.value)):
                    yield to_batch(
                        item_id, TaskContext.get().partitionId(), measure(item, blocks)
                    )

        def make_reducer(is_final: bool) -> Callable:
            def merge_sums(
                key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                item_id, partition_id = (part.as_py() for part in key)
                total = sum(_deserialize_blocks(batches), 0.0)
                if is_final:
                    total = finish(pickle.loads(broadcast.value[item_id]), total)
                yield to_batch(item_id, partition_id, total)

            return merge_sums

        sums = self._packed.mapInArrow(sum_partition, _ITEM_SUMS_SCHEMA)
        num_sums = self._partitions
        while num_sums > 1:
            num_sums = -(-num_sums // _MERGED_SUMS)
            merged = sums.withColumn("origin", F.floor(F.col("origin") / _MERGED_SUMS))
            sums = merged.groupBy("item", "origin").applyInArrow(
                make_reducer(num_sums == 1), _ITEM_SUMS_SCHEMA
            )
        try:
            return list(
                _deserialize_blocks(sums.toArrow().sort_by("item").to_batches())
            )
        finally:
            broadcast.destroy()

    def carry(self, update_fn: Callable, *args) -> None:
        """Replace each block's last field with the result of ``update_fn`` for subsequent sums.

        Only that field is checkpointed. After executor loss, the other fields are recomputed and
        zipped with it, which avoids replaying a long lineage of updates.
        """
        state = self._blocks.map(lambda block: update_fn(*args, *block))
        state.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        blocks = self._prepared.zip(state).map(lambda pair: (*pair[0][:-1], pair[1]))
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        state.unpersist()
        if self._blocks is not self._prepared:
            self._blocks.unpersist()
        self._blocks = blocks

    def emit(self, map_fn: Callable[..., Iterable[dict]], schema: str) -> DataFrame:
        """Build a DataFrame from the column dicts that ``map_fn(*block)`` yields for each block."""

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield from map(pa.record_batch, map_fn(*block))

        return self._packed.mapInArrow(map_batches, schema)


def task_count(training_sets: Sequence[TrainingSet]) -> int:
    """Return the task count for short passes: up to one per core, or more waves for large data."""
    num_rows = sum(train.size for train in training_sets)
    cores = training_sets[0].rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(num_rows / (cores * _MAX_ROWS_PER_TASK))
    return max(2, min(num_rows // _MIN_ROWS_PER_TASK, cores * waves))


def map_features(
    rows: DataFrame, map_fn: Callable[[np.ndarray], dict], ddl: str
) -> DataFrame:
    """Replace ``features`` with the columns returned by ``map_fn``, whose schema is ``ddl``."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != FEATURES
            }
            yield pa.record_batch(passthrough | map_fn(to_matrix(batch[FEATURES])))

    schema = StructType([*rows.drop(FEATURES).schema, *StructType.fromDDL(ddl)])
    return rows.mapInArrow(map_batches, schema)


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("Features must be finite and not null; impute them first")
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(blob.as_buffer()) for batch in batches for blob in batch["block"]
    )
