"""A Parquet table that is updated partition by partition, without ever rewriting a file in use.

Each update writes one run (a set of data files) per changed partition, under a directory named
after its version. A run replaces the partition's runs from a given earlier version onward, or all
of them by default. A partially written update is therefore invisible, and a repeated one is skipped.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.storage import (
    current_revision,
    list_names,
    materialize,
    publish,
    get_size_bytes,
)

MAX_PARTITIONS = 10_000

_PARTITION_COLUMN = "part"
_SINCE = "_since_"
_RUNS_PER_MERGE = 4


class VersionedTable:
    """A single-writer table, partitioned by a non-null integer expression.

    An ``incremental`` table appends the changes of an update as new runs. It compacts runs only once
    several of similar size have accumulated, so a row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column,
        incremental: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition.cast("int")
        self._incremental = incremental
        self._finished: dict[int, list[tuple[int, int, str]]] = {}

    def next_version(self) -> int:
        """Return the version number that follows the latest committed update."""
        return max(self._versions(), default=-1) + 1

    def partitions(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted(self._runs())

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the partitions ``df`` touches; raise if there are more than ``MAX_PARTITIONS``."""
        partition_rows = df.select(self._partition).distinct().take(MAX_PARTITIONS + 1)
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(f"The rows fall in more than {MAX_PARTITIONS} partitions")
        return [row[0] for row in partition_rows]

    def changed_by(self, version: int) -> list[int]:
        """Return the partitions written by a committed update."""
        return [part for part, _, _ in self._versions().get(version, [])]

    def read(
        self, partitions: Collection[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the table or selected partitions, at the latest version or at version ``as_of``."""
        runs = self._runs(as_of)
        return self._read(
            [runs[part] for part in (runs if partitions is None else partitions)]
        )

    def update(
        self,
        version: int,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Write ``combine(existing, changes)``, where ``existing`` holds the replaced runs' rows.

        ``combine`` must leave at least one row in each partition. This is a no-op if ``version``
        has already been applied.
        """
        if version in self._versions():
            return
        replaceable = {part: self._due(runs) for part, runs in self._runs().items()}
        replaced = {}
        if any(replaceable.values()):
            changes = materialize(changes)
            replaced = {
                part: replaceable[part]
                for part in self.partitions_of(changes)
                if replaceable.get(part)
            }
        if replaced:
            changes = combine(self._read(replaced.values()), changes)
        run_name = self._partition.cast("string")
        if self._incremental:
            min_versions = chain(
                *((part, min(runs)) for part, runs in replaced.items())
            )
            since = (
                F.create_map(*map(F.lit, min_versions))[self._partition]
                if replaced
                else F.lit(None)
            )
            run_name = F.concat(
                run_name, F.lit(_SINCE), F.coalesce(since, F.lit(version))
            )
        # Rebalance to write few files for small partitions and split large ones across many tasks.
        rebalanced = changes.withColumn(_PARTITION_COLUMN, run_name).hint(
            "rebalance", _PARTITION_COLUMN
        )
        writer = rebalanced.write.format("parquet").partitionBy(_PARTITION_COLUMN)
        publish(self.spark, writer, f"{self.path}/{version}")

    def upsert(self, version: int, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new keys and fully replace rows with existing keys."""

        def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return incoming.unionByName(
                existing.join(incoming, list(keys), "left_anti")
            )

        self.update(version, changes, merge)

    def superseded_folders(self) -> list[str]:
        """List directories needed by neither the table nor a replay of its last update, for cleanup."""
        snapshots = self._runs(), self._runs(self.next_version() - 2)
        needed = {
            folder
            for snapshot in snapshots
            for runs in snapshot.values()
            for folder in runs.values()
        }
        return sorted(
            {run[-1] for runs in self._versions().values() for run in runs} - needed
        )

    def _read(self, runs: Collection[dict[int, str]]) -> DataFrame:
        folders = [
            folder for partition_runs in runs for folder in partition_runs.values()
        ]
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _due(self, runs: dict[int, str]) -> dict[int, str]:
        """Select the runs of a partition that its next update will replace."""
        if not self._incremental:
            return runs
        candidates, total_bytes = {}, 0
        for version in (
            sorted(runs, reverse=True) if len(runs) >= _RUNS_PER_MERGE else ()
        ):
            size = get_size_bytes(self.spark, runs[version])
            if candidates and size > 2 * total_bytes:
                break
            candidates[version], total_bytes = runs[version], total_bytes + size
        return candidates if len(candidates) >= _RUNS_PER_MERGE else {}

    def _versions(self) -> dict[int, list[tuple[int, int, str]]]:
        """Map each committed version to its runs, as (partition, first replaced version, path)."""
        names = filter(str.isdigit, list_names(self.spark, self.path))
        for version in set(map(int, names)) - set(self._finished):
            if folder := current_revision(self.spark, f"{self.path}/{version}"):
                runs = []
                for name in list_names(self.spark, folder):
                    if name.startswith(f"{_PARTITION_COLUMN}="):
                        part, _, since = name.removeprefix(
                            f"{_PARTITION_COLUMN}="
                        ).partition(_SINCE)
                        runs.append((int(part), int(since or 0), f"{folder}/{name}"))
                self._finished[version] = runs
        return self._finished

    def _runs(self, as_of: int | None = None) -> dict[int, dict[int, str]]:
        """Map each partition to the directories of its active runs, keyed by version."""
        runs = defaultdict(dict)
        for version, version_runs in sorted(self._versions().items()):
            for part, since, folder in (
                version_runs if as_of is None or version <= as_of else ()
            ):
                runs[part] = {
                    v: run_dir for v, run_dir in runs[part].items() if v < since
                }
                runs[part][version] = folder
        return runs
