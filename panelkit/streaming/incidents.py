"""Live tables built from the incident feed, which contains revisions, duplicates and late rows.

Each batch is first reduced to its new and updated rows, and only those are appended and counted.
The cost of a batch is therefore proportional to its size, and duplicates cause no writes. The batch
ID is used as the version of each table, and changes are detected against the previous version, so
replaying a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import week_ending
from panelkit.operators.aggregates import group_count, group_sum
from panelkit.operators.filters import drop_missing
from panelkit.operators.joins import is_broadcastable, lookup_join
from panelkit.operators.ranking import top_n_rows
from panelkit.operators.reshape import stacked
from panelkit.plans.incidents.enrichment import BlockGroups
from panelkit.plans.incidents.feed import add_community, ingest
from panelkit.sources.versioned import VersionedTable
from panelkit.storage import current_revision, list_names, materialize, publish_parquet
from panelkit.streaming.feed import run_stream

# IDs increase over time and revisions affect recent reports, so a batch touches few ID ranges.
# The ranges wrap around, which bounds the number of directories even if the IDs are scattered.
IDS_PER_PARTITION = 5_000_000
_PARTITIONS = 1024

_ID = "incident_id"
_COUNT = "incident_count"


def maintain_current_incidents(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> DataFrame:
    """Maintain each incident's latest version. A late, older version never replaces a newer one."""
    version_log = _VersionLog(feed, f"{folder}/incidents", ids_per_partition)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version_log.append(batch_id, version_log.news(batch_id, batch))

    run_stream(feed.writeStream.foreachBatch(merge_batch), folder, every)
    return _drop_superseded_versions(version_log.table.read()).drop("revises")


def maintain_enriched_incidents(
    feed: DataFrame,
    areas: DataFrame,
    block_groups: BlockGroups,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Enrich every incoming report from the study years with its block group's demographics."""
    spark = feed.sparkSession
    table_path = f"{folder}/enriched"

    def enrich(incidents: DataFrame) -> DataFrame:
        return block_groups.enrich(ingest(incidents, areas))

    # A stream-static join would work, but only a batch can be sampled to split skewed locations.
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not current_revision(spark, f"{table_path}/{batch_id}"):
            publish_parquet(enrich(batch), f"{table_path}/{batch_id}")

    run_stream(feed.writeStream.foreachBatch(append_batch), folder, every)
    batch_dirs = (
        current_revision(spark, f"{table_path}/{name}")
        for name in list_names(spark, table_path)
    )
    if committed_dirs := list(filter(None, batch_dirs)):
        return spark.read.parquet(*committed_dirs)
    return enrich(spark.createDataFrame([], feed.schema))


def keep_weekly_counts(
    feed: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Count distinct incidents that have a description, by week (ending Monday) and offense type."""
    keys = ["week_ending", "primary_type"]
    valid_incidents = drop_missing(
        feed, ["incident_date", "primary_type", "description"]
    )
    events = valid_incidents.select(
        week_ending("incident_date").alias(keys[0]), keys[1], _ID
    )
    dedup_log = _IncidentLog(events, f"{folder}/sightings", IDS_PER_PARTITION)
    schema = f"week_ending date, primary_type string, {_COUNT} long"
    counts = VersionedTable(
        feed.sparkSession, f"{folder}/counts", schema, F.year(keys[0])
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        new_events = materialize(
            batch.join(dedup_log.before(batch_id, batch), batch.columns, "left_anti")
        )
        dedup_log.table.update(
            batch_id, new_events, lambda existing, new: existing.unionByName(new)
        )
        _add_counts(counts, batch_id, group_count(new_events, keys, name=_COUNT), keys)

    run_stream(events.writeStream.foreachBatch(update_counts), folder, every)
    return counts.read()


def maintain_area_yearly_counts(
    feed: DataFrame,
    areas: DataFrame,
    folder: str,
    every: str | None = None,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> DataFrame:
    """Maintain incident counts by neighbourhood and year, based on each incident's latest version.

    A new version increments the count of its own group and decrements that of the previous version.
    """
    year_to_count = F.when(F.col("description").isNotNull(), F.year("incident_date"))
    events = feed.select(
        _ID, "updated_on", "community_area", year_to_count.alias("incident_year")
    )
    version_log = _VersionLog(events, f"{folder}/placements", ids_per_partition)
    schema = f"community string, incident_year int, {_COUNT} long"
    counts = VersionedTable(
        feed.sparkSession, f"{folder}/counts", schema, F.col("incident_year")
    )
    tracked_columns = ["community_area", "incident_year"]
    keys = ["community", "incident_year"]
    delta_exprs = [
        {name: F.col(name) for name in tracked_columns} | {_COUNT: 1},
        {name: F.col("previous")[name] for name in tracked_columns} | {_COUNT: -1},
    ]

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        changes = materialize(version_log.news(batch_id, batch, tracked_columns))
        version_log.append(batch_id, changes)
        deltas = add_community(changes.select(stacked(delta_exprs)), areas)
        _add_counts(counts, batch_id, group_sum(deltas, keys, [_COUNT]), keys)

    run_stream(events.writeStream.foreachBatch(update_counts), folder, every)
    return counts.read().filter(F.col(_COUNT) > 0)


class _IncidentLog:
    """An append-only table of incident rows, partitioned by ID range."""

    def __init__(self, like: DataFrame, path: str, ids_per_partition: int):
        self._range = F.expr(f"pmod({_ID} div {ids_per_partition:d}, {_PARTITIONS})")
        spark = like.sparkSession
        self.table = VersionedTable(
            spark, path, like.schema, self._range, incremental=True
        )

    def before(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Return previously stored rows for the batch's incidents, reading only their ID ranges."""
        if not self.table.partitions():
            return self.table.read()
        ids = batch.select(_ID)
        partitions, min_id, max_id, can_broadcast = ids.agg(
            F.collect_set(self._range), F.min(_ID), F.max(_ID), is_broadcastable(ids)
        ).first()
        existing = self.table.read(partitions, as_of=batch_id - 1).filter(
            F.col(_ID).between(min_id, max_id)
        )
        return lookup_join(existing, ids, [_ID], "left_semi", small=can_broadcast)


class _VersionLog(_IncidentLog):
    """Versions that were the latest on arrival; ``revises`` flags all but an incident's first."""

    def __init__(self, like: DataFrame, path: str, ids_per_partition: int):
        super().__init__(
            like.withColumn("revises", F.lit(False)), path, ids_per_partition
        )

    def news(
        self, batch_id: int, batch: DataFrame, tracked_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the batch's new and updated rows, with prior values in a ``previous`` struct."""
        incoming = materialize(_get_latest_versions(batch))
        existing = _get_latest_versions(self.before(batch_id, incoming))
        previous = existing.select(
            _ID, F.struct("updated_on", *tracked_columns).alias("previous")
        )
        is_newer = F.col("previous").isNull() | (
            F.col("updated_on") > F.col("previous.updated_on")
        )
        return incoming.join(previous, _ID, "left").filter(is_newer)

    def append(self, batch_id: int, changes: DataFrame) -> None:
        rows = changes.withColumn("revises", F.col("previous").isNotNull()).drop(
            "previous"
        )
        self.table.update(
            batch_id,
            rows,
            lambda existing, new: _drop_superseded_versions(existing.unionByName(new)),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return top_n_rows(versions, [F.desc("updated_on")], 1, [_ID]).drop("top_rank")


def _drop_superseded_versions(versions: DataFrame) -> DataFrame:
    """Drop versions that have a newer revision. Only the small set of revisions is shuffled."""
    revisions = (
        versions.filter("revises")
        .groupBy(_ID)
        .agg(F.max("updated_on").alias("_revised_on"))
    )
    is_superseded = F.col("updated_on") < F.col("_revised_on")
    return lookup_join(versions, revisions, [_ID], "left_anti", condition=is_superseded)


def _add_counts(
    counts: VersionedTable, batch_id: int, deltas: DataFrame, keys: list[str]
) -> None:
    counts.update(
        batch_id,
        deltas,
        lambda existing, new: group_sum(existing.unionByName(new), keys, [_COUNT]),
    )
