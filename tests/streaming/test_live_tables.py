from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from panelkit.plans.incidents import sql
from panelkit.plans.incidents.enrichment import BlockGroups
from panelkit.plans.projects.labels import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from panelkit.plans.projects.scorer import ProjectScorer
from panelkit.plans.projects.scoring import logistic_scores
from panelkit.sources.catalog import load
from panelkit.sources.versioned import VersionedTable
from panelkit.streaming import incidents
from panelkit.streaming.feed import read_feed
from panelkit.streaming.projects import maintain_project_scores
from tests.support import assert_matches_sql, assert_rows_equal, create_source_df


def make_incident_version(
    incident_id, updated_day, area, year=2018, description="SIMPLE"
):
    return {
        "incident_id": incident_id,
        "updated_on": datetime(2019, 1, updated_day),
        "incident_date": datetime(year, 7, 2, 15),
        "primary_type": "THEFT",
        "description": description,
        "community_area": area,
    }


MOVED = make_incident_version(1, 5, "2", year=2017)
BLANKED = make_incident_version(12, 2, "1", description=None)
UNCHANGED = make_incident_version(-3, 1, "97")
LATEST = make_incident_version(24, 9, "2")
INPUT_BATCHES = [
    [
        make_incident_version(1, 1, "1"),
        make_incident_version(12, 1, "1"),
        UNCHANGED,
        UNCHANGED,
        LATEST,
    ],
    [MOVED, make_incident_version(1, 3, "97"), BLANKED],
    [make_incident_version(24, 1, "1", year=2001), UNCHANGED],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a file to the feed and return a stream that reads one file per micro-batch."""

    def append_batch(data, table="incidents"):
        data = create_source_df(spark, table, data) if isinstance(data, list) else data
        data.coalesce(1).write.parquet(f"{tmp_path}/feed", mode="append")
        return read_feed(spark, table, f"{tmp_path}/feed", files_per_batch=1)

    return append_batch


@pytest.fixture
def survive(deliver, tmp_path, monkeypatch):
    """Run a job on INPUT_BATCHES, injecting a failure after each table update in the second batch."""

    def run_with_failures(job, tables=1):
        original_update = VersionedTable.update
        output_dir = f"{tmp_path}/live"
        job(deliver(INPUT_BATCHES[0]), output_dir)
        stream_df = deliver(INPUT_BATCHES[1])
        for failure_index in range(tables):
            countdown = iter(range(failure_index, -1, -1))

            def failing_update(*args, countdown=countdown):
                original_update(*args)
                if next(countdown) == 0:
                    raise OSError("crashed before the batch was committed")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "update", failing_update)
                job(stream_df, output_dir)
        return job(deliver(INPUT_BATCHES[2]), output_dir)

    return run_with_failures


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, survive):
    current_df = survive(
        lambda *args: incidents.maintain_current_incidents(*args, ids_per_partition=10)
    )
    assert_rows_equal(
        current_df,
        create_source_df(spark, "incidents", [MOVED, BLANKED, UNCHANGED, LATEST]),
    )


def test_weekly_counts_ignore_duplicates_and_include_late_rows(survive):
    expected_counts = {date(2018, 7, 2): 4, date(2017, 7, 3): 1, date(2001, 7, 2): 1}
    counts_df = survive(incidents.keep_weekly_counts, tables=2)
    assert_rows_equal(
        counts_df, [(week, "THEFT", n) for week, n in expected_counts.items()]
    )


def test_batch_writes_only_new_or_changed_rows(spark, deliver, tmp_path):
    def count_written_rows(batch_id):
        files = tmp_path.glob(f"live/incidents/{batch_id}/*/*/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    history = [
        make_incident_version(incident_id, 1, "1") for incident_id in range(30_000)
    ]
    revisions = [make_incident_version(7, day, "2") for day in range(2, 7)]
    for rows in (history, history[:1], *([revision] for revision in revisions)):
        stream_df = deliver(rows)
    current_df = incidents.maintain_current_incidents(stream_df, f"{tmp_path}/live")
    assert [count_written_rows(batch_id) for batch_id in range(7)] == [
        30_000,
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    assert len(current_df.inputFiles()) == 2 and current_df.count() == 30_000
    assert_rows_equal(
        current_df.filter("incident_id = 7"),
        create_source_df(spark, "incidents", revisions[-1:]),
    )


def test_revision_retracts_previous_version_from_counts(spark, survive):
    area_rows = [
        {"area_numbe": "1", "community": "ONE"},
        {"area_numbe": "2", "community": "TWO"},
    ]
    areas_df = create_source_df(spark, "community_areas", area_rows)

    def run_job(stream_df, output_dir):
        return incidents.maintain_area_yearly_counts(
            stream_df, areas_df, output_dir, ids_per_partition=10
        )

    assert_rows_equal(
        survive(run_job, tables=2),
        [("TWO", 2017, 1), ("TWO", 2018, 1), ("97", 2018, 1)],
    )


def test_streaming_enrichment_matches_batch_enrichment(
    spark, tiny_data_dir, deliver, tmp_path
):
    incidents_df, areas_df = (
        load(spark, tiny_data_dir, name) for name in ("incidents", "community_areas")
    )
    block_groups = BlockGroups.load(spark, tiny_data_dir)
    for batch in (
        [],
        incidents_df.filter("incident_id % 3 = 0"),
        incidents_df.filter("incident_id % 3 > 0"),
    ):
        enriched_df = incidents.maintain_enriched_incidents(
            deliver(batch), areas_df, block_groups, f"{tmp_path}/live"
        )
    assert_matches_sql(enriched_df, sql.ENRICHED_INCIDENTS, tiny_data_dir)


def test_saved_scorer_scores_each_new_project_once(spark, data_dir, deliver, tmp_path):
    projects_df = load(spark, data_dir, "funding_projects")
    scorer_path = f"{tmp_path}/scorer"
    scorer = ProjectScorer.fit(projects_df)
    scorer.save(spark, scorer_path)
    assert ProjectScorer.load(spark, scorer_path) == scorer

    unlabeled_df = projects_df.withColumn(
        "datefullyfunded", F.lit(None).cast("timestamp_ntz")
    )
    for predicate in ("projectid < '8'", "projectid >= '8'"):
        stream_df = deliver(unlabeled_df.filter(predicate), "funding_projects")
        scores_df = maintain_project_scores(
            stream_df, scorer_path, "2013-07-01", f"{tmp_path}/live"
        )
    new_projects_df = projects_df.filter("date_posted >= TIMESTAMP_NTZ '2013-07-01'")
    assert_rows_equal(
        scores_df.dropna().select("projectid"), new_projects_df.select("projectid")
    )

    complete_df = projects_df.dropna(subset=[*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS])
    batch_scores_df = (
        logistic_scores(spark, data_dir)
        .join(complete_df, "projectid", "left_semi")
        .drop("target")
    )
    assert_rows_equal(
        scores_df.join(batch_scores_df, "projectid", "left_semi").drop("date_posted"),
        batch_scores_df,
    )
