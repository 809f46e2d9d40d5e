"""Registry of streaming jobs, each wired to its feed and the static tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelkit.models.forest import RandomForest
from panelkit.plans.incidents.enrichment import BlockGroups
from panelkit.plans.projects.features import GAPPED_FOLDS
from panelkit.plans.projects.scorer import ProjectScorer
from panelkit.sources.catalog import load
from panelkit.storage import current_revision
from panelkit.streaming import incidents
from panelkit.streaming.projects import maintain_project_scores


def current_incidents(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain the latest version of every incident."""
    return incidents.maintain_current_incidents(feed, folder, every)


def enriched_incidents(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Enrich every incoming report with its block group's demographics."""
    areas = load(feed.sparkSession, data_dir, "community_areas")
    block_groups = BlockGroups.load(feed.sparkSession, data_dir)
    return incidents.maintain_enriched_incidents(
        feed, areas, block_groups, folder, every
    )


def weekly_counts(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Count distinct incidents by week and offense type."""
    return incidents.keep_weekly_counts(feed, folder, every)


def area_yearly_counts(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Count incidents by neighbourhood and year, adjusting for revisions."""
    areas = load(feed.sparkSession, data_dir, "community_areas")
    return incidents.maintain_area_yearly_counts(feed, areas, folder, every)


def project_scores(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Predict the probability of slow funding for projects posted since the last fold's test start.

    The first run fits the model on the projects in ``data_dir``, and later runs reuse that model.
    """
    return _maintain_scores(feed, data_dir, folder, every)


def forest_scores(
    feed: DataFrame, data_dir: str, folder: str, every: str | None = None
) -> DataFrame:
    """Score projects like ``project_scores``, using a random forest."""
    return _maintain_scores(feed, data_dir, folder, every, trees=RandomForest())


def _maintain_scores(
    feed: DataFrame, data_dir: str, folder: str, every: str | None, **fit_kwargs: object
) -> DataFrame:
    spark = feed.sparkSession
    fold = GAPPED_FOLDS[-1]
    scorer_dir = f"{folder}/scorer"
    if not current_revision(spark, scorer_dir):
        projects = load(spark, data_dir, "funding_projects")
        ProjectScorer.fit(projects, fold, **fit_kwargs).save(spark, scorer_dir)
    return maintain_project_scores(feed, scorer_dir, fold.test_start, folder, every)


# Maps each job name to its function and the source table that defines its feed's schema.
STREAMS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "current_incidents": (current_incidents, "incidents"),
    "enriched_incidents": (enriched_incidents, "incidents"),
    "weekly_counts": (weekly_counts, "incidents"),
    "area_yearly_counts": (area_yearly_counts, "incidents"),
    "project_scores": (project_scores, "funding_projects"),
    "forest_scores": (forest_scores, "funding_projects"),
}
