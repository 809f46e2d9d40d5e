"""Scoring funding requests as they are posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import TimestampLike, timestamp_literal
from panelkit.plans.projects.scorer import ProjectScorer
from panelkit.streaming.feed import run_stream


def maintain_project_scores(
    feed: DataFrame,
    scorer_dir: str,
    posted_from: TimestampLike,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Score each project posted at or after ``posted_from`` with a saved ``ProjectScorer``.

    Scoring is stateless and needs no shuffle, and Spark's file sink appends each batch exactly once.
    """
    spark = feed.sparkSession
    table_path = f"{folder}/scores"
    new_projects = feed.filter(F.col("date_posted") >= timestamp_literal(posted_from))
    scores = ProjectScorer.load(spark, scorer_dir).score(new_projects)
    run_stream(
        scores.writeStream.format("parquet").option("path", table_path), folder, every
    )
    return spark.read.schema(scores.schema).parquet(table_path)
