"""Run a study as a resumable pipeline in which each stage writes a table."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.reshape import union_all
from panelkit.session import run_concurrently
from panelkit.storage import (
    current_revision,
    digest,
    fingerprint,
    register_revision_view,
    publish_parquet,
    read_table,
)

logger = logging.getLogger(__name__)


class Study:
    """A directory of Parquet tables, each tagged with a digest of its inputs and settings.

    Completed tables with a matching digest are reused and all others are rebuilt, so a restart
    computes only the missing tables and a run on changed input never reads stale results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Iterable[DataFrame],
        settings: object = (),
    ):
        self.spark, self.folder = spark, folder
        fingerprints = run_concurrently(
            spark, (partial(fingerprint, source) for source in sources)
        )
        self.stamp = digest(fingerprints, settings)
        self._stages: list[str] = []

    def table(self, stage: str) -> DataFrame:
        """Read the output table of a completed stage."""
        return read_table(self.spark, f"{self.folder}/{stage}")

    def run(self, stages: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Run independent stages concurrently."""
        run_concurrently(
            self.spark, (partial(self.write, *stage) for stage in stages.items())
        )
        self._stages += stages

    def write(self, name: str, build: Callable[[], DataFrame]) -> None:
        """Build and write a table unless it is up to date, then register it as a view."""
        table_path = f"{self.folder}/{name}"
        if (revision := current_revision(self.spark, table_path) or "").endswith(
            self.stamp
        ):
            logger.info("Keeping the finished table %s", table_path)
        else:
            revision = publish_parquet(build(), table_path, self.stamp)
            logger.info("Wrote %s", revision)
        register_revision_view(self.spark, name, revision)

    def summary(self, **totals: str) -> DataFrame:
        """Return one row per ``stage`` with its ``row_count`` and the sums of the given columns.

        A sum is 0 if the table is empty, and null if the table does not have the column.
        """

        def sum_column(df: DataFrame, column: str) -> Column:
            return (
                F.coalesce(F.sum(column), F.lit(0))
                if column in df.columns
                else F.lit(None)
            )

        def summarize_stage(stage: str) -> DataFrame:
            df = self.table(stage)
            sums = (
                sum_column(df, column).cast("long").alias(name)
                for name, column in totals.items()
            )
            return df.agg(
                F.lit(stage).alias("stage"), F.count("*").alias("row_count"), *sums
            )

        return union_all(map(summarize_stage, self._stages))
