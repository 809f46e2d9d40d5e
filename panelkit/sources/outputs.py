"""Storage for a job's output tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.session import run_concurrently
from panelkit.sources.delimited import READ_OPTIONS, csv_writer, read_csv
from panelkit.storage import (
    materialize,
    new_scratch_path,
    register_revision_view,
    publish,
    require_revision,
)

logger = logging.getLogger(__name__)


class Outputs:
    """A directory of named CSV tables. Each write creates a new revision of the table.

    If ``spark.panelkit.database`` is set, each table also gets a view of the same name there.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Use ``folder``, or default to a new path under the cluster's shared directory."""
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the directory of the current revision of the table ``name``."""
        return require_revision(self.spark, f"{self.folder}/{name}")

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read only the current revision of the table ``name``.

        Without a schema, all columns are strings, so codes keep their leading zeros.
        """
        return read_csv(self.spark, self.path(name), schema)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a table, partitioned by the ``partition_by`` columns."""
        # Unquoted, a null in a single-column file would be a blank line, which readers skip.
        is_single_column = len(df.columns) - len(partition_by) == 1
        writer = (
            csv_writer(df)
            .option("quoteAll", is_single_column)
            .partitionBy(*partition_by)
        )
        revision_path = publish(self.spark, writer, f"{self.folder}/{name}")
        register_revision_view(
            self.spark, name, revision_path, df.schema, "csv", **READ_OPTIONS
        )
        logger.info("Wrote %s", revision_path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.write, *table) for table in tables.items())
        )

    def deliver(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize, write and return ``df``, so that it is computed only once."""
        df = materialize(df)
        self.write(name, df, partition_by)
        return df
