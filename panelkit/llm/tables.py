"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.columns import require_columns
from panelkit.storage import get_size_bytes

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 * 2**20


def load(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given columns of ``TABLE.parquet``, defaulting to those listed in ``COLUMNS``.

    A table small enough that its scan would leave half the cores idle is repartitioned across all cores.
    """
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    columns = columns or COLUMNS[table]
    require_columns(df, columns, path)
    df = df.select(*columns)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        2 * get_size_bytes(spark, path) <= cores * _SPLIT_BYTES
        and 2 * len(df.inputFiles()) <= cores
    )
    return df.repartition(cores) if is_small else df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
