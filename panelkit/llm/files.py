"""Read and write custom-format files on shared storage from Spark tasks.

Each task writes to a unique temporary file and renames it on completion, so failed or retried tasks
never expose a partial file. Spark then commits a Parquet index of the files. Readers rely on that
index, and a folder without one is incomplete.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from panelkit.storage import list_names, publish_parquet, qualify_path, read_table


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified path that is valid in every task. The folder must be empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` if the block exits successfully."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the files, commit their index, and return the persisted index."""
    return entries.sparkSession.read.parquet(
        publish_parquet(entries, f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a fully written folder."""
    return read_table(spark, f"{folder}/index")


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(location).scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    # Hadoop paths are not URL-encoded and use the Hadoop-specific s3a:// scheme for S3.
    return fs.FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )
