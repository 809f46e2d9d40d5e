"""Tables on storage shared by all executors, so that losing an executor loses no data.

Nothing is ever overwritten or deleted. A table is a directory of numbered revisions, and readers
see the latest committed one. Rewriting a table is therefore atomic for readers, and a failed write
leaves it unchanged. If ``spark.panelkit.database`` is set, a view in that database tracks each
output table, so that plain SQL can query its current rows by a stable name.
"""

import hashlib
import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NullType, StructType

from panelkit import __version__
from panelkit.functions.names import as_column, quoted

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
DATABASE_KEY = "spark.panelkit.database"

_REVISION_PATTERN = re.compile(r"rev-(\d{6})-[0-9a-f]{8}(-[0-9a-f]+)?")
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/panelkit/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def reset_size_estimate(rows: DataFrame) -> DataFrame:
    """Return ``rows`` without Spark's size estimate, for loops that join and checkpoint.

    A join multiplies size estimates and a checkpoint preserves them. In a loop, the number of digits
    would double on each iteration, until the multiplication dominates query planning.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def publish(
    spark: SparkSession,
    writer: DataFrameWriter,
    table_path: str,
    input_digest: str = "",
) -> str:
    """Save a configured writer as the next revision of a table, and return the revision directory.

    The directory name ends in ``input_digest``, a ``digest`` of the revision's inputs.
    """
    revision_no = (
        max((int(match[1]) for match in _list_revisions(spark, table_path)), default=0)
        + 1
    )
    folder = f"{table_path}/rev-{revision_no:06d}-{uuid.uuid4().hex[:8]}-{input_digest}".removesuffix(
        "-"
    )
    writer.option(_SUCCESS_MARKER_KEY, True).save(folder)
    return folder


def publish_parquet(rows: DataFrame, table_path: str, input_digest: str = "") -> str:
    """``publish`` rows as Parquet."""
    return publish(
        rows.sparkSession, rows.write.format("parquet"), table_path, input_digest
    )


def reveal(spark: SparkSession, draft: str, path: str) -> None:
    """Commit a staging directory atomically by renaming it to ``path``, which must not exist."""
    (file_system, source), (_, target) = _get_fs_and_path(
        spark, draft
    ), _get_fs_and_path(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"{draft} could not become {path}")


def register_revision_view(
    spark: SparkSession,
    name: str,
    revision_dir: str,
    schema: StructType | None = None,
    source: str = "parquet",
    **options: object,
) -> None:
    """Register ``name`` as a view over one revision's files, if the session sets ``DATABASE_KEY``.

    Each revision gets its own external table, and the view is replaced atomically. As a result,
    readers see either the old rows or the new ones, columns may change, and no table is ever dropped.
    """
    if not (database := spark.conf.get(DATABASE_KEY, None)):
        return
    revision_id = re.search(r"rev-(\d+)-(\w+)[^/]*$", revision_dir).expand(r"\1_\2")
    view = ".".join(map(quoted, [*database.split("."), re.sub(r"\W", "_", name)]))
    table = f"{view[:-1]}__{revision_id}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}")
    if not spark.catalog.tableExists(table):
        table_options = {option: str(value) for option, value in options.items()}
        spark.catalog.createTable(
            table, qualify_path(spark, revision_dir), source, schema, **table_options
        )
    columns = ", ".join(map(quoted, schema.names)) if schema else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}")


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read only the current revision of a published Parquet table."""
    return spark.read.parquet(require_revision(spark, table_path))


def require_revision(spark: SparkSession, table_path: str) -> str:
    """Return the ``current_revision`` of a table, or raise ``FileNotFoundError`` if it has none."""
    if folder := current_revision(spark, table_path):
        return folder
    raise FileNotFoundError(f"There is no finished table {table_path}")


def current_revision(spark: SparkSession, table_path: str) -> str | None:
    """Return the directory of the table's latest committed revision, if any."""
    folders = (
        f"{table_path}/{match[0]}"
        for match in reversed(_list_revisions(spark, table_path))
    )
    return next(
        (folder for folder in folders if exists(spark, f"{folder}/_SUCCESS")), None
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the file system it refers to."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``; empty if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the file system and working directory that Spark would use."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codecs.getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(max_bytes))


def digest(*values: object) -> str:
    """Return a short hash of the ``repr`` of the arguments."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:15]


def fingerprint(rows: DataFrame) -> str:
    """Hash the library version and a table's contents, ignoring row order and file layout."""
    # xxhash64 skips nulls, so add a null flag for each column and serialize nested values to JSON.
    hash_inputs = []
    for field in rows.schema:
        column = as_column(field.name)
        is_scalar = isinstance(field.dataType, AtomicType | NullType)
        hash_inputs += column.isNull(), (
            column if is_scalar else F.to_json(column, _TIMESTAMP_OPTIONS)
        )
    checksum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    return digest(__version__, rows.dtypes, *rows.agg(F.count("*"), checksum).first())


def _list_revisions(spark: SparkSession, table_path: str) -> list[re.Match]:
    return list(
        filter(None, map(_REVISION_PATTERN.fullmatch, list_names(spark, table_path)))
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
