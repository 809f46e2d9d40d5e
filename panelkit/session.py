"""SparkSession setup, broadcast and skew thresholds, and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_KEY = "spark.panelkit.broadcastBytes"
TASK_ROWS_KEY = "spark.panelkit.taskRows"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which the wide county tables would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Training runs hundreds of short jobs. These settings reduce planning and startup overhead.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No group takes this long in a Python UDF, so an idle worker has hung; its task is retried.
    "spark.python.worker.idleTimeoutSeconds": "900",
    "spark.python.worker.killOnIdleTimeout": "true",
}

T = TypeVar("T")


def build_session(
    name: str = "panelkit",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Any other also works."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Each thread inherits the caller's job group and tags, so cancellation propagates to its jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
