"""Shared test helpers for dataset paths, DuckDB queries and DataFrame assertions."""

import math
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from panelkit.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from panelkit.sources.catalog import SCHEMAS
from panelkit.sources.outputs import Outputs

# Low thresholds force small test inputs through the code paths used for large tables.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_KEY: "-1",
    TASK_ROWS_KEY: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "STRUCT(x DOUBLE, y DOUBLE)": "struct<x:double,y:double>",
    "STRUCT(coordinates DOUBLE[])": "struct<coordinates:array<double>>",
}


def get_dataset_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the status and metrics of each stage it executes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        store.lastStageAttempt, sorted({sid for job in jobs for sid in job.stageIds})
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total bytes of task results sent to the driver."""
    return sum(stage.resultSize() for stage in collect_stage_metrics(spark, action))


def create_source_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    schema = SCHEMAS[table_name]
    assert all(set(record) <= set(schema.names) for record in records)
    return spark.createDataFrame(
        [tuple(map(r.get, schema.names)) for r in records], schema
    )


def read_report(spark: SparkSession, output_dir: os.PathLike, name: str) -> DataFrame:
    """Read a CSV report written by a job."""
    return spark.read.csv(
        Outputs(spark, str(output_dir)).path(name), header=True, inferSchema=True
    )


def run_duckdb_query(
    query: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(query)
        types = [_to_spark_type(str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_records(query: str, data_dir: str) -> list[dict]:
    """Run a query in DuckDB and return its rows as dictionaries."""
    columns, rows = run_duckdb_query(query, data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected_dtypes, expected_rows = run_duckdb_query(query, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, expected_rows)


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | list, tolerance=1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    concordance = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((concordance.mean() + 1) / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _sorted_rows(table: DataFrame | list) -> list[tuple]:
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, Row | list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first so floating-point error cannot reorder rows."""
    numbers = [value for value in row if isinstance(value, int | float)]
    exact_values = [
        repr(value) for value in row if not isinstance(value, int | float | tuple)
    ]
    return exact_values, [float(f"{number:.10g}") for number in numbers], repr(row)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right
