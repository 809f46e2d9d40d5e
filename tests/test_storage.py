from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panelkit import storage
from panelkit.session import run_concurrently


def test_scratch_paths_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert storage.new_scratch_path(spark, "scratch").startswith(checkpoint_dir)
    assert storage.new_scratch_path(spark, "scratch") != storage.new_scratch_path(
        spark, "scratch"
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_materialized_df_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/table")
    df = storage.materialize(spark.read.parquet(f"{tmp_path}/table"))
    spark.range(1).write.parquet(f"{tmp_path}/table", mode="overwrite")
    assert df.agg(F.sum("id")).first()[0] == 10


def test_checkpoint_dir_is_required_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
