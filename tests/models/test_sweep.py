import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelkit.models import sweep as sweeps
from panelkit.models.sweep import select_best_runs, summarise_families
from tests.support import assert_rows_equal


@pytest.mark.parametrize("error", [ValueError, OSError])
def test_distinguishes_deterministic_from_transient_task_errors(spark, error):
    def fail(batches):
        raise error("in a task")

    with pytest.raises(PythonException) as exc_info:
        spark.range(1).mapInArrow(fail, "id long").write.format("noop").mode(
            "append"
        ).save()
    assert sweeps._is_deterministic_fit_error(exc_info.value) == (error is ValueError)


def test_best_runs_and_summaries_skip_failed_runs(spark):
    results_df = spark.createDataFrame(
        [
            (1, "LR", "a", 5, None, None),
            (2, "LR", "b", 5, 0.5, 0.7),
            (1, "LR", "c", 5, 0.5, 0.6),
            (1, "LR", "d", 5, 0.2, 0.9),
        ],
        "fold int, model_type string, parameters string, k_percent int, "
        "precision double, auc_roc double",
    )
    assert_rows_equal(
        select_best_runs(results_df, 5, 3).select("top_rank", "parameters"),
        [(1, "b"), (2, "c"), (3, "d")],
    )
    summary_df = summarise_families(results_df, "k_percent", ["precision"], F.median)
    assert_rows_equal(summary_df, [(1, 5, "LR", 3, 0.35), (2, 5, "LR", 1, 0.5)])
