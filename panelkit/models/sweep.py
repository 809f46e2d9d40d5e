"""Resumable grid search over classifiers and folds, with batch evaluation of all runs.

A run is one hyperparameter setting on one fold. Settings that can share a fit are fitted as a
group, on all folds at once for a ``MultiFoldClassifier``. Each fit writes a separate table of test
scores per fold. A restart skips completed tables.

A setting that is invalid for the data is recorded as a failed fit, and the sweep continues. Any
other error, such as a storage failure, a lost cluster or a cancelled job, aborts the sweep so that
the fit is retried on restart.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import pyarrow as pa
from pyspark.errors import IllegalArgumentException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.models.classifier import SCORES, MultiFoldClassifier, Classifier, score
from panelkit.models.training import FEATURES, TrainingSet
from panelkit.operators import metrics
from panelkit.operators.columns import alias_columns
from panelkit.operators.ranking import sort_order, top_n_rows
from panelkit.operators.splits import TEST, TRAIN
from panelkit.session import run_concurrently
from panelkit.storage import current_revision, digest, materialize, publish_parquet

RUN_KEY = ("fold", "model_type", "parameters")
TOP_K_METRICS = ("auc_roc", "precision", "recall", "f1_score")
THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1_score", "balanced_accuracy")

_FIT_ERRORS_IN_TASKS = ("ValueError", "FloatingPointError", "numpy.linalg.LinAlgError")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Setting:
    """A grid point: the model family, its hyperparameters as text, and the classifier."""

    model_type: str
    parameters: str
    classifier: Classifier


def expand_grid(
    classifiers: Mapping[str, Classifier],
    grid: Mapping[str, Mapping[str, Sequence]],
    families: Sequence[str] | None = None,
) -> list[Setting]:
    """Apply every hyperparameter combination in ``grid`` to its family's base classifier."""
    settings = {}
    for family in grid if families is None else families:
        for values in product(*grid[family].values()):
            params = dict(zip(grid[family], values))
            params_text = ",".join(f"{name}={value}" for name, value in params.items())
            classifier = classifiers[family].with_settings(**params)
            settings[family, params_text] = Setting(family, params_text, classifier)
    return list(settings.values())


def fold_sets(
    matrix: DataFrame, fold: int, key: str, label: str
) -> tuple[TrainingSet, DataFrame]:
    """Return the training set and test rows for one fold of a table tagged by ``tag_folds``."""
    fold_df = matrix.filter(F.col("fold") == fold)
    role = F.col("split_role")
    test_df = fold_df.filter(role == TEST).select(key, label, FEATURES)
    return TrainingSet(fold_df.filter(role == TRAIN), key, label), test_df


@dataclass(frozen=True)
class SweepResult:
    """The result of ``run_sweep``.

    ``runs`` has one row per run with its full ``classifier`` settings, its number of ``test_rows``
    and, if its fit failed, the ``error``. ``scores`` has one row per run and test row.
    """

    runs: DataFrame
    scores: DataFrame
    key: str
    label: str

    def at_top_percents(self, percents: Sequence[float]) -> DataFrame:
        """Compute ``TOP_K_METRICS`` per run and ``k_percent``. Failed fits have null metrics."""
        metric_args = self.scores, "score", self.label
        jobs = (
            partial(metrics.metrics_at_k, *metric_args, self.key, percents, by=["run"]),
            partial(metrics.roc_auc, *metric_args, by=["run"]),
        )
        top_k_df, auc_df = run_concurrently(self.scores.sparkSession, jobs)
        metrics_df = top_k_df.join(auc_df.withColumnRenamed("auc", "auc_roc"), "run")
        return self._report(metrics_df, "k_percent", percents, TOP_K_METRICS)

    def at_thresholds(self, thresholds: Sequence[float]) -> DataFrame:
        """Compute ``THRESHOLD_METRICS`` per run and threshold. Failed fits have null metrics."""
        metrics_df = metrics.threshold_metrics(
            self.scores, "score", self.label, thresholds, ["run"]
        )
        return self._report(metrics_df, "threshold", thresholds, THRESHOLD_METRICS)

    def _report(
        self,
        metrics_df: DataFrame,
        cutoff_col: str,
        cutoffs: Sequence[float],
        names: Sequence[str],
    ) -> DataFrame:
        expected_df = self.runs.withColumn(cutoff_col, F.explode(F.lit(list(cutoffs))))
        report_df = expected_df.join(metrics_df, ["run", cutoff_col], "left")
        return report_df.select(
            *RUN_KEY, cutoff_col, "test_rows", *names, "classifier", "error"
        )


def run_sweep(
    matrix: DataFrame,
    key: str,
    label: str,
    folds: Sequence[int],
    settings: Sequence[Setting],
    output_dir: str,
    concurrency: int = 16,
) -> SweepResult:
    """Execute the runs not yet saved in ``output_dir``, which must be exclusive to this matrix."""
    spark, matrix = matrix.sparkSession, materialize(matrix)
    split_jobs = (partial(fold_sets, matrix, fold, key, label) for fold in folds)
    splits = dict(zip(folds, run_concurrently(spark, split_jobs)))
    errors: dict[int, str] = {}

    def get_path(group: list[Setting], fold: int) -> str:
        return f"{output_dir}/scores/{fold}-{group[0].model_type}-{digest(group)}"

    def write_scores(group: list[Setting], fold: int, scores_df: DataFrame) -> str:
        return publish_parquet(
            _explode_scores_by_run(fold, group, scores_df), get_path(group, fold)
        )

    def fit_across_folds(group: list[Setting]) -> list[str]:
        """Fit the missing folds in shared passes, falling back to ``fit`` for any that remain."""
        models = [setting.classifier for setting in group]
        missing = [
            fold for fold in folds if not current_revision(spark, get_path(group, fold))
        ]
        if eligible := {
            fold: splits[fold] for fold in missing if splits[fold][0].has_both_classes
        }:
            try:
                scored = zip(
                    eligible,
                    models[0].fit_and_score_folds(models, list(eligible.values())),
                )
                run_concurrently(
                    spark, (partial(write_scores, group, *args) for args in scored)
                )
            except Exception as error:
                if not _is_deterministic_fit_error(error):
                    raise
        return [path for fold in folds for path in fit(group, fold)]

    def fit(group: list[Setting], fold: int) -> list[str]:
        """Fit a group and return its score paths. On a fit error, retry each setting separately."""
        if existing_path := current_revision(spark, get_path(group, fold)):
            return [existing_path]
        try:
            if not splits[fold][0].size:
                raise ValueError(f"Fold {fold} has no training rows")
            models = [setting.classifier for setting in group]
            return [write_scores(group, fold, score(models, *splits[fold]))]
        except Exception as error:
            if not _is_deterministic_fit_error(error):
                raise
            if len(group) > 1:
                return [path for setting in group for path in fit([setting], fold)]
            logger.warning(
                "Fold %s could not fit %s", fold, group[0].classifier, exc_info=True
            )
            errors[_make_run_id(fold, group[0])] = f"{type(error).__name__}: {error}"
            return []

    fit_jobs = []
    for group in _group_by_shared_fit(settings):
        if isinstance(group[0].classifier, MultiFoldClassifier):
            fit_jobs.append(partial(fit_across_folds, group))
        else:
            fit_jobs += (partial(fit, group, fold) for fold in folds)
    score_paths = chain(*run_concurrently(spark, fit_jobs, concurrency))
    schema = matrix.select(key, label).schema.add("run", "long").add("score", "double")
    counts = dict(
        matrix.filter(F.col("split_role") == TEST).groupBy("fold").count().collect()
    )
    runs_df = _describe_runs(
        spark, {fold: counts.get(fold, 0) for fold in folds}, settings, errors
    )
    return SweepResult(
        runs_df, spark.read.schema(schema).parquet(*score_paths), key, label
    )


def select_best_runs(results_df: DataFrame, k_percent: float, count: int) -> DataFrame:
    """Return the top runs by precision at ``k_percent``, then ROC AUC, with their ``top_rank``."""
    order = sort_order(
        ["precision", "auc_roc", *RUN_KEY], descending=["precision", "auc_roc"]
    )
    return top_n_rows(results_df.filter(F.col("k_percent") == k_percent), order, count)


def summarise_families(
    results_df: DataFrame, cutoff_col: str, names: Sequence[str], average_fn: Callable
) -> DataFrame:
    """Average each metric by fold, cutoff and model family. The grid size bounds each group."""
    averages = {name: average_fn(name) for name in names}
    grouped = results_df.groupBy("fold", cutoff_col, "model_type")
    return grouped.agg(F.count("*").alias("runs"), *alias_columns(averages))


def _is_deterministic_fit_error(error: Exception) -> bool:
    """Return whether the error is caused by the settings or data and would recur on retry."""
    if isinstance(error, PythonException):
        # Task errors only expose their traceback; the last exception listed is the one raised.
        error_types = re.findall(
            r"^([\w.]+(?:Error|Exception))\b", str(error), re.MULTILINE
        )
        return bool(error_types) and error_types[-1] in _FIT_ERRORS_IN_TASKS
    is_fit_error = isinstance(
        error, ValueError | ArithmeticError | IllegalArgumentException
    )
    return is_fit_error and not isinstance(error, pa.ArrowException | OSError)


def _group_by_shared_fit(settings: Sequence[Setting]) -> list[list[Setting]]:
    """Group settings that can share a fit, ordering groups by descending number of passes."""
    groups = defaultdict(list)
    for setting in settings:
        groups[setting.model_type, setting.classifier.shared_fit()].append(setting)
    return sorted(
        groups.values(), key=lambda group: -max(s.classifier.passes() for s in group)
    )


def _explode_scores_by_run(
    fold: int, settings: list[Setting], scores_df: DataFrame
) -> DataFrame:
    """Explode the score arrays into one ``score`` per test row and ``run``."""
    run_ids = F.lit([_make_run_id(fold, setting) for setting in settings]).cast(
        "array<long>"
    )
    run_scores = F.inline(
        F.arrays_zip(run_ids.alias("run"), F.col(SCORES).alias("score"))
    )
    return scores_df.select(*scores_df.drop(SCORES).columns, run_scores)


def _describe_runs(
    spark: SparkSession,
    test_counts: Mapping[int, int],
    settings: Sequence[Setting],
    errors: Mapping[int, str],
) -> DataFrame:
    runs = [
        {
            "run": _make_run_id(fold, setting),
            "fold": fold,
            "model_type": setting.model_type,
            "parameters": setting.parameters,
            "test_rows": test_counts[fold],
            "classifier": repr(setting.classifier),
            "error": errors.get(_make_run_id(fold, setting)),
        }
        for fold, setting in product(test_counts, settings)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(runs),
        "run long, fold int, model_type string, parameters string, test_rows long, "
        "classifier string, error string",
    )


def _make_run_id(fold: int, setting: Setting) -> int:
    return int(digest(fold, setting), 16)
