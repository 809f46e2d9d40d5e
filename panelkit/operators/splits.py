"""Random and time-based train/test splits, returned as one DataFrame tagged with ``split_role``."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.dates import in_range
from panelkit.operators.ranking import random_sort_key
from panelkit.operators.reshape import stacked
from panelkit.operators.running import running_totals

TRAIN = "train"
TEST = "test"

_HISTOGRAM_BITS = 14


@dataclass(frozen=True)
class Fold:
    """A time series cross-validation fold. Bounds are inclusive, at midnight of each date."""

    number: int
    train_start: date
    train_end: date
    test_start: date
    test_end: date


def time_folds(
    start: date,
    end: date,
    window_months: int | Sequence[int],
    gap_days: int | None = None,
    first_number: int = 0,
) -> list[Fold]:
    """Build expanding-window folds that train from ``start`` and test on the following window.

    Without a gap, each range ends the day before the next window starts. With a gap, ranges end
    ``gap_days + 2`` days before it, so outcomes that take more than ``gap_days`` to observe are
    available in time. Multiple window lengths produce one series of folds each.
    """
    lengths = [window_months] if isinstance(window_months, int) else list(window_months)
    if min(lengths) < 1:
        raise ValueError("A window must be at least one month long")
    end_offset = timedelta(days=1 if gap_days is None else gap_days + 2)

    def get_boundary(months: int) -> date:
        return (pd.Timestamp(start) + pd.DateOffset(months=months)).date()

    folds = []
    for length in lengths:
        for months in count(length, length):
            test_start = get_boundary(months)
            next_start = get_boundary(months + length)
            if test_start > end:
                break
            number = first_number + len(folds)
            folds.append(
                Fold(
                    number,
                    start,
                    test_start - end_offset,
                    test_start,
                    next_start - end_offset,
                )
            )
    return folds


def tag_folds(
    df: DataFrame, time_column: str, folds: Sequence[Fold], open_ended: bool = False
) -> DataFrame:
    """Return one row per input row and matching fold, tagged with ``fold`` and ``split_role``.

    With ``open_ended``, training ranges have no lower bound and test ranges have no upper bound.
    """
    if not folds:
        raise ValueError(
            "There are no folds; the time range is shorter than one window"
        )

    def build_fold_columns(fold: Fold) -> dict[str, object]:
        is_train = in_range(
            time_column, date.min if open_ended else fold.train_start, fold.train_end
        )
        is_test = in_range(
            time_column, fold.test_start, date.max if open_ended else fold.test_end
        )
        return {
            "fold": fold.number,
            "split_role": F.when(is_train, TRAIN).when(is_test, TEST),
        }

    return df.select("*", stacked(map(build_fold_columns, folds))).where(
        F.col("split_role").isNotNull()
    )


def holdout_split(
    df: DataFrame, key: str, test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Tag exactly ``ceil(test_fraction * n)`` random rows as test; add that count as ``test_rows``.

    The test set contains the rows with the lowest hashes of ``seed`` and ``key``, which must be
    unique. A hash histogram locates the bucket containing the cutoff, so only that bucket is sorted.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not at {test_fraction}"
        )
    key_hash = random_sort_key([key], seed)
    sort_key = F.struct(key_hash.alias("position"), F.col(key).alias("key"))
    bucket = F.shiftright(key_hash, 64 - _HISTOGRAM_BITS)
    histogram = sorted(df.groupBy(bucket).count().collect())
    test_rows = math.ceil(test_fraction * sum(size for _, size in histogram))

    is_test, remaining = F.lit(False), test_rows
    for bucket_id, size in histogram:
        if 0 < remaining <= size:
            bucket_keys = df.where(bucket == bucket_id).select(sort_key.alias("draw"))
            ranked = running_totals(
                bucket_keys, ["draw"], {"rank": F.lit(1)}, largest_group=size
            )
            cutoff = ranked.where(F.col("rank") == remaining).first()["draw"]
            is_test = (key_hash < cutoff.position) | (
                (key_hash == cutoff.position) & (F.col(key) <= cutoff.key)
            )
        remaining -= size
    return df.withColumns(
        {
            "split_role": F.when(is_test, TEST).otherwise(TRAIN),
            "test_rows": F.lit(test_rows).cast("long"),
        }
    )
