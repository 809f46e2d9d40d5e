import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators import ranking, running
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)


@pytest.fixture
def lines():
    """Return shuffled rows in three groups (one null, one skewed) with long runs of null values."""
    rng = random.Random(1)
    groups = rng.choices(["big", "small", None], [8, 1, 1], k=300)
    rows = [
        (g, 3 * i, rng.randint(1, 9) if rng.random() < 0.04 else None)
        for i, g in enumerate(groups)
    ]
    rng.shuffle(rows)
    return rows


def test_running_totals_match_sequential_sum(any_size, spark, lines):
    df = spark.createDataFrame(lines, "g string, position int, x int").drop("x")
    result = running.running_totals(
        df, [F.desc("position")], {"sum": F.col("position")}, ["g"]
    )
    expected = [
        (
            group,
            position,
            sum(p for g, p, _ in lines if g == group and p >= position),
            sum(p for g, p, _ in lines if g == group),
        )
        for group, position, _ in lines
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("largest_group", [None, 300])
def test_forward_fill_crosses_blocks_but_not_groups(
    any_size, spark, lines, largest_group
):
    df = spark.createDataFrame(lines, "g string, position int, x int")
    latest, expected = {}, []
    for group, position, value in sorted(lines, key=lambda row: row[1]):
        latest[group] = latest.get(group) if value is None else value
        expected.append((group, position, latest[group]))
    assert_rows_equal(
        running.forward_fill(df, ["x"], ["position"], ["g"], largest_group), expected
    )


def test_global_ranking_spreads_tied_scores_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = ranking.flag_top_percent(
            spark.range(8000).withColumn("s", F.lit(1)), "s", "id", 5
        )
        rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(
        row.score_rank == row.id + 1 and row.flagged == (row.id < 400) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 1500


def test_flag_top_percent_truncates_floating_point_cutoff(spark):
    scores_df = spark.range(101).withColumn(
        "score", F.when(F.col("id") > 0, F.col("id"))
    )
    flagged_df = ranking.flag_top_percent(scores_df, "score", "id", 29)
    assert tuple(flagged_df.agg(F.count("*"), F.sum("flagged")).first()) == (
        100,
        int(100 * 0.29),
    )


@pytest.mark.parametrize("count", [2, 5000])
def test_top_n_rows_sorts_nulls_last(spark, lines, count):
    df = spark.createDataFrame(lines, "g string, position int, x int")
    top_df = ranking.top_n_rows(
        df, ranking.sort_order(["x", "position"], ["x"]), count, ["g"]
    )
    pdf = pd.DataFrame(lines, columns=["g", "position", "x"])
    pdf = pdf.sort_values(["x", "position"], ascending=[False, True])
    pdf["rank"] = pdf.groupby("g", dropna=False).cumcount() + 1
    expected = pdf.loc[pdf["rank"] <= count, ["position", "rank"]].values.tolist()
    assert_rows_equal(top_df.select("position", "top_rank"), expected)


def test_top_n_rows_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 2)
    assert "Partial" in get_physical_plan(ranking.top_n_rows(df, ["id"], 3, ["g"]))
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.top_n_rows(df, [F.desc("id")], 3)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    sampled_rows = ranking.sample_rows(df, ["id"], 7, seed=1).collect()
    assert_rows_equal(
        ranking.sample_rows(df.repartition(5), ["id"], 7, seed=1), sampled_rows
    )
    assert ranking.sample_rows(df, ["id"], 7, seed=2).collect() != sampled_rows


def test_sampling_is_approximately_uniform(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS g", "id % 10 AS member")
    counts = (
        ranking.sample_rows(df, ["member"], 1, by=["g"])
        .groupBy("member")
        .count()
        .collect()
    )
    assert len(counts) == 10 and all(150 < row["count"] < 250 for row in counts)
