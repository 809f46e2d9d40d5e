import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from panelkit.llm import jobs, mixing
from panelkit.llm.mixing import (
    mix_sources,
    build_period_schedule,
    compute_temperature_mixture,
    to_integer_weights,
)
from tests.llm.support import assert_native_plan, with_clashing_columns
from tests.support import assert_rows_equal, settings


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")


def reference_schedule(weights, num_slots):
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    counts, order = Counter(), []
    for slot in range(num_slots):
        released = [s for s in shares if math.floor(counts[s] / shares[s]) <= slot]
        order.append(
            min(released, key=lambda s: math.ceil((counts[s] + 1) / shares[s]))
        )
        counts[order[-1]] += 1
    return order


def largest_deviation(order, weights):
    return max(
        abs(count - num_slots * Fraction(weight) / sum(map(Fraction, weights.values())))
        for source, weight in weights.items()
        for num_slots, count in enumerate(accumulate(s == source for s in order), 1)
    )


@pytest.mark.parametrize(
    "weights",
    # Without release times, one heavy source among many light ones would run ahead of its share.
    [[1], [1, 1, 1], [5, 3, 2], [20, *[1] * 20], [997, 2, 1], [13, 101, 47, 5, 333, 2]],
)
def test_period_schedule_is_earliest_deadline_first_with_deviation_below_one_block(
    spark, weights
):
    source_weights = {f"s{i:02d}": weight for i, weight in enumerate(weights)}
    schedule = build_period_schedule(spark, source_weights).collect()
    source_by_slot = {slot: row.source for row in schedule for slot in row.slots}
    order = [source_by_slot[slot] for slot in range(sum(weights))] * 2
    assert order == reference_schedule(source_weights, len(order))
    assert largest_deviation(order, source_weights) < 1


@pytest.mark.parametrize("length", [1, 37, 1024])
def test_schedule_is_independent_of_chunk_size(spark, monkeypatch, length):
    monkeypatch.setattr(mixing, "_STRETCH_SLOTS", length)
    weights = [2, 2, 2, 811, *[1] * 30, 13, 13, 399, 5, *[47] * 4, 3, 1009]
    source_weights = {f"s{i:02d}": weight for i, weight in enumerate(weights)}
    weights_df = spark.createDataFrame(
        list(source_weights.items()), "source string, weight long"
    )
    mixed = mix_sources(make_corpus(spark, source_weights), weights_df)
    expected = list(enumerate(reference_schedule(source_weights, sum(weights))))
    assert sorted(mixed.select("slot", "source").collect()) == expected
    assert_native_plan(mixed)


def test_blocks_follow_schedule_until_source_is_exhausted(spark):
    sizes = {None: 30, "hot": 900, "web": 100, "off": 5, "unnamed": 5}
    weights = {"web": 0.3, "hot": 0.5, None: 0.2, "off": 0}
    docs = with_clashing_columns(make_corpus(spark, sizes))
    mixed = mix_sources(docs, weights, block_size=3)
    rows = mixed.collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert {(row.lot, row["a.b"]) for row in rows} == {("lot", "a.b")}

    order = reference_schedule({None: 2, "hot": 5, "web": 3}, 600)
    for source, size in sizes.items():
        slots = [slot for slot, name in enumerate(order) if name == source] or [
            None
        ] * size
        actual = sorted(
            (row.offset, row.block, row.slot) for row in rows if row.source == source
        )
        assert actual == [
            (offset, offset // 3, slots[offset // 3]) for offset in range(size)
        ]
    assert_native_plan(mixed)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 200, "b": 100})
    weights = {"a": 1, "b": 1}
    baseline = mix_sources(docs, weights).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(mix_sources(docs.repartition(5), weights), baseline)
    assert sorted(mix_sources(docs, weights, seed=1).collect()) != sorted(baseline)


def test_size_based_blocks_handle_nulls_and_duplicate_rows(spark):
    rows = [
        (None, "a", 7),
        (None, "a", None),
        (1, "a", 7),
        (1, "a", 7),
        (2, "a", 45),
        (3, "a", -1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    mixed = mix_sources(docs, {"a": 1, "b": 1}, block_size=10, size="tokens")
    assert_rows_equal(mixed.select(*docs.columns), rows)
    nonempty = mixed.where("tokens > 0").orderBy("offset").collect()
    assert [row.offset for row in nonempty] == [
        0,
        *accumulate(row.tokens for row in nonempty[:-1]),
    ]
    assert all(row.slot == 2 * (row.offset // 10) for row in nonempty)


def test_mix_is_unchanged_when_schedule_is_too_large_to_broadcast(spark, monkeypatch):
    sources = ["a", "b", None, "off"]
    tokens = [0, 7, None, 45, 3, -1, 10]
    rows = [(key // 2, sources[key % 4], tokens[key % 7]) for key in range(300)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, source string, tokens int")
    args = docs, {"a": 3, "b": 1, None: 2}, 10, "tokens"
    baseline = mix_sources(*args).collect()
    monkeypatch.setattr(mixing, "_BROADCAST_SLOTS", 0)
    mixed = mix_sources(*args)
    assert_rows_equal(mixed, baseline)
    assert_native_plan(mixed)


def test_temperature_mixture_downsamples_only_large_source(spark):
    docs = make_corpus(spark, {"hot": 900, "mid": 100, None: 1})
    weights, num_slots = compute_temperature_mixture(docs)
    counts = (
        mix_sources(docs, weights)
        .where(f"slot < {num_slots}")
        .groupBy("source")
        .count()
    )
    assert dict(counts.collect()) == {
        "hot": math.ceil(1001 * 30 / 41),
        "mid": 100,
        None: 1,
    }


def test_high_cardinality_mix_weights_every_source_and_preserves_rows(spark):
    docs = make_corpus(
        spark, {"big": 50, None: 1} | {f"site{i}": 2 for i in range(1100)}
    )
    weights, _ = compute_temperature_mixture(docs)
    assert_rows_equal(weights.select("source"), docs.select("source").distinct())
    assigned_slots = mix_sources(docs, weights).select("slot").dropna().distinct()
    assert assigned_slots.count() == docs.count()


def test_small_sources_are_not_downsampled_at_high_cardinality(spark, any_size):
    small_sizes = {None: 1, mixing.OTHER_SOURCES: 3} | {
        f"site{i}": 2 for i in range(3000)
    }
    docs = make_corpus(spark, {"hot": 5000} | small_sizes)
    weights, num_slots = compute_temperature_mixture(docs)
    selected = mix_sources(docs, weights).where(f"slot < {num_slots}").collect()
    sqrt_sum = sum(map(math.sqrt, [5000, *small_sizes.values()]))
    hot_quota = math.ceil(11_004 * math.sqrt(5000) / sqrt_sum)
    assert Counter(row.source for row in selected) == {"hot": hot_quota} | small_sizes
    assert sorted(row.slot for row in selected) == list(range(num_slots))


@pytest.mark.parametrize("weight", [-1.0, 0.5, math.inf, math.nan])
def test_dataframe_weights_must_be_non_negative_integers(spark, weight):
    weights = spark.createDataFrame([("a", weight)], "source string, weight double")
    with pytest.raises(ValueError):
        mix_sources(make_corpus(spark, {"a": 1}), weights)


def test_converts_weights_to_integers():
    assert to_integer_weights({"b": 0.25, "a": 0.75, "c": 0}) == {"a": 3, "b": 1}
    assert to_integer_weights({"a": 10**12, "b": 1}) == {"a": 10**12, "b": 1}
    assert to_integer_weights({"a": 1 / 3, None: Fraction(1, 7), "c": 0.1}) == {
        "a": 70,
        None: 30,
        "c": 21,
    }
    with pytest.raises(ValueError):
        to_integer_weights({"a": -1})


@pytest.mark.parametrize(
    "weights, sizes",
    [
        ({"a": 1 / 3, "b": 2 / 3}, {"a": 100_000, "b": 200_000}),
        ({"a": 1, "b": 50_000}, {"a": 2, "b": 100_000}),
        ({"a": math.pi, "b": math.e, "c": math.sqrt(2)}, dict.fromkeys("abc", 10_000)),
    ],
    ids=["thirds", "lopsided", "unrelated"],
)
def test_long_mix_does_not_drift_from_mapping_weights(spark, weights, sizes):
    mixed = (
        mix_sources(make_corpus(spark, sizes), weights).toPandas().sort_values("slot")
    )
    assert mixed["slot"].notna().all() and mixed["slot"].is_unique
    order = mixed["source"][mixed["slot"] == np.arange(len(mixed))]
    assert len(order) > 0.7 * len(mixed)
    for source, weight in weights.items():
        target_counts = np.arange(1, len(order) + 1) * weight / sum(weights.values())
        assert np.abs(np.cumsum(order == source) - target_counts).max() < 1


def test_positions_follow_mix_order_before_and_after_parquet_round_trip(
    spark, tmp_path
):
    docs = with_clashing_columns(make_corpus(spark, {"a": 200, "b": 100}))
    selected = mixing.take_slots(mix_sources(docs, {"a": 2, "b": 1}, block_size=2), 150)
    selected.write.parquet(f"{tmp_path}/mix")
    for df in (selected, spark.read.parquet(f"{tmp_path}/mix")):
        actual = sorted(
            mixing.with_positions(df).select("slot", "offset", "position").collect()
        )
        assert [row.position for row in actual] == list(range(300))


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, {})
    weights, num_slots = compute_temperature_mixture(docs)
    assert (weights.collect(), num_slots) == ([], 0)
    assert mix_sources(docs, weights).collect() == []
    assert mix_sources(docs, {}).collect() == []


def test_job_keeps_prefix_deviation_below_one_block(spark, data_dir):
    rows = jobs.source_mix(spark, data_dir).collect()
    source_by_slot = {row.slot: row.source for row in rows if row.in_mix}
    order = [source_by_slot[slot] for slot in range(len(source_by_slot))]
    assert largest_deviation(order, {row.source: row.target_weight for row in rows}) < 1


def test_long_mix_meets_quotas_and_keeps_prefix_deviation_below_one_block(
    spark, tmp_path
):
    blocks = {
        "hot": 60_000,
        "web": 9001,
        "books": 4999,
        "code": 4999,
        "wiki": 37,
        None: 1,
    }
    docs = make_corpus(
        spark, {name: n * jobs.DOCUMENTS_PER_BLOCK for name, n in blocks.items()}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    scale = sum(blocks.values()) / sum(map(math.sqrt, blocks.values()))
    quotas = blocks | {"hot": math.ceil(scale * math.sqrt(blocks["hot"]))}

    rows = (
        jobs.source_mix(spark, str(tmp_path))
        .drop("doc_id", "offset")
        .distinct()
        .collect()
    )
    selected = sorted((row for row in rows if row.in_mix), key=lambda row: row.slot)
    assert Counter(row.source for row in selected) == quotas
    assert all(row.in_mix == (row.block < quotas[row.source]) for row in rows)
    assert all(row.target_weight == quotas[row.source] / len(selected) for row in rows)
    assert [row.slot for row in selected] == list(range(len(selected)))
    assert largest_deviation([row.source for row in selected], quotas) < 1


@pytest.mark.parametrize("slots", [0, 5, 101, 10_000])
def test_take_slots_matches_filter_and_sort(spark, slots):
    mixed = mix_sources(
        make_corpus(spark, {"a": 200, "b": 100, "off": 5}), {"a": 3, "b": 1}, 2
    )
    selected = mixing.take_slots(mixed, slots)
    assert (
        selected.collect()
        == mixed.where(f"slot < {slots}").orderBy("slot", "offset").collect()
    )
    assert_native_plan(selected)
