"""Weighted interleaving of sources using Pfair scheduling, implemented with Spark SQL functions.

Each source is randomly ordered and split into blocks. Block j (zero-based) of a source with share w
is released in slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned the
released block with the earliest deadline. After any t slots, every source's block count differs
from w * t by less than one; see Baruah et al., "Proportionate progress" (1996).

With integer weights the schedule is periodic, and the period is the sum of the weights. Only one
period is computed, and each block looks up its slot in it. The period is split into segments that
are scheduled in parallel, since each source's allocation before a segment can be derived from the
weights alone.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm.expressions import let, unpack_rows
from panelkit.operators.joins import equi_join, lookup_join
from panelkit.operators.running import running_totals
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

# Wildcard key in a weight mapping. All unlisted sources are treated as one source with this weight.
OTHER_SOURCES = "*"

# The period must fit in a long. This limit still gives far finer resolution than a double weight.
_MAX_PERIOD = 2**62
# These two are performance settings and do not affect the result.
_STRETCH_SLOTS = 1024
_BROADCAST_SLOTS = 11_000

Source = str | None


class Mixture(NamedTuple):
    """Per-source block quotas (columns ``source`` and ``weight``) and their total."""

    weights: DataFrame
    slots: int


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | DataFrame,
    block_size: int = 1,
    size: str | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``offset`` and ``block`` within its source, and the block's ``slot``.

    Sorting by ``slot`` and ``offset`` gives the mixed order, in which every prefix tracks each
    source's ``target_weight`` (also added as a column). A block holds ``block_size`` rows, or that
    many units of the ``size`` column, such as tokens. A row belongs to the block it starts in; null
    and negative sizes count as 0.

    Every row is returned exactly once. When a source is exhausted, its slots stay empty and the
    other sources continue. A null source is looked up as None. Rows whose source has no positive
    weight get a null slot. Deadline ties are broken by source order, and rows with equal keys are
    adjacent.

    A ``weights`` DataFrame has one row per ``source`` with an integer ``weight``, and can be of any
    size. A mapping is converted to that form with ``to_integer_weights``. Weights are applied
    exactly. For tie-breaking, sources of equal weight sort directly after the first such source.
    The cost grows with the total weight for a DataFrame, and at most with the last occupied slot
    for a mapping.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_lookup_key(weights, source).alias("source"),
        _row_size(size).alias("amount"),
        F.shiftrightunsigned(F.xxhash64(as_column(key), F.lit(seed)), 1).alias("lot"),
    )
    # Split each source evenly by hash range so that no window partition holds an entire source.
    num_partitions = get_shuffle_partitions(spark)
    rows = rows.withColumn(
        "range", F.shiftright(F.shiftright("lot", 31) * num_partitions, 32).cast("int")
    )
    range_sizes = rows.groupBy("source", "range").agg(F.sum("amount").alias("amount"))
    source_window = Window.partitionBy("source").orderBy("range")
    end_offset = F.sum("amount").over(source_window)
    range_offsets = range_sizes.withColumns(
        {"amount": end_offset - F.col("amount"), "end": end_offset}
    )
    # Propagate lane assignments via the range offsets, since joining rows on source would be skewed.
    weights_df = (
        weights
        if isinstance(weights, DataFrame)
        else _create_weights_df(spark, to_integer_weights(weights))
    )
    lane_assignments, lane_weights, member_counts = _assign_lanes(weights_df)
    range_offsets = equi_join(
        range_offsets, lane_assignments, ["source"], "left", match_nulls=True
    )
    rows = rows.unionByName(range_offsets.drop("end"), allowMissingColumns=True)

    period = sum(lane_weights.values())
    assignment = F.col("seat")
    required_slots = period
    if weights_df is not weights and period > _BROADCAST_SLOTS:
        # Fractions with unrelated denominators give a period far longer than any corpus.
        slot_bound = (
            (F.col("end") / int(block_size) + 2) / assignment["weight"] * period
        )
        required_slots = math.ceil(range_offsets.agg(F.max(slot_bound)).first()[0] or 0)
    schedule = (
        build_period_schedule(spark, lane_weights, member_counts, required_slots)
        .select("source", "had", F.posexplode("slots").alias("since", "slot"))
        .selectExpr("source AS lane", "had + since AS turn", "slot")
    )
    running_window = (
        Window.partitionBy("source", "range")
        .orderBy(F.asc_nulls_first("lot"), F.col("row")[key], "amount")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def to_block_index(offset_col: str) -> Column:
        return _floor_div(F.col(offset_col), F.lit(int(block_size)))

    def with_offsets(df: DataFrame) -> DataFrame:
        offset = F.sum("amount").over(running_window) - F.col("amount")
        new_columns = {
            "offset": offset,
            "seat": F.first(assignment, ignorenulls=True).over(running_window),
        }
        return df.repartitionById(num_partitions, F.col("range")).withColumns(
            new_columns
        )

    def with_slots(blocks: DataFrame, join_hint: str) -> DataFrame:
        lane_position = (
            F.col("block") % assignment["weight"] * assignment["members"]
            + assignment["member"]
        )
        blocks = blocks.withColumns({"lane": assignment["lane"], "turn": lane_position})
        return equi_join(
            blocks, schedule.hint(join_hint), ["lane", "turn"], "left", match_nulls=True
        )

    if period <= _BROADCAST_SLOTS:
        scheduled_rows = with_slots(
            with_offsets(rows).withColumn("block", to_block_index("offset")),
            "broadcast",
        )
    else:
        # Co-partition each range's block slots with its rows to avoid shuffling the rows twice.
        block_indices = F.explode(
            F.sequence(to_block_index("amount"), to_block_index("end"))
        )
        blocks = range_offsets.filter(assignment.isNotNull()).withColumn(
            "block", block_indices
        )
        slots = with_slots(blocks, "shuffle_hash").select(
            "source", "range", "block", "slot"
        )
        scheduled_rows = (
            with_offsets(rows.unionByName(slots, allowMissingColumns=True))
            .withColumn("block", F.coalesce("block", to_block_index("offset")))
            .withColumn(
                "slot",
                F.max("slot").over(Window.partitionBy("source", "range", "block")),
            )
        )

    block = F.col("block")
    slot = _floor_div(block, assignment["weight"]) * period + F.col("slot")
    target_weight = F.try_divide(assignment["weight"], F.lit(period))
    return unpack_rows(
        scheduled_rows.filter(F.col("lot").isNotNull()),
        "row",
        {
            "offset": F.col("offset"),
            "block": block,
            "slot": slot,
            "target_weight": target_weight,
        },
    )


def take_slots(mixed_df: DataFrame, num_slots: int) -> DataFrame:
    """Return the ``mix_sources`` rows in the first ``num_slots`` slots, in mixed order.

    Each partition covers an equal-width slot range. A global sort would sample the data to find
    partition bounds, which would compute every row's slot twice.
    """
    num_partitions = get_shuffle_partitions(mixed_df.sparkSession)
    partition_id = F.expr(f"slot div {-(-int(num_slots) // num_partitions) or 1}").cast(
        "int"
    )
    selected = mixed_df.filter(F.col("slot") < num_slots).repartitionById(
        num_partitions, partition_id
    )
    return selected.sortWithinPartitions("slot", "offset")


def with_positions(ordered_df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to the output of ``take_slots`` or a scan of its files.

    Spark reads files in arbitrary order, but file names and row indices preserve the write order.
    Only per-file row counts are aggregated; the rows themselves are not shuffled.
    """
    try:
        metadata = ordered_df.metadataColumn("_metadata")
        file_name, row_index = metadata["file_name"], metadata["row_index"]
        partition_key = F.concat(
            F.format_string("%04d", F.length(file_name)), file_name
        )
    except AnalysisException:
        partition_key, row_index = (
            F.spark_partition_id(),
            F.monotonically_increasing_id() % 2**33,
        )
    rows = ordered_df.select(F.struct("*"), partition_key, row_index).toDF(
        "row", "part", "index"
    )
    partition_sizes = materialize(
        rows.groupBy("part").agg((F.max("index") + 1).alias("size"))
    )
    end_offsets = materialize(
        running_totals(partition_sizes, ["part"], {"end": F.col("size")})
    )
    position = F.col("end") - F.col("size") + F.col("index")
    return unpack_rows(
        lookup_join(rows, end_offsets, ["part"]), "row", {"position": position}
    )


def compute_temperature_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    block_size: int = 1,
    size: str | None = None,
    source: str = "source",
) -> Mixture:
    """Compute temperature-scaled quotas so that large sources do not dominate the mix.

    Each source's share is proportional to its block count raised to ``exponent``. Quotas are capped
    at the source's size, so nothing is upsampled. The quotas sum to one schedule period, so a
    block's slot is below ``slots`` if and only if the block is within its source's quota.
    """
    by_source = docs.groupBy(as_column(source).cast("string").alias("source"))
    num_blocks = F.greatest(
        _ceil_div(F.sum(_row_size(size)), F.lit(int(block_size))), F.lit(1)
    )
    source_sizes = materialize(by_source.agg(num_blocks.alias("blocks")))
    # Safe to collect: with n blocks in total, there are fewer than sqrt(2n) distinct source sizes.
    size_histogram = source_sizes.groupBy("blocks").count().collect()
    normalizer = math.fsum(count * n**exponent for n, count in size_histogram)
    scale = sum(count * n for n, count in size_histogram) / (normalizer or 1)
    quota = F.least("blocks", F.ceil(F.pow("blocks", float(exponent)) * scale))
    quotas = source_sizes.select("source", quota.alias("weight"))
    return Mixture(quotas, quotas.agg(F.sum("weight")).first()[0] or 0)


def to_integer_weights(weights: Mapping[Source, float | Fraction]) -> dict[Source, int]:
    """Convert the positive weights to integers with the same ratios.

    Each float is interpreted as a simple fraction that rounds to it, so 1 / 3 is exactly one third.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    exact_weights = {
        name: _as_fraction(weight) for name, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights.values())),
        _MAX_PERIOD,
    )
    return {
        name: math.ceil(period * weight / total)
        for name, weight in exact_weights.items()
    }


def build_period_schedule(
    spark: SparkSession,
    parts: Mapping[Source, int],
    members: Mapping[Source, int] | None = None,
    needed: float = math.inf,
) -> DataFrame:
    """Compute the earliest-deadline-first ``slots`` of each ``source`` over one period.

    Returns one row per source and segment, where ``had`` counts the source's slots in earlier
    segments. ``parts`` holds the integer weights. Each entry in ``members`` defines a lane: that
    many sources that split its weight equally and are served round-robin. Only the segments
    covering the first ``needed`` slots are scheduled.
    """
    total = sum(parts.values())
    segment_length = max(_STRETCH_SLOTS, len(parts))
    # Intermediate products can reach the period squared, which may overflow a long.
    int_type = "long" if total < 2**31 else "decimal(19, 0)"
    period = F.lit(total).cast(int_type)
    member_counts = [(members or {}).get(name, 1) for name in parts]
    weights = [
        lane_weight // count
        for lane_weight, count in zip(parts.values(), member_counts)
    ]
    names = F.lit(list(parts)).cast("array<string>")
    lanes = F.arrays_zip(
        F.lit(weights).cast(f"array<{int_type}>").alias("weight"),
        F.lit(member_counts).cast("array<long>").alias("members"),
    )

    def schedule_segment(prior_counts: Column) -> Column:
        def assign_slot(assigned: Column, slot: Column) -> Column:
            def compute_priority(lane: Column, lane_index: Column) -> Column:
                block = _floor_div(
                    prior_counts[lane_index] + F.size(assigned[lane_index]),
                    lane["members"],
                )
                release = _floor_div(block * period, lane["weight"])
                deadline = _ceil_div((block + 1) * period, lane["weight"])
                return F.when(
                    release <= slot, F.struct(deadline, lane_index.alias("place"))
                )

            def append_slot(selected_index: Column) -> Column:
                return F.transform(
                    assigned,
                    lambda lane_slots, i: F.when(
                        i == selected_index, F.array_append(lane_slots, slot)
                    ).otherwise(lane_slots),
                )

            return let(
                F.array_min(F.transform(lanes, compute_priority))["place"], append_slot
            )

        empty_schedule = F.array_repeat(F.array(), len(parts)).cast(
            "array<array<long>>"
        )
        segment = F.sequence(
            "start", F.least(F.col("start") + segment_length, F.lit(total)) - 1
        )
        slots = F.aggregate(segment, empty_schedule, assign_slot)
        return F.arrays_zip(names, prior_counts, slots)

    segment_starts = spark.range(
        0, min(total, needed), segment_length, get_shuffle_partitions(spark)
    ).toDF("start")
    schedule_cols = F.inline(let(F.col("had"), schedule_segment)).alias(
        "source", "had", "slots"
    )
    return _count_slots_before(segment_starts, segment_length, lanes, period).select(
        schedule_cols
    )


def _count_slots_before(
    segment_starts: DataFrame, segment_length: int, lanes: Column, period: Column
) -> DataFrame:
    """Count the slots assigned to each lane before each segment ``start``, as column ``had``.

    Only a source's most recently released block can still be pending. No slot is idle, so the
    backlog at any time is the number of released blocks minus the elapsed slots. The minimum
    backlog since a block's release (``room``) caps how many blocks can have been pending that long,
    and the blocks with the latest deadlines fill that capacity.
    """
    start = F.col("start")

    def count_released(lane: Column, slot: Column) -> Column:
        return _ceil_div(slot * lane["weight"], period)

    def compute_backlog(slot: Column) -> Column:
        return F.aggregate(
            lanes,
            -slot,
            lambda acc, lane: acc + lane["members"] * count_released(lane, slot),
        )

    def get_latest_blocks(backlogs: Column) -> Column:
        def get_latest_block(lane: Column, lane_index: Column) -> Column:
            num_released = count_released(lane, start)
            age = start - _floor_div((num_released - 1) * period, lane["weight"])
            capacity = F.array_min(
                F.slice(backlogs, 1, F.least(age, F.lit(segment_length)).cast("int"))
            )
            return F.struct(
                _ceil_div(num_released * period, lane["weight"]),
                lane_index,
                num_released,
                capacity,
            )

        return F.transform(lanes, get_latest_block)

    def deduct_pending(queue: Column, block: Column) -> Column:
        def update_queue(num_pending: Column) -> Column:
            def decrement_if(entry: Column, field: str, condition: Column) -> Column:
                return entry[field] - F.when(condition, num_pending).otherwise(0)

            return F.transform(
                queue,
                lambda entry: entry.withField(
                    "free", decrement_if(entry, "free", entry["room"] >= block["room"])
                ).withField(
                    "had", decrement_if(entry, "had", entry["place"] == block["place"])
                ),
            )

        free_capacity = F.array_min(
            F.filter(queue, lambda entry: entry["room"] >= block["room"])["free"]
        )
        return let(
            F.least(free_capacity, lanes[block["place"]]["members"]), update_queue
        )

    lookback_slots = F.sequence(
        start, F.greatest(start - segment_length + 1, F.lit(0)), F.lit(-1)
    )
    latest_blocks = F.inline(
        let(F.transform(lookback_slots, compute_backlog), get_latest_blocks)
    )
    # A block from a low-weight source can stay pending across many segments.
    release_window = Window.partitionBy("place", "blocks").orderBy("start")
    total_released = F.col("blocks") * lanes[F.col("place")]["members"]
    state = F.struct(
        "place", "room", F.col("room").alias("free"), total_released.alias("had")
    )
    by_deadline_desc = F.sort_array(
        F.collect_list(F.struct("deadline", "place", "room")), asc=False
    )
    return (
        segment_starts.select(
            "start", latest_blocks.alias("deadline", "place", "blocks", "room")
        )
        .withColumn("room", F.min("room").over(release_window))
        .repartition(get_shuffle_partitions(segment_starts.sparkSession), "start")
        .groupBy("start")
        .agg(
            by_deadline_desc.alias("order"),
            F.sort_array(F.collect_list(state)).alias("queue"),
        )
        .select(
            "start", F.aggregate("order", "queue", deduct_pending)["had"].alias("had")
        )
    )


def _as_fraction(weight: float | Fraction) -> Fraction:
    exact = Fraction(weight)
    approximations = (exact.limit_denominator(10**digits) for digits in range(18))
    return next(
        (fraction for fraction in approximations if float(fraction) == weight), exact
    )


def _create_weights_df(spark: SparkSession, parts: Mapping[Source, int]) -> DataFrame:
    columns = pa.array([*parts], pa.string()), pa.array([*parts.values()], pa.int64())
    return spark.createDataFrame(pa.table(columns, ["source", "weight"]))


def _assign_lanes(
    weights: DataFrame,
) -> tuple[DataFrame, dict[Source, int], dict[Source, int]]:
    """Return per-source lane assignments (``seat``) and each lane's total weight and member count.

    Sources of equal weight have the same release times and deadlines, so they are scheduled as one
    lane. Weights that sum to n produce fewer than sqrt(2n) lanes, regardless of the source count.
    """
    weights_df = weights.select(F.col("source").cast("string"), "weight").filter(
        "weight != 0"
    )
    by_weight = weights_df.groupBy("weight").agg(
        F.count("*"), F.min(F.struct("source")).alias("by")
    )
    weight_counts = (
        by_weight.coalesce(1).sortWithinPartitions("by").drop("by").collect()
    )
    if not all(weight > 0 and weight % 1 == 0 for weight, _ in weight_counts):
        raise ValueError("Weights in a table must be whole and not negative")
    lane_weights = {
        str(int(weight)): int(weight) * count for weight, count in weight_counts
    }
    member_counts = {str(int(weight)): count for weight, count in weight_counts}
    max_members = max(member_counts.values(), default=0)
    weights_df = running_totals(
        weights_df, ["source"], {"number": F.lit(1)}, ["weight"], max_members
    )
    assignment = F.struct(
        F.col("weight").cast("long").cast("string").alias("lane"),
        F.col("weight").cast("long").alias("weight"),
        (F.col("number") - 1).alias("member"),
        F.col("number_total").alias("members"),
    )
    return (
        weights_df.select("source", assignment.alias("seat")),
        lane_weights,
        member_counts,
    )


def _source_lookup_key(
    weights: Mapping[Source, float] | DataFrame, source: str
) -> Column:
    """Return the key used to look up a row's source in ``weights``."""
    name = as_column(source).cast("string")
    if isinstance(weights, DataFrame) or OTHER_SOURCES not in weights:
        return name
    is_listed = F.coalesce(name.isin(weights.keys() - {None}), F.lit(None in weights))
    return F.when(is_listed, name).otherwise(OTHER_SOURCES)


def _row_size(size: str | None) -> Column:
    return (F.greatest(as_column(size), F.lit(0)) if size else F.lit(1)).cast("long")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
