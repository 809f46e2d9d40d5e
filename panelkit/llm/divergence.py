"""Measure how term distributions differ between the sources of a corpus, per language.

Each (language, source) group is represented as a sorted sparse array of term ids and counts. Each
unordered pair of groups is joined once and its arrays are merged by ``sparse_merge``. The distance
is symmetric, so it is reused for both directions.

No task has to hold a whole vocabulary or source. Vocabularies are hash-partitioned into segments,
and each array covers one segment. A language's sources are hash-partitioned into tiles, so an array
is replicated once per tile rather than once per pair. Each task therefore processes the arrays of
two tiles for one segment.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import (
    Ragged,
    build_lowercase_table,
    map_slices,
    slice_by_size,
    split_words,
)
from panelkit.llm.expressions import floor_ratio, text_of
from panelkit.llm.sparse_merge import (
    TermWeighting,
    SparseTermCounts,
    compute_l1_distances,
)
from panelkit.operators.joins import lookup_join
from panelkit.operators.ranking import top_n_rows
from panelkit.operators.reshape import stacked, union_all
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

_GROUP_KEYS = ["lang", "source"]
_LETTERS_ONLY = build_lowercase_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Larger blocks emit fewer rows per term, but counting uses about 20 bytes per byte of text.
_BLOCK_BYTES = 3 * 2**20
# Aim for one vocabulary segment per task, within these segment size bounds.
_LEAST_SEGMENT_TERMS, _SEGMENT_TERMS = 64, 16_384
_TILE_SOURCES = 16
_MERGED_TERMS = 500_000


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    scale: int = 10**9,
    top_terms: int = 50,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return the distances to other sources and the top terms for each ``lang`` and ``source``.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that appear in at least ``min_documents`` of its documents. In a group or language
    with N occurrences of vocabulary terms, the weight of each term is
    1 + floor(``scale`` * (count + ``smoothing``) / (N + ``smoothing`` * V)).

    Where ``part`` is ``pair``, ``item`` is another source in the same language and ``value`` is the
    L1 distance between their weights. Where it is ``term``, the items are the group's ``top_terms``
    among the terms that occur in it with a higher weight than in the language, and ``value`` is
    that excess. ``rank`` starts at 1 within each group and part, ordered by value descending and
    then by item in byte order.

    A null text, language or source is treated as an empty string, and duplicate rows are all
    counted. Groups with no terms are still compared; if the language's vocabulary is empty, all
    values are 0. All arithmetic is exact.
    """
    if min(smoothing, scale) < 1:
        raise ValueError("smoothing and scale must be positive")
    texts = docs.select(*map(text_of, (lang, source, text))).toDF(*_GROUP_KEYS, "text")
    frequent_terms = _count_frequent_terms(texts, min_documents)
    group_stats = _compute_group_stats(texts, frequent_terms, smoothing)
    counts = lookup_join(frequent_terms, group_stats, _GROUP_KEYS)
    pricing = TermWeighting(smoothing, scale)

    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order))
    pairs = _compute_pair_distances(counts, group_stats, pricing).withColumn(
        "rank", rank
    )
    terms = top_n_rows(
        _compute_excess_weights(counts, pricing), order, top_terms, _GROUP_KEYS, "rank"
    )
    parts = {"pair": pairs, "term": terms}
    combined = union_all(
        df.withColumn("part", F.lit(part)) for part, df in parts.items()
    )
    return combined.select(*_GROUP_KEYS, "part", "item", "value", "rank")


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per group (``count``) and per language (``lang_count``).

    ``is_first`` flags exactly one row per language and term.
    """
    schema = "lang string, source string, term string, count long, documents long"
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    partial_counts = map_slices(texts, _count_terms, schema, _BLOCK_BYTES)
    counts = partial_counts.groupBy(*_GROUP_KEYS, "term").agg(*sums)
    # After aggregation, even the most frequent term has only one row per source.
    term_window = Window.partitionBy("lang", "term")
    counts = counts.withColumns(
        {
            "documents": F.sum("documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "is_first": F.col("source") == F.min("source").over(term_window),
        }
    )
    return materialize(
        counts.filter(F.col("documents") >= min_documents).drop("documents")
    )


def _count_terms(rows: pa.RecordBatch) -> Iterator[dict]:
    rows = rows.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    terms, tokens = split_words(
        Ragged.of_strings(rows["text"]).translated(_LETTERS_ONLY)
    )
    key_changed = pc.or_(
        *(pc.not_equal(rows[name][1:], rows[name][:-1]) for name in _GROUP_KEYS)
    )
    group_ids = np.cumsum(np.append(0, key_changed.to_numpy(zero_copy_only=False)))

    # Sorting occurrences by (term, document) also sorts them by (term, group).
    occurrences = np.sort(tokens.values.astype(np.int64) << 32 | tokens.owners)
    doc_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
    term_ids, doc_ids = np.divmod(occurrences[doc_starts], 2**32)
    group_starts = np.flatnonzero(
        np.diff(term_ids << 32 | group_ids[doc_ids], prepend=-1)
    )
    yield {name: rows[name].take(doc_ids[group_starts]) for name in _GROUP_KEYS} | {
        "term": terms.take(term_ids[group_starts]),
        "count": np.diff(doc_starts[group_starts], append=len(occurrences)),
        "documents": np.diff(group_starts, append=len(doc_starts)),
    }


def _compute_group_stats(
    texts: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's ``mass`` and its language's ``lang_mass``, ``segments`` and ``tiles``."""
    totals = counts.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("n"), F.count_if("is_first").alias("v")
    )
    groups = (
        texts.select(_GROUP_KEYS).distinct().join(totals, _GROUP_KEYS, "left").fillna(0)
    )
    # This window has one row per source, which is small next to the output's one row per pair.
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("v").over(lang_window)
    num_sources = F.count("*").over(lang_window)
    num_partitions = F.lit(get_shuffle_partitions(texts.sparkSession))
    target_segments = F.least(num_partitions, F.ceil(vocab_size / _LEAST_SEGMENT_TERMS))
    stats = {
        "mass": F.col("n") + smoothing * vocab_size,
        "lang_mass": F.sum("n").over(lang_window) + smoothing * vocab_size,
        "segments": F.greatest(target_segments, F.ceil(vocab_size / _SEGMENT_TERMS)),
        "tiles": F.ceil(num_sources / _TILE_SOURCES),
    }
    columns = (F.greatest(value, F.lit(1)).alias(name) for name, value in stats.items())
    return materialize(groups.select(*_GROUP_KEYS, *columns))


def _compute_excess_weights(counts: DataFrame, pricing: TermWeighting) -> DataFrame:
    def compute_weight(count_col: str, mass_col: str) -> Column:
        return floor_ratio(
            [F.lit(pricing.scale), F.col(count_col) + pricing.smoothing],
            [F.col(mass_col)],
        )

    excess = compute_weight("count", "mass") - compute_weight("lang_count", "lang_mass")
    terms = counts.select(
        *_GROUP_KEYS, F.col("term").alias("item"), excess.alias("value")
    )
    return terms.filter(F.col("value") > 0)


def _build_sparse_arrays(counts: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Build a sparse array (``side``) per group and ``segment``; ``terms`` is the segment size."""
    segment_window = Window.partitionBy("lang", "segment")
    segmented = counts.withColumn("segment", F.pmod(F.xxhash64("term"), "segments"))
    # Null-term placeholder rows give every group an array in every segment. They sort first.
    placeholders = group_stats.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1))
    )
    padded = segmented.select(*_GROUP_KEYS, "segment", "term", "count").unionByName(
        placeholders, True
    )
    indexed = padded.withColumn(
        "id", F.dense_rank().over(segment_window.orderBy("term")) - 1
    )

    entries = F.sort_array(
        F.collect_list(F.when(F.col("id") > 0, F.struct("id", "count")))
    )
    arrays = indexed.groupBy(*_GROUP_KEYS, "segment").agg(
        entries.alias("entries"),
        *(F.max(name).alias(name) for name in ("id", "mass", "tiles")),
    )
    entry_fields = (F.col("entries")[name].alias(name) for name in ("id", "count"))
    side = F.struct("source", "mass", *entry_fields).alias("side")
    tile = F.pmod(F.xxhash64("source"), "tiles").alias("tile")
    num_terms = F.max("id").over(segment_window).alias("terms")
    return materialize(arrays.select("lang", "segment", num_terms, "tiles", tile, side))


def _compute_pair_distances(
    counts: DataFrame, group_stats: DataFrame, pricing: TermWeighting
) -> DataFrame:
    arrays = _build_sparse_arrays(counts, group_stats)
    tile = F.col("tile")
    high_tiles = F.sequence(tile, F.col("tiles") - 1)
    low_tiles = F.sequence(F.lit(0), tile)
    join_keys = ["lang", "segment", "low", "high"]
    left_df = arrays.withColumns({"low": tile, "high": F.explode(high_tiles)})
    right_df = arrays.withColumns({"low": F.explode(low_tiles), "high": tile})
    right_df = right_df.select(*join_keys, F.col("side").alias("other"))

    left, right = F.col("side"), F.col("other")
    is_canonical_pair = (F.col("low") < F.col("high")) | (
        left["source"] < right["source"]
    )
    left_is_shorter = F.size(left["id"]) <= F.size(right["id"])
    pairs = (
        left_df.join(right_df.hint("merge"), join_keys)
        .filter(is_canonical_pair)
        .select(
            "lang",
            "terms",
            F.when(left_is_shorter, left).otherwise(right).alias("short"),
            F.when(left_is_shorter, right).otherwise(left).alias("long"),
        )
    )
    schema = "lang string, one string, other string, value long"
    segment_distances = pairs.mapInArrow(partial(_merge_pairs, pricing), schema)
    totals = segment_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    sources = F.col("one"), F.col("other")
    both_directions = stacked(
        dict(zip(("source", "item"), pair)) for pair in (sources, sources[::-1])
    )
    return totals.select("lang", both_directions, "value")


def _merge_pairs(
    pricing: TermWeighting, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_sparse_counts(arrays: pa.StructArray) -> SparseTermCounts:
        _, masses, ids, counts = arrays.flatten()
        return SparseTermCounts(
            Ragged.of_lists(ids), counts.flatten().to_numpy(), masses.to_numpy()
        )

    for batch in batches:
        for pairs in slice_by_size(
            batch, batch["long"].field("id").value_lengths(), _MERGED_TERMS
        ):
            langs, num_terms, short, long = pairs.columns
            sources = short.field("source"), long.field("source")
            distances = compute_l1_distances(
                to_sparse_counts(short),
                to_sparse_counts(long),
                num_terms.to_numpy(),
                pricing,
            )
            columns = [
                langs,
                pc.min_element_wise(*sources),
                pc.max_element_wise(*sources),
                distances,
            ]
            yield pa.record_batch(columns, ["lang", "one", "other", "value"])
