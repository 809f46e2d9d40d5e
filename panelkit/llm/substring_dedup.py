"""Exact substring deduplication: find and remove passages that occur more than once in a corpus.

A corpus's suffix tree does not fit on one machine, but its subtrees are independent (Mansour,
Allam, Skiadopoulos and Kalnis, 2011). This module uses the sparse tree from ``suffix_tree``.

1. Prefilter with one hash per leaf. A leaf with a unique stem cannot descend from a deep node, so
   only the passages around the other leaves are kept as candidates.
2. Sample the leaves to detect skewed prefixes. Partition each leaf by its shortest non-skewed
   prefix, so every group fits in memory.
3. Build each group's subtree from the actual words. Its deep nodes identify the repeats.
4. Merge the repeats into spans per document and send them back to that document's partition. This
   avoids both shuffling full documents and broadcasting the spans table.

Results are never truncated. Identical leaves within a slice of documents are deduplicated before
the shuffle, so a passage in a third of all documents adds only one leaf per slice to its group. If
a full stem is still skewed, each of its windows becomes a separate suffix, with the window as its
prefix.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.hashing import mix64
from panelkit.llm.batches import Ragged, map_slices, slice_by_size
from panelkit.llm.expressions import let, unpack_rows
from panelkit.llm.pinned import ADDRESS, PinnedTexts
from panelkit.llm.suffix_tree import Leaves, Passages, flag_duplicates, find_repeats
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize

_RUNS_SCHEMA = f"{ADDRESS} long, start int, end int"
_MIN_GROUP_LEAVES = 1000
_SAMPLED_LEAVES_PER_GROUP = 64
# Any prefix beyond this limit has only a few millionths of all leaves, which stay in one group.
_MAX_SKEWED_PREFIXES = 2_000_000


def remove_repeats(
    docs: DataFrame, window: int = 35, group_leaves: int = 50_000, text: str = "text"
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Windows are evaluated on
    the original input. Words are split on ASCII whitespace and compared exactly. Each word is
    removed with its trailing whitespace; everything else is preserved. Adds ``n_words``,
    ``n_removed`` and the ``spans`` from ``find_repeated_spans``.

    Null text becomes an empty string, and text shorter than a window is unchanged. Duplicate rows
    count as repeats of each other. Ids may be null or duplicated.
    """

    def dedup_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            batch = pa.record_batch({"text": texts, "spans": spans})
            yield from map(_remove_spans, slice_by_size(batch, pc.binary_length(texts)))

    annotated = _with_spans(docs, window, group_leaves, text)
    dedup_udf = F.arrow_udf(dedup_batches, "text string, n_words long, n_removed long")
    annotated = annotated.withColumn("left", dedup_udf("text", "spans"))
    result = F.col("left")
    counts = {name: result[name] for name in ("n_words", "n_removed")}
    return unpack_rows(
        annotated, "row", {text: result["text"], **counts, "spans": F.col("spans")}
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 35, group_leaves: int = 50_000, text: str = "text"
) -> DataFrame:
    """Add ``spans``: the ``start`` and ``end`` word offsets of what ``remove_repeats`` removes.

    A document's spans are sorted and neither overlap nor touch. ``group_leaves`` is the approximate
    maximum number of suffixes per subtree; it affects the execution plan but never the result.
    """
    annotated = _with_spans(docs, window, group_leaves, text)
    return unpack_rows(annotated, "row", {"spans": F.col("spans")})


def _with_spans(
    docs: DataFrame, window: int, group_leaves: int, text: str
) -> DataFrame:
    if min(window, group_leaves) < 1:
        raise ValueError("window and group_leaves must be positive")
    texts = PinnedTexts(docs, text)
    candidates = _find_candidate_passages(texts, window)

    skewed_prefixes = _find_skewed_prefixes(candidates, window, group_leaves)
    schema = f"{_RUNS_SCHEMA}, prefix long, suffix string, context string"
    leaves = map_slices(
        candidates, partial(_route_leaves, window, skewed_prefixes), schema
    )
    groups = leaves.repartition(get_shuffle_partitions(docs.sparkSession), "prefix")
    search = partial(_search_subtrees, window)
    repeats = groups.sortWithinPartitions("prefix").mapInArrow(search, _RUNS_SCHEMA)

    spans = materialize(
        _merge_runs(repeats.withColumn("end", F.col("end") + window - 1))
    )
    return texts.beside(spans).withColumn("spans", F.coalesce("spans", F.array()))


def _find_candidate_passages(texts: PinnedTexts, window: int) -> DataFrame:
    """Return the ``text`` and ``start`` of each run of windows whose stems occur more than once."""

    def hash_stems(rows: pa.RecordBatch) -> Iterator[dict]:
        passages = Passages(rows["text"], window)
        leaves = passages.leaves()
        hashes = passages.hashes(leaves.anchor, passages.stem)
        is_first, repeated = flag_duplicates(hashes)
        # Only the first copy of each stem is matched against other slices; the rest are salted.
        shuffle_keys = np.where(is_first, hashes.view(np.int64), _salt_hashes(hashes))
        yield _runs(rows, passages, leaves) | {
            "lot": shuffle_keys,
            "repeated": repeated,
        }

    def extract(rows: pa.RecordBatch) -> Iterator[dict]:
        utf8, bounds = _word_bounds(rows["text"])
        row_ids, starts, ends = _flatten_spans(rows["spans"])
        ranges = bounds.values[
            bounds.offsets[row_ids, None] + np.c_[starts, ends + window - 1]
        ]
        substrings = [utf8[start:end].tobytes() for start, end in ranges.tolist()]
        addresses = rows[ADDRESS].take(row_ids)
        yield {
            ADDRESS: addresses,
            "start": starts,
            "text": pa.array(substrings, pa.string()),
        }

    full_texts = texts.rows.select(ADDRESS, "text", F.lit(0).alias("start"))
    anchors = map_slices(
        full_texts, hash_stems, f"{_RUNS_SCHEMA}, lot long, repeated boolean"
    )
    flagged = anchors.withColumn(
        "met", F.count("*").over(Window.partitionBy("lot")) > 1
    )
    candidate_spans = materialize(
        _merge_runs(flagged.filter(F.col("met") | F.col("repeated")))
    )
    annotated = (
        texts.beside(candidate_spans).filter(F.col("spans").isNotNull()).drop("row")
    )
    return materialize(
        map_slices(annotated, extract, f"{ADDRESS} long, start int, text string")
    )


def _find_skewed_prefixes(
    candidates: DataFrame, window: int, group_leaves: int
) -> Broadcast:
    """Broadcast the sorted hashes of the prefixes estimated to exceed the per-group leaf limit."""
    spark = candidates.sparkSession
    # Assume one leaf per third of a window, six bytes per word, and several groups per task.
    [total_bytes] = candidates.agg(F.sum(F.octet_length("text"))).first()
    target_leaves = (
        (total_bytes or 0) // (2 * window) // (4 * get_shuffle_partitions(spark))
    )
    limit = min(group_leaves, max(_MIN_GROUP_LEAVES, target_leaves))
    stride = max(1, limit // _SAMPLED_LEAVES_PER_GROUP)

    def sample_prefixes(rows: pa.RecordBatch) -> Iterator[dict]:
        passages = Passages(rows["text"], window)
        leaves = passages.leaves()
        hashes = passages.hashes(leaves.first, leaves.stop + window - 1 - leaves.first)
        is_sampled = flag_duplicates(hashes)[0] & (_salt_hashes(hashes) % stride == 0)
        yield {"prefix": _hash_prefixes(passages, leaves.anchor[is_sampled]).ravel()}

    counts = (
        map_slices(candidates, sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    skewed = counts.filter(F.col("count") * stride > limit).orderBy(F.desc("count"))
    prefixes = skewed.limit(_MAX_SKEWED_PREFIXES).toArrow()["prefix"].to_numpy()
    return spark.sparkContext.broadcast(np.sort(prefixes))


def _hash_prefixes(passages: Passages, anchors: np.ndarray) -> np.ndarray:
    """Hash the first 1, 2, 4, ... words of each suffix, up to its full stem."""
    depths = [
        *(2**power for power in range((passages.stem - 1).bit_length())),
        passages.stem,
    ]
    return passages.hashes(anchors[:, None], np.array(depths)).view(np.int64)


def _route_leaves(
    window: int, crowded: Broadcast, rows: pa.RecordBatch
) -> Iterator[dict]:
    """Yield the leaves of candidate passages, each with its group's prefix as the partition key.

    ``crowded`` holds the skewed prefix hashes. A row with a null suffix is a run of windows already
    known to be duplicated within the slice.
    """
    passages = Passages(rows["text"], window)

    def to_columns(leaves: Leaves, prefixes: np.ndarray) -> dict:
        suffixes = passages.spell(leaves.anchor, leaves.stop + window - 1)
        texts = {
            "suffix": suffixes,
            "context": passages.spell(leaves.first, leaves.anchor),
        }
        return _runs(rows, passages, leaves) | {"prefix": prefixes} | texts

    def deduplicate(leaves: Leaves) -> tuple[Leaves, dict]:
        is_first, repeated = flag_duplicates(
            passages.spell(leaves.first, leaves.stop + window - 1)
        )
        dups = leaves.take(repeated)
        keys = _salt_hashes(passages.hashes(dups.first, window))
        nulls = pa.nulls(len(dups.first), "str")
        columns = {"prefix": keys, "suffix": nulls, "context": nulls}
        return leaves.take(is_first), _runs(rows, passages, dups) | columns

    leaves, duplicate_runs = deduplicate(passages.leaves())
    yield duplicate_runs
    prefixes = _hash_prefixes(passages, leaves.anchor)
    unskewed = np.equal(
        *(np.searchsorted(crowded.value, prefixes, side) for side in ("left", "right"))
    )
    assigned = np.flatnonzero(unskewed.any(axis=1))
    yield to_columns(
        leaves.take(assigned), prefixes[assigned, unskewed[assigned].argmax(axis=1)]
    )

    windows, duplicate_runs = deduplicate(
        leaves.take(~unskewed.any(axis=1)).one_per_window()
    )
    yield duplicate_runs
    yield to_columns(windows, passages.hashes(windows.first, window).view(np.int64))


def _search_subtrees(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows from batches of leaves sorted by prefix."""
    names, buffered = [ADDRESS, "start", "end"], []

    def search(leaves: pa.RecordBatch) -> pa.RecordBatch:
        leaf_indices, starts, ends = find_repeats(
            leaves["suffix"], leaves["context"], window
        )
        leaf_starts = leaves["start"].to_numpy()[leaf_indices]
        bounds = (
            np.add(leaf_starts, offsets, dtype=np.int32) for offsets in (starts, ends)
        )
        return pa.record_batch([leaves[ADDRESS].take(leaf_indices), *bounds], names)

    for batch in batches:
        yield pa.record_batch(
            batch.select(names).filter(batch["suffix"].is_null()).columns, names
        )
        leaves = pa.concat_batches(
            [*buffered, batch.filter(batch["suffix"].is_valid())]
        )
        if not len(leaves):
            continue
        prefixes = leaves["prefix"].to_numpy()
        if last_group_start := int(np.searchsorted(prefixes, prefixes[-1])):
            yield search(leaves[:last_group_start])
        elif all(len(leaves[name].unique()) == 1 for name in ("suffix", "context")):
            # All leaves are identical, so only one needs to carry over to the next batch.
            yield search(leaves)
            last_group_start = len(leaves) - 1
        buffered = [leaves[last_group_start:]]
    yield from map(search, buffered)


def _runs(rows: pa.RecordBatch, passages: Passages, leaves: Leaves) -> dict:
    """Return each leaf's document address and the ``start`` and ``end`` offsets of its windows."""
    row_ids = np.searchsorted(passages.offsets, leaves.first, "right") - 1
    shift = (rows["start"].to_numpy() - passages.offsets[:-1])[row_ids]
    bounds = {"start": leaves.first + shift, "end": leaves.stop + shift}
    addresses = {ADDRESS: rows[ADDRESS].take(row_ids)}
    return addresses | {
        name: offsets.astype(np.int32) for name, offsets in bounds.items()
    }


def _salt_hashes(hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its index so that equal hashes get different keys."""
    return mix64(hashes + np.arange(len(hashes), dtype=np.uint64)).view(np.int64)


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into ``spans``.

    With starts and ends sorted independently, a span ends wherever the next start exceeds an end.
    """

    def merge_intervals(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        span_starts = F.filter(
            starts, lambda x, i: ~(x <= F.get(ends, i - 1)).eqNullSafe(True)
        )
        span_ends = F.filter(
            ends, lambda x, i: ~(F.get(starts, i + 1) <= x).eqNullSafe(True)
        )
        return F.arrays_zip(span_starts.alias("start"), span_ends.alias("end"))

    ranges = F.collect_set(F.struct("start", "end"))
    bounds = F.struct(
        *(F.sort_array(ranges[name]).alias(f"{name}s") for name in ("start", "end"))
    )
    return runs.groupBy(ADDRESS).agg(let(bounds, merge_intervals).alias("spans"))


def _word_bounds(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the UTF-8 buffer and, for each text, the byte offsets of its words and of its end."""
    utf8, offsets = Ragged.of_strings(texts)
    is_space = (utf8 == ord(" ")) | (
        utf8 - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    splits = np.searchsorted(starts, offsets)
    return utf8, Ragged(
        np.insert(starts, splits[1:], offsets[1:]), splits + np.arange(len(splits))
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of every span as flat arrays."""
    columns = spans.value_parent_indices(), *spans.flatten().flatten()
    return tuple(column.to_numpy() for column in columns)


def _remove_spans(rows: pa.RecordBatch) -> pa.StructArray:
    utf8, bounds = _word_bounds(rows["text"])
    row_ids, starts, ends = _flatten_spans(rows["spans"])
    ranges = bounds.values[bounds.offsets[row_ids, None] + np.c_[starts, ends]]
    lengths = np.diff(ranges.ravel(), prepend=0, append=len(utf8))
    retained_bytes = utf8[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(rows)).astype(np.int64)

    sizes = pc.binary_length(rows["text"]).to_numpy() - sum_by_row(
        ranges[:, 1] - ranges[:, 0]
    )
    texts = Ragged.of_lengths(retained_bytes, sizes).to_binary().view(pa.string())
    columns = [texts, bounds.lengths - 1, sum_by_row(ends - starts)]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
