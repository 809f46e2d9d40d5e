"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets two sets of m half-band keys, each built from a few minhashes. Hash table (i, j)
is keyed by left half-band i and right half-band j, so 2m half-bands yield m^2 tables; see
Christiani, "Fast locality-sensitive hashing frameworks for approximate near neighbor search"
(2019). The m tables that share a left half-band are shuffled together, so each document is
shuffled m times instead of m^2 times.

Documents that share a table key are screened with a small parity sketch, which has no false
negatives. The remaining candidates are verified against their full shingle sets, and only those
sets are shuffled.

Documents generated from the same template share many keys without being near-duplicates. When they
skew a bucket, they are rebucketed by their rarest shingles, which preserves every match and keeps
the cost linear.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm import components
from panelkit.llm.batches import hash_words, map_texts, split_words
from panelkit.llm.components import Tile
from panelkit.llm.expressions import expand_struct
from panelkit.operators.joins import lookup_join
from panelkit.storage import materialize

_SIGNATURE_SCHEMA = "n_shingles long, fingerprint binary, lefts array<long>, rights binary, sketch binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    half_rows: int = 4,
    miss_rate: float = 1e-6,
    block_rows: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``key``, ``n_shingles``, ``component_id`` (the smallest key
    in its connected component), ``kept`` (whether the row has that key) and ``row_hash`` (a hash
    of its key and text).

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A shingle set holds the
    64-bit hashes of the distinct sequences of ``shingle_words`` words; a shorter text is a single
    shingle. Each half-band has ``half_rows`` minhashes. The number of half-bands is chosen so that
    a pair exactly at the threshold is missed with probability at most ``miss_rate``. Pairs below
    the threshold are never linked directly.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get the
    same result. Null keys sort last.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    similarity = Fraction(threshold).limit_denominator(10**6)
    num_half_bands = required_half_bands(threshold, half_rows, miss_rate)
    signature_fn = partial(
        _compute_signatures, shingle_words, num_half_bands, half_rows
    )
    texts = docs.select(
        as_column(key).alias("id"), as_column(text).alias("text"), _row_hash(key, text)
    )
    signatures = materialize(
        expand_struct(texts, map_texts(signature_fn, _SIGNATURE_SCHEMA, "text")).drop(
            "text"
        )
    )
    nodes = components.collapse_exact_duplicates(
        signatures, ["row_hash", "n_shingles", "lefts", "rights", "sketch"]
    )

    load_shingle_sets = partial(_with_full_sets, texts, shingle_words)
    candidate_links = components.link_within_buckets(
        components.filter_shared_buckets(
            nodes.select("node", F.explode("lefts").alias("bucket"))
        ),
        nodes.select("node", "n_shingles", "rights", "sketch"),
        partial(_screen_candidates, similarity),
        block_rows,
        partial(
            _rebucket_by_rare_shingles, nodes, load_shingle_sets, similarity, block_rows
        ),
    )
    candidates = components.filter_shared_buckets(
        candidate_links.select(F.col("root").alias("bucket"), "node").union(
            candidate_links.select("root").distinct().select("root", "root")
        )
    )
    verified_links = components.link_within_buckets(
        candidates,
        load_shingle_sets(nodes.join(candidates, "node", "left_semi")),
        partial(_verify_candidates, similarity),
        block_rows,
    )
    labelled = components.assign_component_ids(
        signatures.select("id", "row_hash", "n_shingles", "fingerprint"),
        nodes,
        verified_links,
    )
    return labelled.select(
        F.col("id").alias(key), "n_shingles", "component_id", "kept", "row_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **kwargs
) -> DataFrame:
    """Keep the row with the smallest key in each ``near_duplicates`` cluster.

    Rows with the same key and text are deduplicated. Rows that tie on a cluster's smallest key but
    have different texts are all kept, since there is no tiebreaker.
    """
    clusters = near_duplicates(docs, key=key, text=text, **kwargs)
    duplicates = materialize(
        clusters.groupBy("row_hash")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    rows = docs.select(F.struct("*").alias("row"), _row_hash(key, text))
    result = lookup_join(rows, duplicates.select("row_hash"), ["row_hash"], "left_anti")
    repeated_hashes = duplicates.filter("kept").select("row_hash")
    if not repeated_hashes.isEmpty():
        deduplicated = lookup_join(
            rows, repeated_hashes, ["row_hash"], "left_semi"
        ).dropDuplicates(["row_hash"])
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def required_half_bands(threshold: float, half_rows: int, miss_rate: float) -> int:
    """Return the number of half-bands per side needed to stay within ``miss_rate``.

    A pair is missed if it shares no left half-band or no right half-band.
    """
    if threshold == 1:
        return 1
    return math.ceil(math.log(miss_rate / 2) / math.log1p(-(threshold**half_rows)))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(vocabulary)
    for word_ids in words.rows():
        hashes, num_shingles = word_hashes[word_ids], max(
            len(word_ids) - shingle_words + 1, 1
        )
        if len(hashes):
            hashes = np.sort(
                _combine_hashes(
                    [
                        hashes[i : i + num_shingles]
                        for i in range(len(hashes) - num_shingles + 1)
                    ]
                )
            )
            hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        yield hashes


def _row_hash(key: str, text: str):
    """Build a 128-bit hash that identifies a row even if its key is null or duplicated."""
    hash_inputs = as_column(key).isNull(), as_column(key), as_column(text)
    first, second = (
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in (1, 2)
    )
    return F.struct(first, second).alias("row_hash")


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    combined = np.uint64(0)
    for column in columns:
        combined = (combined ^ column) * _ODD_MULTIPLIER
        combined ^= combined >> 32
    return combined


def _compute_signatures(
    shingle_words: int, halves: int, half_rows: int, texts: pa.Array
) -> pa.Array:
    shingle_sets = list(compute_shingle_sets(texts, shingle_words))
    # Shingle hashes are already uniform, so an odd multiplier is a good enough permutation.
    multipliers = np.random.RandomState(0).randint(
        2**32, size=2 * halves * half_rows, dtype="u4"
    )
    multipliers = multipliers[:, None] | 1
    minhashes = np.full((len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), 1024):
            permuted = multipliers * shingles[start : start + 1024].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    band_indices = np.arange(2 * halves, dtype=np.uint64)
    band_keys = _combine_hashes(
        [band_indices, *np.split(minhashes, half_rows, axis=1)]
    ).view(np.int64)
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(row) if len(row) else None for row in shingle_sets],
            pa.binary(),
        ),
        "lefts": pa.array(list(band_keys[:, :halves]), pa.list_(pa.int64())),
        "rights": pa.array(
            [row.tobytes() for row in band_keys[:, halves:].astype("i4")], pa.binary()
        ),
        "sketch": pa.array(map(_build_parity_sketch, shingle_sets), pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bit sketch in which each bit is the parity of the number of shingles hashed to it.

    Uses two to four bits per shingle. The Hamming distance between two sketches is a lower bound
    on the size of their sets' symmetric difference. Lengths are powers of two, so a longer sketch
    can be XOR-folded to match a shorter one.
    """
    num_bits = max(256, 1 << (2 * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles >> 32).astype(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _rebucket_by_rare_shingles(
    nodes: DataFrame,
    full_sets: Callable[[DataFrame], DataFrame],
    similarity: Fraction,
    limit: int,
    members: DataFrame,
) -> DataFrame:
    """Replace buckets that have more than ``limit`` outliers with exact prefix-filter buckets.

    Shingles are sorted by ascending document frequency. Matching sets overlap enough that their
    first shared shingle falls in a short prefix of both, and in an even shorter prefix of the
    smaller set; see Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection" (2008).
    """
    skewed_buckets = materialize(
        components.with_outlier_counts(members).filter(F.col("strays") > limit)
    )
    if skewed_buckets.isEmpty():
        return members
    skewed_nodes = (
        members.join(skewed_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )
    skewed_nodes = materialize(
        skewed_nodes.join(nodes.select("node", "row_hash", "n_shingles"), "node")
    )
    node_shingles = materialize(full_sets(skewed_nodes)).select(
        "node", F.explode("shingles").alias("bucket")
    )
    doc_freqs = materialize(
        node_shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    shared_by_node = lookup_join(node_shingles, doc_freqs, ["bucket"], "inner").groupBy(
        "node"
    )
    ranked = shared_by_node.agg(
        F.sort_array(F.collect_list(F.struct("count", "bucket"))).alias("ranked")
    )

    # A shingle can only be the first shared one if enough remain to reach the required overlap.
    (numer, denom), size = similarity.as_integer_ratio(), F.col("n_shingles")
    remaining = F.col("shared") - F.col("pos")
    in_short_prefix = (denom + numer) * remaining >= 2 * numer * size
    prefixes = (
        ranked.join(skewed_nodes, "node")
        .withColumn("shared", F.size("ranked").cast("long"))
        .select("node", "root", "n_shingles", "shared", F.posexplode("ranked.bucket"))
        .filter(denom * remaining >= numer * size)
        .select(
            "col", "node", "root", F.when(in_short_prefix, F.col("root")).otherwise(-1)
        )
    )
    rebucketed = materialize(prefixes.toDF("bucket", "node", "root", "group"))
    rebucketed = rebucketed.join(
        materialize(components.with_outlier_counts(rebucketed)), "bucket", "left_semi"
    )
    return members.join(skewed_buckets, "bucket", "left_anti").unionByName(rebucketed)


def _with_full_sets(
    texts: DataFrame, shingle_words: int, nodes: DataFrame
) -> DataFrame:
    def to_shingle_arrays(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            row.view(np.int64) for row in compute_shingle_sets(texts, shingle_words)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    node_lookup = materialize(nodes.select("row_hash", "node"))
    node_texts = lookup_join(
        texts.drop("id"), node_lookup, ["row_hash"], "inner"
    ).dropDuplicates(["node"])
    return node_texts.select(
        "node", map_texts(to_shingle_arrays, "array<long>", "text").alias("shingles")
    )


def _build_sketch_filter(similarity: Fraction, sizes: np.ndarray, sketches) -> Callable:
    """Return a function that prunes a row's candidates by set size and sketch distance."""
    numer, denom = similarity.as_integer_ratio()
    sketches = [np.frombuffer(sketch, np.uint64) for sketch in sketches]
    widths = np.array([len(sketch) for sketch in sketches])

    @cache
    def fold_sketches(width: int) -> tuple[np.ndarray, np.ndarray]:
        foldable = [
            sketch.reshape(-1, width) for sketch in sketches if len(sketch) >= width
        ]
        return np.cumsum(widths >= width) - 1, np.array(
            list(map(np.bitwise_xor.reduce, foldable))
        )

    def prune_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        size = sizes[row]
        candidate_sizes = sizes[candidates]
        candidates = candidates[
            (denom * candidate_sizes >= numer * size)
            & (denom * size >= numer * candidate_sizes)
        ]
        if not len(candidates):
            return candidates
        index, folded = fold_sketches(min(widths[row], widths[candidates].min()))
        distances = np.bitwise_count(
            folded[index[candidates]] ^ folded[index[row]]
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            (denom + numer) * distances <= (denom - numer) * (size + sizes[candidates])
        ]

    return prune_candidates


def _screen_candidates(similarity: Fraction, tile: Tile) -> Callable:
    right_keys = np.frombuffer(b"".join(tile["rights"]), np.int32).reshape(
        len(tile["rights"]), -1
    )
    prune_candidates = _build_sketch_filter(
        similarity, tile["n_shingles"], tile["sketch"]
    )

    def find_matches(row: int, other_rows: np.ndarray) -> np.ndarray:
        # Rows in a tile share a left half-band, so any shared right half-band completes a table key.
        candidates = other_rows[(right_keys[other_rows] == right_keys[row]).any(axis=1)]
        return prune_candidates(row, candidates) if len(candidates) else candidates

    return find_matches


def _verify_candidates(similarity: Fraction, tile: Tile) -> Callable:
    numer, denom = similarity.as_integer_ratio()
    shingle_sets = [shingles.view(np.uint64) for shingles in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    prune_candidates = _build_sketch_filter(
        similarity, sizes, map(_build_parity_sketch, shingle_sets)
    )

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = prune_candidates(row, candidates)
        overlaps = np.array(
            [
                len(
                    np.intersect1d(
                        shingle_sets[row], shingle_sets[other], assume_unique=True
                    )
                )
                for other in candidates
            ]
        )
        return candidates[
            denom * overlaps >= numer * (sizes[row] + sizes[candidates] - overlaps)
        ]

    return find_matches
