"""Word vectors from random indexing, and document vectors from pooling them.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index
vectors of its neighbours across the corpus; see Sahlgren, "An introduction to random indexing"
(2005). Words are hashed into a fixed number of rows, so the table has the same size for any corpus.
Word shapes, such as "uppercase followed by punctuation", are indexed the same way and provide a
signal for rare words.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import Ragged, hash_words, slice_by_size, split_words
from panelkit.llm.expressions import text_of

DIMENSION = 48
POOLED_SIZE = 2 * DIMENSION + 4

_NONZEROS = 4
_WORD_ROWS = 2**14
# A word shape is a length bucket plus the character classes of the first and the last two bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
)
_LENGTH_BOUNDS = (2, 4, 7, 13)
_SHAPES = (len(_LENGTH_BOUNDS) + 1, *[len(_BYTE_CLASSES) + 2] * 3)
# Partial sums are split into slabs (blocks of rows) to distribute the merge across tasks.
_SLAB_ROWS = 64
_NUM_SLABS = -(-(_WORD_ROWS + int(np.prod(_SHAPES))) // _SLAB_ROWS)
_TASKS_PER_SUM = 512


class WordVectors:
    """Embedding table with one vector per word hash bucket and per word shape."""

    def __init__(self, contexts: np.ndarray):
        # Project out the component shared by all contexts; it has no word-specific information.
        mean_direction = _l2_normalize(contexts.sum(axis=0, keepdims=True))
        index_vectors = np.zeros(contexts.shape)
        np.put_along_axis(index_vectors, *_index_vectors(), axis=1)
        self.contexts = _l2_normalize(
            contexts - contexts @ mean_direction.T * mean_direction
        ).astype(np.float16)
        self._own = _l2_normalize(index_vectors).astype(np.float16)

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "WordVectors":
        """Sum word contexts over the corpus. Integer sums keep the result deterministic."""
        schema = "slab int, sums binary"
        slabs = (
            docs.select(text_of(text).alias("text"))
            .mapInArrow(_sum_contexts, schema)
            .withColumn("lot", F.floor(F.spark_partition_id() / _TASKS_PER_SUM))
            .repartition("slab", "lot")
            .mapInArrow(_merge_slabs, schema)
            .repartition("slab")
            .mapInArrow(_merge_slabs, schema)
        )
        sums = _empty_slabs()
        for slab_id, packed in slabs.collect():
            sums[slab_id] = np.frombuffer(packed, np.int64)
        return cls(sums.reshape(-1, DIMENSION))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with its mean word vector, mean shape vector and four statistics.

        The statistics are the log word count, the fraction of words that are distinct, the fraction
        that repeat the previous word, and the L2 norm of the mean word vector, which is large when
        a few words dominate.
        """
        vocabulary, words = split_words(texts)
        word_rows, shape_rows = _lookup_row_indices(vocabulary)
        vectors = self.contexts.astype(np.float32) + self._own
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for row, codes in zip(pooled, words.rows()):
            if len(codes):
                distinct, counts = np.unique(codes, return_counts=True)
                weights = (counts / len(codes)).astype(np.float32)
                mean_word_vector = _weighted_sum(vectors, word_rows[distinct], weights)
                diversity_stats = len(distinct) / len(codes), np.sum(
                    codes[1:] == codes[:-1]
                ) / len(codes)
                row[:DIMENSION] = mean_word_vector
                row[DIMENSION:-4] = _weighted_sum(
                    vectors, shape_rows[distinct], weights
                )
                row[-4:] = (
                    np.log(len(codes)),
                    *diversity_stats,
                    np.linalg.norm(mean_word_vector),
                )
        return pooled


def _weighted_sum(
    vectors: np.ndarray, row_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    if len(row_indices) > len(vectors):
        return np.bincount(row_indices, weights, len(vectors)) @ vectors
    return weights.astype(np.float64) @ vectors[row_indices]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of the nonzero components of each row's index vector."""
    rng = np.random.RandomState(0)
    band_width = DIMENSION // _NONZEROS
    shape = _NUM_SLABS * _SLAB_ROWS, _NONZEROS
    positions = rng.randint(band_width, size=shape) + band_width * np.arange(_NONZEROS)
    return positions, rng.choice([-1, 1], shape)


def _lookup_row_indices(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices for each word and for its shape."""
    byte_classes = np.full(256, len(_BYTE_CLASSES))
    byte_classes[128:] += 1
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_classes[list(chars.encode())] = class_id
    utf8 = Ragged.of_strings(words)
    first = utf8.offsets[:-1]
    last = utf8.offsets[1:] - 1
    class_ids = [
        byte_classes[utf8.values[offsets]]
        for offsets in (first, np.maximum(first, last - 1), last)
    ]
    shapes = np.ravel_multi_index(
        [np.digitize(utf8.lengths, _LENGTH_BOUNDS), *class_ids], _SHAPES
    )
    return (hash_words(words) % _WORD_ROWS).astype(np.int64), _WORD_ROWS + shapes


def _empty_slabs() -> np.ndarray:
    return np.zeros((_NUM_SLABS, _SLAB_ROWS * DIMENSION), np.int64)


def _to_batch(slabs: np.ndarray) -> pa.RecordBatch:
    nonzero_slab_ids = np.flatnonzero(slabs.any(axis=1)).astype(np.int32)
    sums = pa.array(
        [slabs[slab_id].tobytes() for slab_id in nonzero_slab_ids], pa.binary()
    )
    return pa.record_batch({"slab": nonzero_slab_ids, "sums": sums})


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slabs = _empty_slabs()
    positions, signs = (part.T.copy() for part in _index_vectors())
    for batch in batches:
        for texts in slice_by_size(batch["text"], pc.binary_length(batch["text"])):
            vocabulary, words = split_words(texts)
            has_previous = np.ones(len(words.values) + 1, bool)
            has_previous[words.offsets] = False
            bigram_ends = np.flatnonzero(has_previous)
            centres = words.values[np.concatenate([bigram_ends - 1, bigram_ends])]
            for rows in _lookup_row_indices(vocabulary):
                row_offsets = rows[centres] * DIMENSION
                neighbours = np.roll(rows[centres], len(bigram_ends))
                for position, sign in zip(positions, signs):
                    np.add.at(
                        slabs.reshape(-1),
                        row_offsets + position[neighbours],
                        sign[neighbours],
                    )
    yield _to_batch(slabs)


def _merge_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slabs = _empty_slabs()
    for batch in batches:
        for slab_id, sums in zip(batch["slab"].to_pylist(), batch["sums"]):
            slabs[slab_id] += np.frombuffer(sums.as_buffer(), np.int64)
    yield _to_batch(slabs)
