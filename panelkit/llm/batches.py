"""Utilities for processing Arrow batches on executors in bounded-size slices."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.functions.names import ColumnOrName
from panelkit.llm.expressions import text_of

# Intermediate arrays use tens of bytes of memory per byte of input text.
SLICE_BYTES = 2 * 2**20


class Ragged(NamedTuple):
    """Variable-length rows in one flat array; row i is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of all parts, preserving order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls.of_lengths(np.concatenate([part.values for part in parts]), lengths)

    @classmethod
    def of_strings(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array with one row of UTF-8 bytes per string."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        utf8 = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        return cls(utf8[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from numeric lists, treating null lists as empty."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0)
        )

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        # Arrow copies strings much faster than lists.
        raw_buffers = self.offsets * self.values.itemsize, np.ascontiguousarray(
            self.values
        )
        buffers = [None, *map(pa.py_buffer, raw_buffers)]
        binary_rows = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        values, offsets = Ragged.of_strings(binary_rows.take(indices))
        return Ragged(values.view(self.values.dtype), offsets // self.values.itemsize)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``bounds`` into a single row."""
        return Ragged(self.values, self.offsets[bounds])

    def interleaved(self, other: "Ragged", mask: np.ndarray) -> "Ragged":
        """Interleave rows, taking from ``other`` where ``mask`` is true and ``self`` elsewhere."""
        if not mask.any():
            return self
        return Ragged.stacked([self, other]).take(
            np.argsort(np.argsort(mask, kind="stable"))
        )

    def ending_in(self, value: int) -> "Ragged":
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def translated(self, table: bytes) -> pa.Array:
        """Convert rows to strings via a byte translation table, which must preserve valid UTF-8."""
        values = np.frombuffer(self.values.tobytes().translate(table), np.uint8)
        return Ragged(values, self.offsets).to_binary().view(pa.string())

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def slice_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator:
    """Split rows into contiguous slices of about ``target_size``, never splitting a row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    slice_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // target_size, prepend=-1)
    ).tolist()
    return (rows[start:stop] for start, stop in pairwise([*slice_starts, len(rows)]))


def map_texts(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``function`` to slices of a text column as an Arrow UDF. It never receives nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, slice_by_size(texts, pc.binary_length(texts)))

    return F.arrow_udf(apply, return_type)(text_of(text))


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str | StructType,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to Arrow batch slices sized by their ``text`` column.

    ``function`` yields dicts that map output column names to arrays.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(
                batch, pc.binary_length(batch["text"]), target_size
            ):
                yield from map(pa.record_batch, function(batch_slice))

    return df.mapInArrow(apply, schema)


def build_lowercase_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    if (empty_id := vocabulary.index("").as_py()) < 0:
        return vocabulary, Ragged(word_ids, offsets)
    offsets -= np.searchsorted(np.flatnonzero(word_ids == empty_id), offsets)
    vocabulary = pa.concat_arrays([vocabulary[:empty_id], vocabulary[empty_id + 1 :]])
    return vocabulary, Ragged(
        (word_ids - (word_ids > empty_id))[word_ids != empty_id], offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[dict]:
    """Yield each group of consecutive rows with equal numeric ``keys`` as a dict of NumPy columns.

    With many small groups this is much cheaper than a grouped map, which sends one batch per group.
    """
    pending_group = None
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending_group:
            columns = {
                name: np.concatenate([pending_group[name], columns[name]])
                for name in columns
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, stop in pairwise(group_starts):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending_group = {
            name: values[group_starts[-1] :] for name, values in columns.items()
        }
    if pending_group and len(pending_group[keys[0]]):
        yield pending_group
